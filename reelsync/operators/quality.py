"""Data-quality reports over the raw catalog: ingestion, dangling links, namesakes, repeats, hot documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from reelsync.functions.ids import canonical_id
from reelsync.operators import nest
from reelsync.sinks.staging import stage
from reelsync.sources.catalog import Catalog
from reelsync.sources.schemas import CATALOG_TABLES, ID_COLUMNS


def id_problems(id_columns: tuple[str, ...]) -> Column:
    """What is wrong with a row's ids, one text each; empty for a usable row."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"{c} is null"))
        .when(canonical_id(c).isNull(), F.lit(f"{c} is not a UUID")) for c in id_columns]))


def ingest(cat: Catalog, out: str) -> DataFrame:
    """Read the five catalog tables with their declared schemas and set rows with bad ids aside.

    Each table is read once and written to ``out/<table>``: usable rows, with ids in
    lower case, below ``kept=true``, the others as they are below ``kept=false`` with
    their ``reasons``. Returns table_name, rows_read, rows_kept and rows_rejected,
    counted during the write.
    """
    reports = []
    for name in CATALOG_TABLES:
        ids = ID_COLUMNS[name]
        marked = cat.table(name).withColumn("reasons", id_problems(ids)).withColumn("kept", F.size("reasons") == 0)
        marked = marked.withColumns({c: F.when(F.col("kept"), F.lower(c)).otherwise(F.col(c)) for c in ids})
        counts = Observation(f"ingest-{name}")
        (marked.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if("kept").alias("kept"))
         .write.mode("overwrite").partitionBy("kept").parquet(f"{out}/{name}"))
        read, kept = counts.get["read"], counts.get["kept"]
        reports.append((name, read, kept, read - kept))
    return cat.spark.createDataFrame(
        reports, "table_name string, rows_read bigint, rows_kept bigint, rows_rejected bigint")


def clean_credits(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """The credits of existing films and persons, one row each, and the dangling ones with a reason.

    Roles that are a movie role but for case and surrounding white space become that
    role, so documents count them. ``copies`` says how many stored rows a row stands for.
    """
    role = F.regexp_extract("role", rf"\A[ \t\r\n]*((?i:{'|'.join(nest.MOVIE_ROLES)}))[ \t\r\n]*\z", 1)
    stored = (cat.person_film_work.groupBy("film_work_id", "person_id", "role")
              .agg(F.min("created").alias("created"), F.count(F.lit(1)).alias("copies"))
              .withColumns({"fid": canonical_id("film_work_id"), "pid": canonical_id("person_id")}))
    films = nest.film_keys(cat).distinct().withColumn("film", F.lit(True))
    persons = nest.person_keys(cat).distinct().withColumn("person", F.lit(True))
    checked = stage(stored.join(films, "fid", "left").join(persons, "pid", "left"), "credits")
    found = F.col("film").isNotNull() & F.col("person").isNotNull()
    clean = (checked.where(found)
             .groupBy(F.col("fid").alias("film_work_id"), F.col("pid").alias("person_id"),
                      F.when(role != "", F.lower(role)).otherwise(F.col("role")).alias("role"))
             .agg(F.min("created").alias("created"), F.sum("copies").alias("copies")))
    reason = F.concat_ws(" and ", F.when(F.col("film").isNull(), "no such film"),
                         F.when(F.col("person").isNull(), "no such person"))
    dangling = checked.where(~found).select("film_work_id", "person_id", "role", "created", "copies",
                                            reason.alias("reason"))
    return clean, dangling


def orphan_links(cat: Catalog) -> DataFrame:
    """Distinct dangling link values: table_name, film_work_id, target_id (as stored), missing, rows.

    Link rows are first counted per stored value pair (a partial aggregation
    that collapses repeats), and only those pairs are checked against the
    entity keys.
    """
    films = nest.film_keys(cat).withColumn("_film", F.lit(True))

    def dangling(table: str, target_col: str, target_keys: DataFrame) -> DataFrame:
        pairs = (cat.table(table).groupBy("film_work_id", F.col(target_col).alias("target_id"))
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("fid", canonical_id("film_work_id"))
                 .withColumn("tid", canonical_id("target_id")))
        t = target_keys.select(F.col(target_keys.columns[0]).alias("tid")).withColumn("_target", F.lit(True))
        checked = pairs.join(films, "fid", "left").join(t, "tid", "left")
        has_film, has_target = F.col("_film").isNotNull(), F.col("_target").isNotNull()
        missing = (F.when(~has_film & ~has_target, "both").when(~has_film, "film")
                   .when(~has_target, "target"))
        return checked.select(F.lit(table).alias("table_name"), "film_work_id", "target_id",
                              missing.alias("missing"), "rows").where(F.col("missing").isNotNull())

    return (dangling("person_film_work", "person_id", nest.person_keys(cat))
            .unionByName(dangling("genre_film_work", "genre_id", nest.genre_keys(cat))))


def namesakes(cat: Catalog) -> DataFrame:
    """Full names (compared exactly) held by two or more persons: full_name, persons, ids (sorted)."""
    grouped = (cat.person.where(F.col("full_name").isNotNull())
               .groupBy("full_name").agg(F.count(F.lit(1)).alias("persons"),
                                         F.sort_array(F.collect_list("id")).alias("ids")))
    return grouped.where(F.col("persons") > 1)


def duplicate_credits(cat: Catalog) -> DataFrame:
    """Credits repeated for the same lower-cased film and person ids and exact role, with copies."""
    c = cat.person_film_work.select(F.lower("film_work_id").alias("film_work_id"),
                                    F.lower("person_id").alias("person_id"), "role")
    counted = c.groupBy("film_work_id", "person_id", "role").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def hot_documents(cat: Catalog, top: int = 10) -> DataFrame:
    """The ``top`` films with the most credit rows: film_id, credits, rank.

    Credits are counted per film with a partial aggregation; the ranking is a
    top-k (each task keeps its best ``top``), never a global sort.
    """
    counts = (nest.credits(cat).where(F.col("fid").isNotNull())
              .groupBy("fid").agg(F.count(F.lit(1)).alias("credits"))
              .join(nest.film_keys(cat), "fid", "left_semi"))
    best = counts.orderBy(F.desc("credits"), F.asc("fid")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("credits"), F.asc("fid"))))
    return ranked.select(F.col("fid").alias("film_id"), "credits", F.col("rank").cast("int"))


def dirty_roles(cat: Catalog, roles: tuple[str, ...] = nest.MOVIE_ROLES) -> DataFrame:
    """Role values that miss a movie role only by case or blanks: role, meant, credits.

    Movie documents match roles exactly, so these credits are left out of the
    people lists; NULL roles are reported with ``meant`` NULL.
    """
    meant = F.lower(F.trim(F.col("role")))
    counted = cat.person_film_work.groupBy("role").agg(F.count(F.lit(1)).alias("credits"))
    near = meant.isin(*roles) & ~F.col("role").isin(*roles)
    return (counted.where(near | F.col("role").isNull())
            .select("role", F.when(near, meant).alias("meant"), "credits"))
