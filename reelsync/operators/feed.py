"""Change-feed operators: compaction, fan-out and what timestamp polling misses.

The feed is delivered at least once: a record can come twice with the same
``seq`` and identical values, so every operator counts distinct ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import canonical_id, packed, unpacked
from reelsync.operators import nest
from reelsync.sources.catalog import Catalog

# Which saved cursor covers the records of each entity.
ENTITY_STATE_KEYS = {"film_work": "movies_timestamp", "person": "persons_timestamp",
                     "genre": "genres_timestamp"}


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``seq`` (copies are identical, so any copy will do)."""
    return feed.dropDuplicates(["seq"])


def latest_per_entity(feed: DataFrame) -> DataFrame:
    """Compacted log: per (entity, entity_id) the newest record (latest modified, then greatest seq).

    Columns entity, entity_id, seq, op, modified, records (distinct seq). The
    newest record is a ``max`` over a struct, a partial aggregate, so an id with
    many records never gathers them in one place.
    """
    newest = F.max(F.struct("modified", "seq", "op")).alias("n")
    grouped = feed.groupBy("entity", "entity_id").agg(newest, F.count_distinct("seq").alias("records"))
    return grouped.select("entity", "entity_id", F.col("n.seq").alias("seq"), F.col("n.op").alias("op"),
                          F.col("n.modified").alias("modified"), "records")


def missed_by_polling(feed: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records a timestamp poll never sees: changed at or before the cursor, arrived after it was saved.

    ``cursors`` is the current cursor per state key (state_key, cursor,
    saved_at: three rows, broadcast). Keys without a cursor give no rows.
    """
    keys = F.create_map(*[x for e, k in ENTITY_STATE_KEYS.items() for x in (F.lit(e), F.lit(k))])
    records = distinct_records(feed).withColumn("state_key", keys[F.col("entity")])
    joined = records.join(F.broadcast(cursors.where(F.col("cursor").isNotNull())), "state_key")
    return (joined.where((F.col("modified") <= F.col("cursor")) & (F.col("arrived") > F.col("saved_at")))
            .select("seq", "entity", "entity_id", "modified", "arrived"))


def passed_by_cursor(records: DataFrame, saves: DataFrame) -> DataFrame:
    """The records that arrived after a cursor at or beyond their change time had been saved.

    ``saves`` is the history of one cursor (``instant, saved_at``), which is small:
    a handful of rows, or what the state keeps. A save without an instant counts for nothing.
    """
    late = (F.col("instant") >= F.col("modified")) & (F.col("saved_at") < F.col("arrived"))
    saves = saves.where(F.col("instant").isNotNull()).select("instant", "saved_at")
    return records.join(F.broadcast(saves), late, "left_semi")


def affected_film_keys(cat: Catalog, records: DataFrame) -> DataFrame:
    """Ids (``fid``) of existing films whose movie document the change records touch.

    A film record touches that film; a person record every film crediting the
    person; a genre record every film linked to the genre. Records of rows the
    catalog does not hold touch nothing.
    """
    keyed = records.select("entity", packed("entity_id").alias("k")).where(F.col("k").isNotNull())
    films = keyed.where(F.col("entity") == "film_work").select(F.col("k").alias("fid"))
    people = keyed.where(F.col("entity") == "person").select(F.col("k").alias("pid"))
    genres = keyed.where(F.col("entity") == "genre").select(unpacked("k").alias("gid"))
    via_people = (nest.credits(cat, packed).where(F.col("fid").isNotNull())
                  .join(people.join(nest.person_keys(cat, packed), "pid", "left_semi"), "pid", "left_semi")
                  .select("fid"))
    via_genres = (nest.genre_links(cat, packed).where(F.col("fid").isNotNull())
                  .join(genres.join(nest.genre_keys(cat), "gid", "left_semi"), "gid", "left_semi")
                  .select("fid"))
    touched = films.unionByName(via_people).unionByName(via_genres).distinct()
    return nest.film_keys(cat, packed).join(touched, "fid", "left_semi").select(unpacked("fid").alias("fid"))


def affected_person_keys(cat: Catalog, records: DataFrame) -> DataFrame:
    """Ids (``pid``) of existing persons whose document the records touch (own or credited film's change)."""
    keyed = records.select("entity", packed("entity_id").alias("k")).where(F.col("k").isNotNull())
    people = keyed.where(F.col("entity") == "person").select(F.col("k").alias("pid"))
    films = keyed.where(F.col("entity") == "film_work").select(F.col("k").alias("fid"))
    via_films = (nest.credits(cat, packed).where(F.col("pid").isNotNull())
                 .join(films.join(nest.film_keys(cat, packed), "fid", "left_semi"), "fid", "left_semi")
                 .select("pid"))
    touched = people.unionByName(via_films).distinct()
    return nest.person_keys(cat, packed).join(touched, "pid", "left_semi").select(unpacked("pid").alias("pid"))


def affected_genre_keys(cat: Catalog, records: DataFrame) -> DataFrame:
    """Ids (``gid``) of existing genres named by genre records."""
    keyed = records.select("entity", canonical_id("entity_id").alias("gid"))
    genres = keyed.where((F.col("entity") == "genre") & F.col("gid").isNotNull()).select("gid")
    return nest.genre_keys(cat).join(genres, "gid", "left_semi")


AFFECTED = {"movies": affected_film_keys, "persons": affected_person_keys, "genres": affected_genre_keys}


def fanout(cat: Catalog, feed: DataFrame) -> DataFrame:
    """Per distinct (entity, entity_id): how many existing films' movie documents its change rebuilds.

    Per-person and per-genre counts come from distinct (key, film) pairs
    counted with a partial aggregation, so a genre on a third of all links is
    counted across many tasks.
    """
    rows = feed.select("entity", "entity_id").distinct()
    keyed = rows.withColumn("k", canonical_id("entity_id"))
    films = nest.film_keys(cat)
    person_counts = (nest.credits(cat).where(F.col("pid").isNotNull())
                     .join(films, "fid", "left_semi").join(nest.person_keys(cat), "pid", "left_semi")
                     .select(F.lit("person").alias("entity"), F.col("pid").alias("k"), "fid").distinct())
    genre_counts = (nest.genre_links(cat).where(F.col("gid").isNotNull())
                    .join(films, "fid", "left_semi").join(nest.genre_keys(cat), "gid", "left_semi")
                    .select(F.lit("genre").alias("entity"), F.col("gid").alias("k"), "fid").distinct())
    film_counts = films.select(F.lit("film_work").alias("entity"), F.col("fid").alias("k"), "fid")
    counts = (film_counts.unionByName(person_counts).unionByName(genre_counts)
              .join(keyed.select("entity", "k").where(F.col("k").isNotNull()).distinct(), ["entity", "k"],
                    "left_semi")
              .groupBy("entity", "k").agg(F.count(F.lit(1)).alias("movies")))
    return (keyed.join(counts, ["entity", "k"], "left")
            .select("entity", "entity_id", F.coalesce("movies", F.lit(0)).cast("long").alias("movies")))
