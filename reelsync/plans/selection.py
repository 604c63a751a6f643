"""What one sync cycle would deliver: selections, change times, order and slices.

Every query here reads the current cursors from the saved state (three rows)
and turns them into literal filters; none of them writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.timestamps import latest, legacy_credit_modified
from reelsync.operators import changes, nest, ordering
from reelsync.plans import documents
from reelsync.plans.oracle_sql import (FILM_CHANGE_TIMES, GENRE_DOCS, LATEST_CURSORS, MOVIE_DOCS,
                                       PARSED_CURSORS, PERSON_DOCS, with_views)
from reelsync.sinks.staging import stage
from reelsync.sources.catalog import Catalog
from reelsync.sources.cursors import cursor_values
from reelsync.sources.schemas import STATE_KEYS

SLICE_SIZE = 10_000


def changed_keys(cat: Catalog, collection: str, since, lookback=None, until=None, links: bool = False) -> DataFrame:
    """Keys of the documents of ``collection`` that a change after ``since`` (and not after ``until``) makes stale.

    ``changed`` is the latest of these changes. With ``links``, a new credit or genre link is a change too.
    """
    if collection == "movies":
        keys = changes.changed_film_keys(cat, since, lookback, until)
    elif collection == "genres":
        keys = changes.changed_genre_keys(cat, since, until)
    elif collection == "persons":
        keys = changes.changed_person_keys(cat, since, until)
    else:
        raise ValueError(f"unknown collection {collection}")
    if links:
        key = keys.columns[0]
        both = keys.union(changes.newly_linked_keys(cat, collection, since, until).select(*keys.columns))
        keys = both.groupBy(key).agg(F.max("changed").alias("changed"))
    return keys


def build_documents(cat: Catalog, collection: str, ids: DataFrame | None = None) -> DataFrame:
    """Whole documents of ``collection`` (restricted to ``ids`` when given), with ``modified``."""
    if collection == "movies":
        return documents.build_movie_documents(cat, ids)
    if collection == "genres":
        return documents.build_genre_documents(cat, ids)
    if collection == "persons":
        return documents.build_person_documents(cat, ids)
    raise ValueError(f"unknown collection {collection}")


def selected_documents(cat: Catalog, collection: str, since, lookback=None) -> DataFrame:
    """The documents a cycle from ``since`` delivers, each rebuilt whole from current rows.

    With a cursor, the affected keys restrict every input of the build (films,
    credits, links). Spark does not reuse a subplan across those restrictions,
    so the keys are written once to the shared folder. Without one, every
    document that has a change time is selected and no keys are needed.
    """
    if since is None:
        return build_documents(cat, collection).where(F.col("modified").isNotNull())
    return build_documents(cat, collection, stage(changed_keys(cat, collection, since, lookback),
                                                  f"{collection}-keys"))


def selected_times(cat: Catalog, collection: str, since) -> DataFrame:
    """id and modified of the selected documents, without building their nested fields.

    With a cursor, the latest change after it that touches a document is the latest of
    all, so the selection already holds the time and the links are not read again.
    """
    if since is not None:
        return changed_keys(cat, collection, since).toDF("id", "modified")
    if collection == "movies":
        times = changes.film_change_times(cat)
    elif collection == "genres":
        times = documents.build_genre_documents(cat)
    else:
        times = person_change_times(cat)
    return times.where(F.col("modified").isNotNull()).select("id", "modified")


def person_change_times(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """id and modified of each documented person (of ``ids`` when given)."""
    pairs = nest.restrict(nest.credit_pairs(cat), "pid", ids)
    return pairs.groupBy(F.col("pid").alias("id")).agg(
        F.max(latest(F.col("film_modified"), F.col("person_modified"))).alias("modified"))


# --------------------------------------------------------------------------- queries

def _cursor(cat: Catalog, collection: str):
    return cursor_values(cat.sync_cursor)[STATE_KEYS[collection]]


def changed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films whose movie document changed after the current movies cursor."""
    cat = Catalog(spark, tables_dir)
    return changes.changed_film_keys(cat, _cursor(cat, "movies")).select(F.col("fid").alias("id"))


def changed_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used genres changed after the current genres cursor."""
    cat = Catalog(spark, tables_dir)
    return changes.changed_genre_keys(cat, _cursor(cat, "genres")).select(F.col("gid").alias("id"))


def changed_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documented persons changed, or credited in a film changed, after the persons cursor."""
    cat = Catalog(spark, tables_dir)
    return changes.changed_person_keys(cat, _cursor(cat, "persons")).select(F.col("pid").alias("id"))


def changed_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(person, film) pairs whose credit rows pass the legacy pre-grouping change filter."""
    cat = Catalog(spark, tables_dir)
    rows = changes.changed_credit_rows(cat, _cursor(cat, "persons"))
    return rows.select(F.col("pid").alias("person_id"), F.col("fid").alias("film_work_id")).distinct()


def credit_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (person, film) credit: the later change time, fixed and as the legacy build computes it."""
    pairs = nest.credit_pairs(Catalog(spark, tables_dir))
    per_pair = pairs.groupBy("pid", "fid").agg(F.first("film_modified").alias("fm"),
                                               F.first("person_modified").alias("pm"))
    fm, pm = F.col("fm"), F.col("pm")
    return per_pair.select(F.col("pid").alias("person_id"), F.col("fid").alias("film_work_id"),
                           latest(fm, pm).alias("modified"),
                           legacy_credit_modified(fm, pm).alias("compat_modified"))


def film_latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: its own, its people's and its genres' latest change time, and the latest of all."""
    times = changes.film_change_times(Catalog(spark, tables_dir))
    return times.select("id", "film_modified", "people_modified", "genres_modified", "modified")


def compat_persons_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person documents as the legacy incremental build makes them (changed credits only)."""
    cat = Catalog(spark, tables_dir)
    rows = changes.changed_credit_rows(cat, _cursor(cat, "persons"))
    return documents.build_person_documents(cat, pairs=rows, compat=True)


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents a first sync (no saved cursor) delivers to each collection."""
    cat = Catalog(spark, tables_dir)
    parts = [selected_times(cat, name, None).select(F.lit(name).alias("collection"), "id")
             for name in ("movies", "genres", "persons")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def change_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed movie documents in delivery order: oldest change first, ties by id."""
    cat = Catalog(spark, tables_dir)
    times = selected_times(cat, "movies", _cursor(cat, "movies"))
    return ordering.positions(times, ["modified", "id"]).select("id", "modified", "position")


def change_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed movie documents cut into commit slices of 10,000, ties never split."""
    cat = Catalog(spark, tables_dir)
    times = selected_times(cat, "movies", _cursor(cat, "movies"))
    return ordering.time_slices(times, "modified", SLICE_SIZE).select("id", "modified", "slice")


def next_cursors(cat: Catalog) -> DataFrame:
    """Per state key: current cursor and the next one (latest selected change, never lower)."""
    current = cursor_values(cat.sync_cursor)
    rows = []
    for collection, key in STATE_KEYS.items():
        since = current[key]
        top = selected_times(cat, collection, since).agg(F.max("modified").alias("top"))
        rows.append(top.select(F.lit(key).alias("state_key"),
                               F.lit(since).cast("timestamp").alias("cursor"),
                               latest(F.col("top"), F.lit(since).cast("timestamp")).alias("next_cursor")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor each collection would save after delivering its selected documents."""
    return next_cursors(Catalog(spark, tables_dir)).select("state_key", "next_cursor")


def sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state key and commit slice: documents one cycle delivers and their latest change."""
    cat = Catalog(spark, tables_dir)
    current = cursor_values(cat.sync_cursor)
    parts = []
    for collection, key in STATE_KEYS.items():
        since = current[key]
        sliced = ordering.time_slices(selected_times(cat, collection, since), "modified", SLICE_SIZE)
        parts.append(sliced.groupBy("slice").agg(
            F.count(F.lit(1)).alias("documents"), F.max("modified").alias("max_modified")
        ).select(F.lit(key).alias("state_key"), "slice", F.lit(since).cast("timestamp").alias("start_cursor"),
                 "documents", "max_modified"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_affected_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movie documents the next cycle rebuilds, counted before building any.

    Only keys flow through this plan (no nesting, no document fields), and the
    semi-join yields each film once, so the count is exact at the cost of an
    estimate.
    """
    cat = Catalog(spark, tables_dir)
    keys = changes.changed_film_keys(cat, _cursor(cat, "movies"))
    return keys.agg(F.count(F.lit(1)).cast("double").alias("estimate"))


def approx_slice_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-time bounds cutting a first movies backfill into slices of about 10,000 documents.

    Each bound is the change time whose rank is nearest k * 10,000; a tie
    group can make the nearest one miss the target, never by more than needed.
    """
    times = selected_times(Catalog(spark, tables_dir), "movies", None)
    return ordering.nearest_rank_bounds(times, "modified", SLICE_SIZE)


# --------------------------------------------------------------------------- reference SQL

_CURSORS = PARSED_CURSORS.strip() + ",\n" + LATEST_CURSORS.strip()


def _cursor_of(key: str) -> str:
    return f"(SELECT cursor FROM cursors WHERE state_key = '{key}')"


def _passes(col: str, key: str) -> str:
    return f"(CASE WHEN {_cursor_of(key)} IS NULL THEN {col} IS NOT NULL ELSE {col} > {_cursor_of(key)} END)"


FILM_LATEST_CHANGE_SQL = with_views(FILM_CHANGE_TIMES) + """
SELECT id, film_modified, people_modified, genres_modified, modified FROM flc
"""

CHANGED_MOVIES_SQL = with_views(FILM_CHANGE_TIMES, _CURSORS) + f"""
SELECT id FROM flc WHERE {_passes('modified', 'movies_timestamp')}
"""

CHANGED_GENRES_SQL = with_views(GENRE_DOCS, _CURSORS) + f"""
SELECT id FROM gd WHERE {_passes('modified', 'genres_timestamp')}
"""

CHANGED_GENRE_DOCUMENTS_SQL = with_views(GENRE_DOCS, _CURSORS) + f"""
SELECT id, name, description, modified FROM gd WHERE {_passes('modified', 'genres_timestamp')}
"""

CHANGED_PERSONS_SQL = with_views(_CURSORS) + f""",
cr AS (SELECT p.k AS pid, p.modified AS pm, f.modified AS fm
       FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid)
SELECT DISTINCT pid AS id FROM cr
WHERE {_passes('pm', 'persons_timestamp')} OR {_passes('fm', 'persons_timestamp')}
"""

CHANGED_CREDITS_SQL = with_views(_CURSORS) + f""",
cr AS (SELECT p.k AS pid, f.k AS fid, p.modified AS pm, f.modified AS fm
       FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid)
SELECT DISTINCT pid AS person_id, fid AS film_work_id FROM cr
WHERE {_passes('pm', 'persons_timestamp')} OR {_passes('fm', 'persons_timestamp')}
"""

CREDIT_MODIFIED_SQL = with_views() + """
SELECT DISTINCT p.k AS person_id, f.k AS film_work_id,
       greatest(f.modified, p.modified) AS modified,
       CASE WHEN f.modified >= p.modified THEN f.modified ELSE p.modified END AS compat_modified
FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid
"""

COMPAT_PERSONS_SYNC_SQL = with_views(_CURSORS) + f""",
cr AS (SELECT p.k AS pid, f.k AS fid, p.full_name, f.title, pfw.role, p.modified AS pm, f.modified AS fm
       FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid
       WHERE {_passes('p.modified', 'persons_timestamp')} OR {_passes('f.modified', 'persons_timestamp')}),
pf AS (SELECT pid, fid, any_value(full_name) AS name, any_value(title) AS title,
              list_sort(list(role), 'ASC', 'NULLS FIRST') AS roles,
              any_value(CASE WHEN fm >= pm THEN fm ELSE pm END) AS modified
       FROM cr GROUP BY pid, fid)
SELECT pid AS id, any_value(name) AS name, list_sort(list({{'id': fid, 'title': title, 'roles': roles}})) AS films,
       max(modified) AS modified
FROM pf GROUP BY pid
"""

INITIAL_LOAD_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS) + """
SELECT 'movies' AS collection, id FROM md WHERE modified IS NOT NULL
UNION ALL SELECT 'genres', id FROM gd WHERE modified IS NOT NULL
UNION ALL SELECT 'persons', id FROM pd WHERE modified IS NOT NULL
"""

_SELECTED_MOVIES = f"""
sel AS (SELECT id, modified FROM flc WHERE {_passes('modified', 'movies_timestamp')})
"""

CHANGE_ORDER_SQL = with_views(FILM_CHANGE_TIMES, _CURSORS, _SELECTED_MOVIES) + """
SELECT id, modified, row_number() OVER (ORDER BY modified, id) AS position FROM sel
"""

CHANGE_SLICES_SQL = with_views(FILM_CHANGE_TIMES, _CURSORS, _SELECTED_MOVIES) + """
SELECT id, modified, CAST(floor((rank() OVER (ORDER BY modified) - 1) / 10000) AS BIGINT) AS slice FROM sel
"""

SELECTED_ALL = f"""
sel AS (
  SELECT 'movies_timestamp' AS state_key, modified FROM md
    WHERE {_passes('modified', 'movies_timestamp')}
  UNION ALL SELECT 'genres_timestamp', modified FROM gd WHERE {_passes('modified', 'genres_timestamp')}
  UNION ALL SELECT 'persons_timestamp', modified FROM pd WHERE {_passes('modified', 'persons_timestamp')})
"""

HIGH_WATER_MARK_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS, _CURSORS, SELECTED_ALL) + """,
keys AS (SELECT * FROM (VALUES ('movies_timestamp'), ('genres_timestamp'), ('persons_timestamp')) t(state_key))
SELECT keys.state_key,
       greatest((SELECT max(modified) FROM sel WHERE sel.state_key = keys.state_key),
                (SELECT cursor FROM cursors WHERE cursors.state_key = keys.state_key)) AS next_cursor
FROM keys
"""

SYNC_REPORT_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS, _CURSORS, SELECTED_ALL) + """,
ranked AS (SELECT state_key, modified,
                  CAST(floor((rank() OVER (PARTITION BY state_key ORDER BY modified) - 1) / 10000) AS BIGINT) AS slice
           FROM sel)
SELECT r.state_key, r.slice, any_value(c.cursor) AS start_cursor, count(*) AS documents,
       max(r.modified) AS max_modified
FROM ranked r LEFT JOIN cursors c ON c.state_key = r.state_key
GROUP BY r.state_key, r.slice
"""

APPROX_AFFECTED_MOVIES_SQL = with_views(FILM_CHANGE_TIMES, _CURSORS) + f"""
SELECT CAST(count(*) AS DOUBLE) AS estimate FROM flc
WHERE {_passes('modified', 'movies_timestamp')}
"""
