"""Catalog joins, nested parts and data-quality reports as queries.

Each function takes the folder of the catalog tables and returns a DataFrame;
the building blocks live in :mod:`reelsync.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.operators import feed, nest, quality, validate
from reelsync.plans import selection
from reelsync.plans.delivery import GENRE_ERRORS_SQL, MOVIE_ERRORS_SQL, PERSON_ERRORS_SQL
from reelsync.plans.oracle_sql import (FILM_PARTS, GENRE_DOCS, GENRE_LIST, LATEST_CURSORS, MOVIE_DOCS,
                                       PARSED_CURSORS, PERSON_DOCS, UUID_RE, canon, names, people, with_views)
from reelsync.session import fresh_workspace
from reelsync.sources.catalog import Catalog
from reelsync.sources.cursors import current_cursors, cursor_values
from reelsync.sources.schemas import STATE_KEYS


# --------------------------------------------------------------------------- joins and nesting

def film_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film with each credit naming it and the credited person (films without credits kept)."""
    return nest.film_credits(Catalog(spark, tables_dir))


def film_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film with each genre link naming it and the linked genre (films without links kept)."""
    return nest.film_genres(Catalog(spark, tables_dir))


def used_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres that at least one existing film links to."""
    return nest.used_genres(Catalog(spark, tables_dir))


def person_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit rows whose person and film both exist, with names and titles."""
    return nest.person_films(Catalog(spark, tables_dir))


def people_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the distinct actors and writers as id-name objects."""
    return nest.people_by_role(Catalog(spark, tables_dir))


def names_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the distinct names of its directors, actors and writers."""
    return nest.names_by_role(Catalog(spark, tables_dir))


def genres_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, its distinct genres as id-name objects."""
    return nest.genres_per_film(Catalog(spark, tables_dir))


def roles_per_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (person, film) credit, every role held, repeats and NULLs kept."""
    return nest.roles_per_credit(Catalog(spark, tables_dir))


def filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credited person, their films with title and roles."""
    return nest.filmography(Catalog(spark, tables_dir))


# --------------------------------------------------------------------------- change feed

def latest_change_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed compacted to the newest record of each changed row."""
    return feed.latest_per_entity(Catalog(spark, tables_dir).change_feed)


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records timestamp polling misses (changed before the cursor, arrived after its save)."""
    cat = Catalog(spark, tables_dir)
    return feed.missed_by_polling(cat.change_feed, current_cursors(cat.sync_cursor))


def change_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movie documents each changed row forces to be rebuilt."""
    cat = Catalog(spark, tables_dir)
    return feed.fanout(cat, cat.change_feed)


# --------------------------------------------------------------------------- data quality

def ingest_catalog(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Read the catalog with declared schemas, write clean tables, set aside bad ids; counts per table."""
    return quality.ingest(Catalog(spark, tables_dir), out or fresh_workspace(spark, "ingest"))


def clean_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit table without dangling, repeated or misspelt credits; the dangling ones are set aside."""
    clean, dangling = quality.clean_credits(Catalog(spark, tables_dir))
    out = fresh_workspace(spark, "clean-credits")
    dangling.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/person_film_work")
    return spark.read.parquet(f"{out}/person_film_work")


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows pointing at a film, person or genre the catalog does not hold."""
    return quality.orphan_links(Catalog(spark, tables_dir))


def namesake_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full names shared by several persons."""
    return quality.namesakes(Catalog(spark, tables_dir))


def duplicate_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits occurring more than once for the same film, person and role."""
    return quality.duplicate_credits(Catalog(spark, tables_dir))


def hot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films with the most credit rows."""
    return quality.hot_documents(Catalog(spark, tables_dir))


def dirty_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit roles that miss actor, writer or director only by case or blanks, and NULL roles."""
    return quality.dirty_roles(Catalog(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and failing field path, how many documents a full build would quarantine."""
    cat = Catalog(spark, tables_dir)
    parts = []
    for collection in ("movies", "genres", "persons"):
        checked = validate.with_errors(selection.build_documents(cat, collection), collection)
        parts.append(checked.select(F.lit(collection).alias("collection"), F.explode("errors").alias("path"))
                     .groupBy("collection", "path").agg(F.count(F.lit(1)).alias("documents")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sync_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state key: the saved cursor, documents waiting for the next cycle and how far behind it is."""
    cat = Catalog(spark, tables_dir)
    current = cursor_values(cat.sync_cursor)
    parts = []
    for collection, key in STATE_KEYS.items():
        since = F.lit(current[key]).cast("timestamp")
        pending = selection.selected_times(cat, collection, current[key]).agg(
            F.count(F.lit(1)).alias("pending"), F.max("modified").alias("latest_change"))
        lag = (F.unix_micros("latest_change") - F.unix_micros(since)) / F.lit(1_000_000.0)
        parts.append(pending.select(F.lit(key).alias("state_key"), since.alias("cursor"), "pending",
                                    "latest_change", lag.alias("lag_seconds")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------- reference SQL

FILM_CREDITS_SQL = with_views() + """
SELECT f.id AS film_id, p.id AS person_id, p.full_name, l.role
FROM f LEFT JOIN (SELECT pfw.fid, pfw.role, p.k FROM pfw LEFT JOIN p ON p.k = pfw.pid WHERE pfw.fid IS NOT NULL) l
       ON l.fid = f.k
LEFT JOIN p ON p.k = l.k
"""

FILM_GENRES_SQL = with_views() + """
SELECT f.id AS film_id, g.id AS genre_id, g.name AS genre_name
FROM f LEFT JOIN (SELECT gfw.fid, g.k FROM gfw LEFT JOIN g ON g.k = gfw.gid WHERE gfw.fid IS NOT NULL) l
       ON l.fid = f.k
LEFT JOIN g ON g.k = l.k
"""

USED_GENRES_SQL = with_views() + """
SELECT DISTINCT g.id, g.name FROM g JOIN gfw ON gfw.gid = g.k JOIN f ON f.k = gfw.fid
"""

PERSON_FILMS_SQL = with_views() + """
SELECT p.id AS person_id, p.full_name, f.id AS film_id, f.title, pfw.role
FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid
"""

PEOPLE_BY_ROLE_SQL = with_views(FILM_PARTS) + f"""
SELECT f.id, {people('actor')} AS actors, {people('writer')} AS writers FROM f
"""

NAMES_BY_ROLE_SQL = with_views(FILM_PARTS) + f"""
SELECT f.id, {names('director')} AS director, {names('actor')} AS actors_names, {names('writer')} AS writers_names FROM f
"""

GENRES_PER_FILM_SQL = with_views(FILM_PARTS) + f"""
SELECT f.id, {GENRE_LIST} AS genre FROM f
"""

ROLES_PER_CREDIT_SQL = with_views() + """
SELECT p.k AS person_id, f.k AS film_work_id, list_sort(list(pfw.role), 'ASC', 'NULLS FIRST') AS roles
FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid
GROUP BY p.k, f.k
"""

FILMOGRAPHY_SQL = with_views() + """,
pf AS (SELECT p.k AS pid, f.k AS fid, any_value(f.title) AS title,
              list_sort(list(pfw.role), 'ASC', 'NULLS FIRST') AS roles
       FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid GROUP BY p.k, f.k)
SELECT pid AS id, list_sort(list({'id': fid, 'title': title, 'roles': roles})) AS films FROM pf GROUP BY pid
"""

LATEST_CHANGE_PER_ENTITY_SQL = """
WITH r AS (SELECT DISTINCT seq, entity, entity_id, op, modified FROM change_feed)
SELECT entity, entity_id, arg_max(seq, (modified, seq)) AS seq, arg_max(op, (modified, seq)) AS op,
       max(modified) AS modified, count(DISTINCT seq) AS records
FROM r GROUP BY entity, entity_id
"""

LATE_CHANGES_SQL = "WITH " + PARSED_CURSORS.strip() + ",\n" + LATEST_CURSORS.strip() + """,
r AS (SELECT DISTINCT seq, entity, entity_id, modified, arrived FROM change_feed),
k AS (SELECT * FROM (VALUES ('film_work', 'movies_timestamp'), ('person', 'persons_timestamp'),
                            ('genre', 'genres_timestamp')) t(entity, state_key))
SELECT r.seq, r.entity, r.entity_id, r.modified, r.arrived
FROM r JOIN k ON k.entity = r.entity JOIN cursors c ON c.state_key = k.state_key
WHERE c.cursor IS NOT NULL AND r.modified <= c.cursor AND r.arrived > c.saved_at
"""

CHANGE_FANOUT_SQL = with_views() + f""",
e AS (SELECT DISTINCT entity, entity_id, {canon('entity_id')} AS k FROM change_feed),
hits AS (
  SELECT 'film_work' AS entity, f.k AS k, f.k AS fid FROM f WHERE f.k IS NOT NULL
  UNION ALL
  SELECT 'person', p.k, f.k FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid
  UNION ALL
  SELECT 'genre', g.k, f.k FROM gfw JOIN g ON g.k = gfw.gid JOIN f ON f.k = gfw.fid)
SELECT e.entity, e.entity_id, count(DISTINCT hits.fid) AS movies
FROM e LEFT JOIN hits ON hits.entity = e.entity AND hits.k = e.k
GROUP BY e.entity, e.entity_id
"""


def _valid(col: str) -> str:
    return f"regexp_full_match(lower({col}), '{UUID_RE}')"


INGEST_CATALOG_SQL = f"""
SELECT 'film_work' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE {_valid('id')}) AS rows_kept,
       count(*) FILTER (WHERE id IS NULL OR NOT {_valid('id')}) AS rows_rejected FROM film_work
UNION ALL
SELECT 'person', count(*), count(*) FILTER (WHERE {_valid('id')}),
       count(*) FILTER (WHERE id IS NULL OR NOT {_valid('id')}) FROM person
UNION ALL
SELECT 'genre', count(*), count(*) FILTER (WHERE {_valid('id')}),
       count(*) FILTER (WHERE id IS NULL OR NOT {_valid('id')}) FROM genre
UNION ALL
SELECT 'person_film_work', count(*), count(*) FILTER (WHERE {_valid('film_work_id')} AND {_valid('person_id')}),
       count(*) FILTER (WHERE NOT coalesce({_valid('film_work_id')} AND {_valid('person_id')}, false))
FROM person_film_work
UNION ALL
SELECT 'genre_film_work', count(*), count(*) FILTER (WHERE {_valid('film_work_id')} AND {_valid('genre_id')}),
       count(*) FILTER (WHERE NOT coalesce({_valid('film_work_id')} AND {_valid('genre_id')}, false))
FROM genre_film_work
"""

CLEAN_CREDITS_SQL = with_views() + """,
named AS (
  SELECT *, lower(trim(role, chr(32) || chr(9) || chr(10) || chr(13))) AS plain FROM person_film_work)
SELECT f.k AS film_work_id, p.k AS person_id,
       CASE WHEN plain IN ('actor', 'writer', 'director') THEN plain ELSE role END AS role,
       min(n.created) AS created, count(*) AS copies
FROM named n JOIN f ON f.k = lower(n.film_work_id) JOIN p ON p.k = lower(n.person_id)
GROUP BY ALL
"""

ORPHAN_LINKS_SQL = with_views() + f""",
links AS (
  SELECT 'person_film_work' AS table_name, film_work_id, person_id AS target_id,
         {canon('film_work_id')} AS fid, {canon('person_id')} AS tid, 'p' AS kind FROM person_film_work
  UNION ALL
  SELECT 'genre_film_work', film_work_id, genre_id, {canon('film_work_id')}, {canon('genre_id')}, 'g'
  FROM genre_film_work),
checked AS (
  SELECT l.*, l.fid IN (SELECT k FROM f WHERE k IS NOT NULL) AS has_film,
         CASE WHEN kind = 'p' THEN l.tid IN (SELECT k FROM p WHERE k IS NOT NULL)
              ELSE l.tid IN (SELECT k FROM g WHERE k IS NOT NULL) END AS has_target
  FROM links l)
SELECT table_name, film_work_id, target_id,
       CASE WHEN NOT coalesce(has_film, false) AND NOT coalesce(has_target, false) THEN 'both'
            WHEN NOT coalesce(has_film, false) THEN 'film' ELSE 'target' END AS missing,
       count(*) AS rows
FROM checked WHERE NOT coalesce(has_film, false) OR NOT coalesce(has_target, false)
GROUP BY table_name, film_work_id, target_id, missing
"""

NAMESAKE_PERSONS_SQL = """
SELECT full_name, count(*) AS persons, list_sort(list(id)) AS ids
FROM person WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) > 1
"""

DUPLICATE_CREDITS_SQL = """
SELECT lower(film_work_id) AS film_work_id, lower(person_id) AS person_id, role, count(*) AS copies
FROM person_film_work GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

HOT_DOCUMENTS_SQL = with_views() + """
SELECT fid AS film_id, credits, CAST(row_number() OVER (ORDER BY credits DESC, fid) AS INTEGER) AS rank
FROM (SELECT pfw.fid, count(*) AS credits FROM pfw WHERE pfw.fid IN (SELECT k FROM f) GROUP BY pfw.fid)
ORDER BY credits DESC, fid LIMIT 10
"""

DIRTY_ROLES_SQL = """
SELECT role, CASE WHEN role IS NOT NULL THEN lower(trim(role)) END AS meant, count(*) AS credits
FROM person_film_work
WHERE role IS NULL OR (lower(trim(role)) IN ('actor', 'writer', 'director')
                       AND role NOT IN ('actor', 'writer', 'director'))
GROUP BY role
"""

VALIDATION_SUMMARY_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS) + f""",
errs AS (
  SELECT 'movies' AS collection, unnest({MOVIE_ERRORS_SQL}) AS path FROM md
  UNION ALL SELECT 'genres', unnest({GENRE_ERRORS_SQL}) FROM gd
  UNION ALL SELECT 'persons', unnest({PERSON_ERRORS_SQL}) FROM pd)
SELECT collection, path, count(*) AS documents FROM errs GROUP BY collection, path
"""

SYNC_BACKLOG_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS, PARSED_CURSORS, LATEST_CURSORS,
                              selection.SELECTED_ALL) + """,
keys AS (SELECT * FROM (VALUES ('movies_timestamp'), ('genres_timestamp'), ('persons_timestamp')) t(state_key))
SELECT keys.state_key, c.cursor,
       (SELECT count(*) FROM sel WHERE sel.state_key = keys.state_key) AS pending,
       (SELECT max(modified) FROM sel WHERE sel.state_key = keys.state_key) AS latest_change,
       (epoch_us((SELECT max(modified) FROM sel WHERE sel.state_key = keys.state_key)) - epoch_us(c.cursor))
         / 1000000.0 AS lag_seconds
FROM keys LEFT JOIN cursors c ON c.state_key = keys.state_key
"""
