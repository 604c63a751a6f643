"""Validation, serialisation and index-facing jobs.

Queries that check documents, turn them into what a search index receives
(JSON bodies, index actions, bulk files) or compare them with what an index
already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.ids import canonical_id
from reelsync.functions.json import document_source
from reelsync.functions.timestamps import format_instant
from reelsync.operators import changes, index_checks, validate
from reelsync.plans import documents, selection
from reelsync.plans.oracle_sql import (FILM_CHANGE_TIMES, GENRE_DOCS, LATEST_CURSORS, MOVIE_DOCS,
                                       PARSED_CURSORS, PERSON_DOCS, UUID_RE, with_views)
from reelsync.session import fresh_workspace
from reelsync.sinks.actions import to_actions, write_bulk_files
from reelsync.sinks.staging import stage
from reelsync.sinks.store import quarantine
from reelsync.sources.catalog import Catalog
from reelsync.sources.cursors import cursor_values
from reelsync.sources.schemas import DOCUMENTS, STATE_KEYS


def valid_documents(docs: DataFrame, collection: str) -> DataFrame:
    """Only the documents that pass validation."""
    return validate.with_errors(docs, collection).where(F.size("errors") == 0).drop("errors")


# --------------------------------------------------------------------------- validation

def validate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid movie documents with their failing field paths."""
    return validate.invalid_documents(documents.build_movie_documents(Catalog(spark, tables_dir)), "movies")


def validate_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid genre documents with their failing field paths."""
    return validate.invalid_documents(documents.build_genre_documents(Catalog(spark, tables_dir)), "genres")


def validate_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid person documents with their failing field paths."""
    return validate.invalid_documents(documents.build_person_documents(Catalog(spark, tables_dir)), "persons")


def strict_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents carrying fields the strict movie mapping does not declare."""
    return index_checks.strict_violations(Catalog(spark, tables_dir).index_snapshot)


# --------------------------------------------------------------------------- column jobs

def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw person id of the credits with its canonical form (NULL when malformed)."""
    raw = Catalog(spark, tables_dir).person_film_work.select(F.col("person_id").alias("raw_id")).distinct()
    return raw.select("raw_id", canonical_id("raw_id").alias("canonical_id"))


def coerce_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's rating as the nullable double the document carries."""
    fw = Catalog(spark, tables_dir).film_work
    return fw.select(F.lower("id").alias("id"), F.col("rating").cast("double").alias("imdb_rating"))


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's change time as the ISO-8601 text cursors are saved in."""
    fw = Catalog(spark, tables_dir).film_work
    return fw.select(F.lower("id").alias("id"), format_instant(F.col("modified")).alias("modified_text"))


# --------------------------------------------------------------------------- serialisation

def document_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie document as the JSON body the index receives (NULL fields kept)."""
    docs = documents.build_movie_documents(Catalog(spark, tables_dir))
    return docs.select("id", document_source(DOCUMENTS["movies"].fieldNames()).alias("source"))


def cycle_documents(cat: Catalog, collection: str, since) -> DataFrame:
    """Valid documents one cycle from ``since`` delivers (nothing written)."""
    return valid_documents(selection.selected_documents(cat, collection, since), collection)


def index_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index actions for every document of one cycle of the three collections."""
    cat = Catalog(spark, tables_dir)
    current = cursor_values(cat.sync_cursor)
    parts = [to_actions(cycle_documents(cat, c, current[STATE_KEYS[c]]), c) for c in STATE_KEYS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_bulk_actions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bulk NDJSON export of all three collections, one folder per collection.

    Writes below ``out`` (a fresh workspace folder when not given) and returns
    the exported actions as index_name, doc_id, source, read back from the
    written files' source lines.
    """
    cat = Catalog(spark, tables_dir)
    out = out or fresh_workspace(spark, "bulk-export")
    parts = [to_actions(cycle_documents(cat, c, None), c) for c in STATE_KEYS]
    actions = parts[0].unionByName(parts[1]).unionByName(parts[2])
    write_bulk_files(actions, out)
    lines = spark.read.text(out)  # adds the _index partition column from the folder names
    sources = lines.where(~F.col("value").startswith('{"index":'))
    return sources.select(F.col("_index").alias("index_name"),
                          F.get_json_object("value", "$.id").alias("doc_id"),
                          F.col("value").alias("source"))


# --------------------------------------------------------------------------- index snapshot

def upsert_movies_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after merging one incremental movies cycle into its snapshot by id."""
    cat = Catalog(spark, tables_dir)
    since = cursor_values(cat.sync_cursor)[STATE_KEYS["movies"]]
    delta = stage(cycle_documents(cat, "movies", since), "movies-delta")
    return index_checks.merge_into_index(cat.index_snapshot, delta, "movies")


def reconcile_movies_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document of the index or of a fresh rebuild as current, stale, missing or extra."""
    cat = Catalog(spark, tables_dir)
    rebuilt = valid_documents(documents.build_movie_documents(cat).where(F.col("modified").isNotNull()),
                              "movies")
    return index_checks.reconcile(cat.index_snapshot, rebuilt)


def stale_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents written before the latest change of their film, people or genres."""
    cat = Catalog(spark, tables_dir)
    found = index_checks.stale_documents(cat.index_snapshot, changes.film_change_times(cat))
    return found.withColumn("doc_id", F.lower("doc_id"))


def person_stale_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person documents of the index written before the latest change of the person or a credited film."""
    cat = Catalog(spark, tables_dir)
    return index_checks.stale_documents(cat.person_snapshot, selection.person_change_times(cat))


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between indexed movies and persons that point nowhere or carry an old name."""
    cat = Catalog(spark, tables_dir)
    return index_checks.broken_references(cat.index_snapshot, cat.person_snapshot)


def repair_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actions that bring indexed movies and persons in line with the catalog, also as bulk files."""
    cat = Catalog(spark, tables_dir)
    out = fresh_workspace(spark, "repair")
    parts = []
    for collection, snapshot in (("movies", cat.index_snapshot), ("persons", cat.person_snapshot)):
        built = selection.selected_documents(cat, collection, None)
        checked = stage(validate.with_errors(built, collection), f"{collection}-checked")
        quarantine(out, checked, collection)
        parts.append(index_checks.repairs(snapshot, checked.where(F.size("errors") == 0), collection))
    actions = stage(parts[0].union(parts[1]), "repairs")
    write_bulk_files(actions, f"{out}/bulk")
    return actions.select(F.col("_index").alias("index_name"), F.col("_id").alias("doc_id"),
                          F.when(F.col("_source").isNull(), "delete").otherwise("index").alias("action"),
                          F.col("_source").alias("source"))


# --------------------------------------------------------------------------- reference SQL

def _bad_id(col: str) -> str:
    return f"({col} IS NULL OR NOT regexp_full_match({col}, '{UUID_RE}'))"


def _errors(rules: list[tuple[str, str]]) -> str:
    cases = ",\n    ".join(f"CASE WHEN {cond} THEN '{path}' END" for cond, path in rules)
    return f"list_sort(list_distinct(list_filter([\n    {cases}], lambda x: x IS NOT NULL)))"


def _object_rules(name: str) -> list[tuple[str, str]]:
    return [(f"{name} IS NULL", name),
            (f"len(list_filter({name}, lambda e: {_bad_id('e.id')})) > 0", f"{name}[].id"),
            (f"len(list_filter({name}, lambda e: e.name IS NULL)) > 0", f"{name}[].name")]


def _name_rules(name: str) -> list[tuple[str, str]]:
    return [(f"{name} IS NULL", name), (f"len(list_filter({name}, lambda e: e IS NULL)) > 0", f"{name}[]")]


MOVIE_ERRORS_SQL = _errors([(_bad_id("id"), "id"), ("title IS NULL", "title")]
                           + _object_rules("actors") + _object_rules("writers") + _object_rules("genre")
                           + _name_rules("actors_names") + _name_rules("writers_names")
                           + _name_rules("director"))
GENRE_ERRORS_SQL = _errors([(_bad_id("id"), "id"), ("name IS NULL", "name")])
PERSON_ERRORS_SQL = _errors([
    (_bad_id("id"), "id"), ("name IS NULL", "name"), ("films IS NULL", "films"),
    (f"len(list_filter(films, lambda e: {_bad_id('e.id')})) > 0", "films[].id"),
    ("len(list_filter(films, lambda e: e.title IS NULL)) > 0", "films[].title"),
    ("len(list_filter(films, lambda e: e.roles IS NULL)) > 0", "films[].roles"),
    ("len(list_filter(films, lambda e: len(list_filter(e.roles, lambda r: r IS NULL)) > 0)) > 0", "films[].roles[]")])

VALIDATE_MOVIES_SQL = with_views(MOVIE_DOCS) + f"""
SELECT id, errors FROM (SELECT id, {MOVIE_ERRORS_SQL} AS errors FROM md) WHERE len(errors) > 0
"""

VALIDATE_GENRES_SQL = with_views(GENRE_DOCS) + f"""
SELECT id, errors FROM (SELECT id, {GENRE_ERRORS_SQL} AS errors FROM gd) WHERE len(errors) > 0
"""

VALIDATE_PERSONS_SQL = with_views(PERSON_DOCS) + f"""
SELECT id, errors FROM (SELECT id, {PERSON_ERRORS_SQL} AS errors FROM pd) WHERE len(errors) > 0
"""

NORMALIZE_IDS_SQL = f"""
SELECT DISTINCT person_id AS raw_id,
       CASE WHEN regexp_full_match(lower(person_id), '{UUID_RE}') THEN lower(person_id) END AS canonical_id
FROM person_film_work
"""

COERCE_RATING_SQL = "SELECT lower(id) AS id, CAST(rating AS DOUBLE) AS imdb_rating FROM film_work"

FORMAT_TIMESTAMPS_SQL = r"""
SELECT lower(id) AS id,
       CASE WHEN modified IS NULL THEN NULL
            WHEN microsecond(modified) % 1000000 = 0 THEN strftime(modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00'
            ELSE strftime(modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS modified_text
FROM film_work
"""

_CURSORS = PARSED_CURSORS.strip() + ",\n" + LATEST_CURSORS.strip()


def _passes(col: str, key: str) -> str:
    cur = f"(SELECT cursor FROM cursors WHERE state_key = '{key}')"
    return f"(CASE WHEN {cur} IS NULL THEN {col} IS NOT NULL ELSE {col} > {cur} END)"


SYNC_MOVIES_SQL = with_views(MOVIE_DOCS, _CURSORS) + f"""
SELECT id, title, description, imdb_rating, genre, actors, actors_names, writers, writers_names, director
FROM md WHERE {_passes('modified', 'movies_timestamp')} AND len({MOVIE_ERRORS_SQL}) = 0
"""

SYNC_GENRES_SQL = with_views(GENRE_DOCS, _CURSORS) + f"""
SELECT id, name, description FROM gd
WHERE {_passes('modified', 'genres_timestamp')} AND len({GENRE_ERRORS_SQL}) = 0
"""

SYNC_PERSONS_SQL = with_views(PERSON_DOCS, _CURSORS) + f"""
SELECT id, name, films FROM pd
WHERE {_passes('modified', 'persons_timestamp')} AND len({PERSON_ERRORS_SQL}) = 0
"""

LOAD_MOVIES_INDEX_SQL = with_views(MOVIE_DOCS) + f"""
SELECT id, title, description, imdb_rating, genre, actors, actors_names, writers, writers_names, director
FROM md WHERE modified IS NOT NULL AND len({MOVIE_ERRORS_SQL}) = 0
"""

LOAD_GENRES_INDEX_SQL = with_views(GENRE_DOCS) + f"""
SELECT id, name, description FROM gd WHERE modified IS NOT NULL AND len({GENRE_ERRORS_SQL}) = 0
"""

LOAD_PERSONS_INDEX_SQL = with_views(PERSON_DOCS) + f"""
SELECT id, name, films FROM pd WHERE modified IS NOT NULL AND len({PERSON_ERRORS_SQL}) = 0
"""

LOOKBACK_SYNC_MOVIES_SQL = with_views(MOVIE_DOCS, _CURSORS) + f"""
SELECT id, title, description, imdb_rating, genre, actors, actors_names, writers, writers_names, director
FROM md WHERE (CASE WHEN (SELECT cursor FROM cursors WHERE state_key = 'movies_timestamp') IS NULL
                    THEN modified IS NOT NULL
                    ELSE modified > (SELECT cursor FROM cursors WHERE state_key = 'movies_timestamp')
                                    - INTERVAL 24 HOUR END)
  AND len({MOVIE_ERRORS_SQL}) = 0
"""

PERSON_STALE_DOCUMENTS_SQL = with_views(PERSON_DOCS) + """
SELECT s.doc_id, s.indexed_at, pd.modified
FROM person_snapshot s JOIN pd ON pd.id = lower(s.doc_id)
WHERE s.indexed_at < pd.modified
"""

BROKEN_REFERENCES_SQL = """
WITH held AS (
  SELECT 'persons' AS collection, doc_id AS holder, unnest(json_extract(source, '$.actors[*]') || json_extract(source, '$.writers[*]')) AS r
  FROM index_snapshot
  UNION ALL SELECT 'movies', doc_id, unnest(json_extract(source, '$.films[*]')) FROM person_snapshot),
known AS (
  SELECT 'persons' AS collection, doc_id, source ->> '$.name' AS name FROM person_snapshot
  UNION ALL SELECT 'movies', doc_id, source ->> '$.title' FROM index_snapshot),
problems AS (
  SELECT h.collection, h.r ->> '$.id' AS id, h.holder,
         CASE WHEN k.doc_id IS NULL THEN 'missing'
              WHEN k.name IS DISTINCT FROM coalesce(h.r ->> '$.name', h.r ->> '$.title') THEN 'renamed' END AS problem
  FROM held h LEFT JOIN known k ON k.collection = h.collection AND k.doc_id = h.r ->> '$.id')
SELECT collection, id AS doc_id, problem, count(DISTINCT holder) AS documents
FROM problems WHERE id IS NOT NULL AND problem IS NOT NULL GROUP BY ALL
"""

STALE_DOCUMENTS_SQL = with_views(FILM_CHANGE_TIMES) + """
SELECT lower(s.doc_id) AS doc_id, s.indexed_at, flc.modified
FROM index_snapshot s JOIN flc ON flc.id = lower(s.doc_id)
WHERE s.indexed_at < flc.modified
"""
