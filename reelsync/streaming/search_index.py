"""Keeping an existing search index current from the change feed, deletions included.

The index already holds documents, some of them older than anything that the tables
say. A change therefore touches a document when the tables link the two, or when the
stored document names the changed row: only so does a deleted film leave the
filmographies, and a deleted person the casts, that still list them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelsync.functions.json import document_source
from reelsync.operators.feed import AFFECTED
from reelsync.operators.validate import with_errors
from reelsync.plans.delivery import MOVIE_ERRORS_SQL, PERSON_ERRORS_SQL
from reelsync.plans.oracle_sql import MOVIE_DOCS, PERSON_DOCS, with_views
from reelsync.plans.selection import build_documents
from reelsync.session import fresh_workspace
from reelsync.sinks.staging import stage, staged
from reelsync.sinks.store import Collection, now, quarantine
from reelsync.sources.catalog import Catalog
from reelsync.sources.schemas import DOCUMENTS, MOVIE_DOCUMENT, PERSON_DOCUMENT
from reelsync.streaming.changes import read_changes

#: A change to an indexed document: its new source, or null where it is removed.
INDEX_CHANGE = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("source", T.StringType())])

#: The kind of row that is documented in each collection.
ENTITIES = {"movies": "film_work", "persons": "person"}


def stored_references(movies: DataFrame, persons: DataFrame) -> DataFrame:
    """``collection, doc_id`` of each stored document with the rows (``entity, id``) that it names, once for each time."""
    movie = movies.select("doc_id", F.from_json("source", MOVIE_DOCUMENT).alias("d"))
    person = persons.select("doc_id", F.from_json("source", PERSON_DOCUMENT).alias("d"))
    parts = [docs.select(F.lit(collection).alias("collection"), "doc_id", F.lit(entity).alias("entity"),
                         F.explode(f"d.{field}.id").alias("id"))
             for docs, collection, field, entity in ((movie, "movies", "actors", "person"), (movie, "movies", "writers", "person"),
                                                     (movie, "movies", "genre", "genre"), (person, "persons", "films", "film_work"))]
    return functools.reduce(DataFrame.union, parts)


def touched_documents(cat: Catalog, collection: str, records: DataFrame, references: DataFrame) -> DataFrame:
    """``doc_id`` of every document of ``collection`` that the change records touch, in the catalog or not."""
    changed = records.select("entity", F.lower("entity_id").alias("id")).distinct()
    own = changed.where(F.col("entity") == ENTITIES[collection]).select("id")
    linked = AFFECTED[collection](cat, records.select("entity", "entity_id").distinct())
    named = references.where(F.col("collection") == collection).join(changed, ["entity", "id"], "left_semi").select("doc_id")
    return own.union(linked).union(named).distinct().toDF("doc_id")


def apply_batch(cat: Catalog, root: str, collection: str, records: DataFrame, references: DataFrame, write: str) -> None:
    """Write what the change records do to the indexed documents of ``collection``.

    A touched document is built anew; one that the catalog does not give is removed, and
    one that is invalid is quarantined and stays as it was.
    """
    built = now()
    with staged(touched_documents(cat, collection, records, references), f"{collection}-touched", root) as touched:
        # documents have ids in lower case, and those of the index compare exactly
        wanted = touched.where(F.col("doc_id") == F.lower("doc_id"))
        with staged(with_errors(build_documents(cat, collection, wanted), collection), f"{collection}-checked", root) as docs:
            quarantine(root, docs, collection)
            sources = docs.select(F.col("id").alias("doc_id"), document_source(DOCUMENTS[collection].fieldNames()).alias("source"),
                                  "errors", "modified")
            gone = touched.join(sources.select("doc_id"), "doc_id", "left_anti").select(
                "doc_id", F.lit(None).cast("string").alias("source"), F.array().cast("array<string>").alias("errors"),
                F.lit(None).cast("timestamp").alias("modified"))
            _changes(cat.spark, root, collection).write(sources.union(gone), write, built)


def _changes(spark: SparkSession, root: str, collection: str) -> Collection:
    return Collection(spark, root, f"{collection}-changes", INDEX_CHANGE, "doc_id")


def start_index_stream(changes: DataFrame, catalog_factory: Callable[[], Catalog], root: str, references: DataFrame,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the changes to the indexed movies and persons below ``root`` current from the ``changes`` stream.

    An epoch that is replayed after a restart replaces what it wrote.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        with closing(catalog_factory()) as cat:
            for collection in ENTITIES:
                apply_batch(cat, root, collection, batch, references, f"epoch-{epoch}")

    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def current_index(spark: SparkSession, root: str, collection: str, snapshot: DataFrame) -> DataFrame:
    """``index_name, doc_id, source`` of the index: the snapshot with the changes below ``root``."""
    changed = _changes(spark, root, collection).read()
    kept = snapshot.select("doc_id", "source").join(changed, "doc_id", "left_anti")
    return kept.union(changed.where(F.col("source").isNotNull())).select(F.lit(collection).alias("index_name"), "doc_id", "source")


def stream_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indexed movies and persons after a stream has applied the whole change feed."""
    root = fresh_workspace(spark, "index-stream")
    cat = Catalog(spark, tables_dir)
    references = stage(stored_references(cat.index_snapshot, cat.person_snapshot), "references", root)
    start_index_stream(read_changes(spark, f"{tables_dir}/change_feed.parquet"), lambda: Catalog(spark, tables_dir), root,
                       references, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    return current_index(spark, root, "movies", cat.index_snapshot).union(
        current_index(spark, root, "persons", cat.person_snapshot))


def _stored_ids(table: str, field: str) -> str:
    return f"SELECT doc_id, unnest(json_extract_string(source, '$.{field}[*].id')) AS ref FROM {table}"


STREAM_SEARCH_INDEX_SQL = with_views(MOVIE_DOCS, PERSON_DOCS) + f""",
e AS (SELECT DISTINCT entity, lower(entity_id) AS k FROM change_feed),
movies_touched AS (
  SELECT k AS id FROM e WHERE entity = 'film_work'
  UNION SELECT f.id FROM pfw JOIN p ON p.k = pfw.pid JOIN e ON e.entity = 'person' AND e.k = p.k JOIN f ON f.k = pfw.fid
  UNION SELECT f.id FROM gfw JOIN g ON g.k = gfw.gid JOIN e ON e.entity = 'genre' AND e.k = g.k JOIN f ON f.k = gfw.fid
  UNION SELECT doc_id FROM ({_stored_ids('index_snapshot', 'actors')}) JOIN e ON entity = 'person' AND k = ref
  UNION SELECT doc_id FROM ({_stored_ids('index_snapshot', 'writers')}) JOIN e ON entity = 'person' AND k = ref
  UNION SELECT doc_id FROM ({_stored_ids('index_snapshot', 'genre')}) JOIN e ON entity = 'genre' AND k = ref),
persons_touched AS (
  SELECT k AS id FROM e WHERE entity = 'person'
  UNION SELECT pfw.pid FROM pfw JOIN p ON p.k = pfw.pid JOIN f ON f.k = pfw.fid JOIN e ON e.entity = 'film_work' AND e.k = f.k
  UNION SELECT doc_id FROM ({_stored_ids('person_snapshot', 'films')}) JOIN e ON entity = 'film_work' AND k = ref),
built AS (
  SELECT 'movies' AS index_name, id, len({MOVIE_ERRORS_SQL}) = 0 AS valid,
         to_json({{'id': id, 'title': title, 'description': description, 'imdb_rating': imdb_rating, 'genre': genre,
                  'actors': actors, 'actors_names': actors_names, 'writers': writers, 'writers_names': writers_names,
                  'director': director}})::VARCHAR AS source FROM md WHERE id IN (FROM movies_touched)
  UNION ALL
  SELECT 'persons', id, len({PERSON_ERRORS_SQL}) = 0, to_json({{'id': id, 'name': name, 'films': films}})::VARCHAR
  FROM pd WHERE id IN (FROM persons_touched)),
stored AS (
  SELECT 'movies' AS index_name, doc_id, source, doc_id IN (FROM movies_touched) AS touched FROM index_snapshot
  UNION ALL SELECT 'persons', doc_id, source, doc_id IN (FROM persons_touched) FROM person_snapshot)
SELECT index_name, id AS doc_id, source FROM built WHERE valid
UNION ALL
SELECT index_name, doc_id, source FROM stored
WHERE NOT touched OR EXISTS (FROM built b WHERE b.index_name = stored.index_name AND b.id = stored.doc_id AND NOT b.valid)
"""
