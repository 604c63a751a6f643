"""Structured Streaming over the change feed.

The feed (one record per change of a film, person or genre, delivered at least
once) is read as a file stream. Sync streams turn each micro-batch into the
set of documents it touches, rebuild those documents whole from the *current*
tables (re-read in every batch, so the listing never goes stale), validate
them and upsert them by id. The write of an epoch is named after the query and
the epoch, so an epoch that is replayed after a restart replaces what it wrote;
progress lives in the stream's checkpoint.

Record hygiene streams deduplicate by ``seq`` (exactly once into a file sink)
and flag late deliveries. Deduplication keeps one state entry per seen
``seq``; give ``horizon`` (an event-time delay on ``arrived``) to bound that
state when redeliveries are known to arrive within it.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsync.operators.feed import AFFECTED
from reelsync.plans.delivery import GENRE_ERRORS_SQL, MOVIE_ERRORS_SQL, PERSON_ERRORS_SQL
from reelsync.plans.oracle_sql import GENRE_DOCS, MOVIE_DOCS, PERSON_DOCS, canon, with_views
from reelsync.plans.selection import build_documents
from reelsync.plans.sync import Target, deliver
from reelsync.session import fresh_workspace
from reelsync.sinks.staging import staged
from reelsync.sinks.store import Ledger
from reelsync.sources.catalog import Catalog
from reelsync.sources.schemas import CHANGE_FEED, DOCUMENTS

log = logging.getLogger(__name__)

LATE_AFTER_SECONDS = 3600


def read_changes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` as a stream, with its declared schema.

    ``path`` is a folder of Parquet files (new files are picked up as they
    land) or a single file, which is read through its folder with a file-name
    filter because a file stream always watches a folder.
    """
    reader = spark.readStream.schema(CHANGE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Asks the path's own file system; tables are often folders with a file's name."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(location) and system.getFileStatus(location).isFile()


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query of this checkpoint; a reset checkpoint gets another."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def sync_batch(catalog_factory: Callable[[], Catalog], target: Target, collection: str,
               batch: DataFrame, write: str) -> None:
    """Rebuild and upsert the documents of ``collection`` that one batch of change records touches."""
    with closing(catalog_factory()) as cat:
        affected = AFFECTED[collection](cat, batch.select("entity", "entity_id").distinct())
        with staged(affected, f"{collection}-keys", target.root) as keys:
            if not keys.isEmpty():
                deliver(target, collection, build_documents(cat, collection, keys), write=write)


def batch_reports(target: Target, collection: str) -> Ledger:
    """One row per micro-batch of a collection's stream."""
    return Ledger(target.spark, f"{target.root}/stream_reports/{collection}",
                  "batch string, collection string, records bigint, rebuilt bigint, written bigint, quarantined bigint", "batch")


def report_batch(target: Target, collection: str, batch: DataFrame, write: str) -> None:
    """Record what ``write`` did with a batch; a batch that is replayed replaces its row."""
    records = batch.select(F.count_distinct("seq")).first()[0]
    counts = target.collection(collection).written(write, valid=False).select(
        F.count(F.lit(1)), F.count_if(F.size("errors") == 0), F.count_if(F.size("errors") > 0)).first()
    batch_reports(target, collection).save((write, collection, records, *counts))


def start_sync_stream(changes: DataFrame, catalog_factory: Callable[[], Catalog], target: Target,
                      collection: str, checkpoint: str, trigger: dict | None = None,
                      report: bool = False) -> StreamingQuery:
    """Start keeping ``collection`` current from the ``changes`` stream.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"processingTime":
    "30 seconds"}`` for a service, ``{"availableNow": True}`` to catch up and stop.
    With ``report``, each micro-batch leaves a row of counts (see :func:`report_batch`).
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        write = f"{_query_id(target.spark, checkpoint)}-{epoch}"
        sync_batch(catalog_factory, target, collection, batch, write)
        if report:
            report_batch(target, collection, batch, write)

    writer = (changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName(f"sync_{collection}_{abs(hash(checkpoint)) % 10**8}"))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def run_sync_streams(spark: SparkSession, feed_path: str, catalog_factory: Callable[[], Catalog],
                     target: Target, checkpoint_root: str, trigger: dict | None = None,
                     retries: int = 8, backoff: float = 1.0, poll: float = 1.0,
                     sleep: Callable[[float], None] = time.sleep, report: bool = False,
                     clock: Callable[[], float] = time.monotonic) -> None:
    """Keep all three collections current from the change feed until every stream ends.

    Each collection has its own stream and checkpoint, see :func:`supervise`. With the
    default 30-second trigger this never returns; with ``{"availableNow": True}`` it
    returns once the feed is consumed.
    """
    def start(collection: str) -> StreamingQuery:
        return start_sync_stream(read_changes(spark, feed_path), catalog_factory, target, collection,
                                 f"{checkpoint_root}/{collection}", trigger, report)

    supervise({c: partial(start, c) for c in DOCUMENTS}, retries, backoff, poll, sleep, clock)


def supervise(streams: dict[str, Callable[[], StreamingQuery]], retries: int = 8, backoff: float = 1.0,
              poll: float = 1.0, sleep: Callable[[float], None] = time.sleep,
              clock: Callable[[], float] = time.monotonic) -> None:
    """Start the named streams and watch over them until all have ended.

    A stream that fails (lost source, state store or index) starts again from its
    checkpoint after an exponential back-off, while the others go on. It may fail
    ``retries`` times in a row; a stream that made progress before it failed has
    recovered, and its count starts anew.
    """
    running: dict[str, StreamingQuery] = {}
    starts, failures = {name: clock() for name in streams}, dict.fromkeys(streams, 0)

    def failed(name: str, error: Exception) -> None:
        failures[name] += 1
        log.warning("%s stream failed (%d): %s", name, failures[name], error)
        if failures[name] > retries:
            raise RuntimeError(f"{name} stream failed {failures[name]} times in a row") from error
        starts[name] = clock() + backoff * 2 ** (failures[name] - 1)

    while True:
        for name in [n for n, at in starts.items() if at <= clock()]:
            del starts[name]
            try:
                running[name] = streams[name]()
            except Exception as error:  # the feed or the checkpoint may come back
                failed(name, error)
        for name, query in [(n, q) for n, q in running.items() if not q.isActive]:
            del running[name]
            if error := query.exception():
                if query.lastProgress:
                    failures[name] = 0
                failed(name, error)
        if not running and not starts:
            return
        sleep(poll)


def dedupe(changes: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per ``seq`` of an at-least-once stream (copies are identical)."""
    if horizon:
        return changes.withWatermark("arrived", horizon).dropDuplicatesWithinWatermark(["seq"])
    return changes.dropDuplicates(["seq"])


def late_records(changes: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS,
                 horizon: str | None = None) -> DataFrame:
    """Distinct records that reached the feed more than ``late_after_seconds`` after their change.

    Filtering first keeps only late records in the deduplication state.
    """
    lateness = (F.unix_micros("arrived") - F.unix_micros("modified")) / F.lit(1_000_000.0)
    late = changes.where(lateness > late_after_seconds)
    return dedupe(late, horizon).select("seq", "entity", "entity_id", "modified", "arrived",
                                       lateness.alias("lateness_seconds"))


def run_to_file_sink(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append ``stream`` to Parquet files at ``out`` exactly once, consuming what is available now."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))


# --------------------------------------------------------------------------- queries

def _stream_sync(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    ws = fresh_workspace(spark, f"stream-{collection}")
    target = Target(spark, ws)
    query = start_sync_stream(read_changes(spark, f"{tables_dir}/change_feed.parquet"),
                              lambda: Catalog(spark, tables_dir), target, collection,
                              f"{ws}/checkpoints/{collection}", {"availableNow": True})
    query.awaitTermination()
    return target.collection(collection).read()


def stream_movies_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies collection after consuming the whole change feed as a stream."""
    return _stream_sync(spark, tables_dir, "movies")


def stream_persons_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persons collection after consuming the whole change feed as a stream."""
    return _stream_sync(spark, tables_dir, "persons")


def stream_genres_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genres collection after consuming the whole change feed as a stream."""
    return _stream_sync(spark, tables_dir, "genres")


def stream_sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, what the streaming syncs did with the whole change feed.

    A document that several micro-batches touched counts once; the counts of each
    micro-batch are written beside the collections.
    """
    ws = fresh_workspace(spark, "stream-report")
    target, feed = Target(spark, ws), f"{tables_dir}/change_feed.parquet"
    run_sync_streams(spark, feed, lambda: Catalog(spark, tables_dir), target, f"{ws}/checkpoints",
                     {"availableNow": True}, poll=0.1, report=True)
    records = Catalog(spark, tables_dir).change_feed.select(F.count_distinct("seq").alias("records"))
    parts = [records.crossJoin(target.collection(c).verdicts().select(  # one row each
        F.count(F.lit(1)).alias("rebuilt"), F.count_if("valid").alias("written"),
        F.count_if(~F.col("valid")).alias("quarantined"))).select(F.lit(c).alias("collection"), "*")
        for c in ("movies", "genres", "persons")]
    return parts[0].union(parts[1]).union(parts[2])


def stream_dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with exactly one row per record, written by a stream to a file sink."""
    ws = fresh_workspace(spark, "stream-dedupe")
    stream = dedupe(read_changes(spark, f"{tables_dir}/change_feed.parquet"))
    run_to_file_sink(stream, f"{ws}/out", f"{ws}/checkpoint").awaitTermination()
    return spark.read.schema(CHANGE_FEED).parquet(f"{ws}/out")


def stream_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change records that arrived more than an hour after their change, as a stream."""
    ws = fresh_workspace(spark, "stream-late")
    stream = late_records(read_changes(spark, f"{tables_dir}/change_feed.parquet"))
    run_to_file_sink(stream, f"{ws}/out", f"{ws}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{ws}/out")


STREAM_DEDUPE_CHANGES_SQL = "SELECT DISTINCT seq, entity, entity_id, op, modified, arrived FROM change_feed"

STREAM_LATE_CHANGES_SQL = """
SELECT DISTINCT seq, entity, entity_id, modified, arrived,
       (epoch_us(arrived) - epoch_us(modified)) / 1000000.0 AS lateness_seconds
FROM change_feed WHERE (epoch_us(arrived) - epoch_us(modified)) / 1000000.0 > 3600
"""

_FEED_KEYS = f"""
e AS (SELECT DISTINCT entity, {canon('entity_id')} AS k FROM change_feed)
"""

STREAM_MOVIES_SYNC_SQL = with_views(MOVIE_DOCS, _FEED_KEYS) + f""",
aff AS (
  SELECT f.id FROM f JOIN e ON e.entity = 'film_work' AND e.k = f.k
  UNION SELECT f.id FROM pfw JOIN p ON p.k = pfw.pid JOIN e ON e.entity = 'person' AND e.k = p.k
                         JOIN f ON f.k = pfw.fid
  UNION SELECT f.id FROM gfw JOIN g ON g.k = gfw.gid JOIN e ON e.entity = 'genre' AND e.k = g.k
                         JOIN f ON f.k = gfw.fid)
SELECT id, title, description, imdb_rating, genre, actors, actors_names, writers, writers_names, director
FROM md WHERE id IN (SELECT id FROM aff) AND len({MOVIE_ERRORS_SQL}) = 0
"""

STREAM_PERSONS_SYNC_SQL = with_views(PERSON_DOCS, _FEED_KEYS) + f""",
aff AS (
  SELECT p.k AS id FROM p JOIN e ON e.entity = 'person' AND e.k = p.k
  UNION SELECT pfw.pid FROM pfw JOIN f ON f.k = pfw.fid JOIN e ON e.entity = 'film_work' AND e.k = f.k)
SELECT id, name, films FROM pd WHERE id IN (SELECT id FROM aff) AND len({PERSON_ERRORS_SQL}) = 0
"""

STREAM_GENRES_SYNC_SQL = with_views(GENRE_DOCS, _FEED_KEYS) + f"""
SELECT id, name, description FROM gd
WHERE id IN (SELECT k FROM e WHERE entity = 'genre') AND len({GENRE_ERRORS_SQL}) = 0
"""
