"""Streaming syncs resume from their checkpoint without loss or repeats."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reelsync.plans.sync import Target
from reelsync.sources.catalog import Catalog
from reelsync.streaming import changes as streams
from reelsync.streaming import search_index
from tests.compare import assert_matches, norm, same_rows
from tests.conftest import data_dir


def _split_feed(spark, tables_dir, folder):
    """Write the feed as four files, oldest records first, and return their paths in order."""
    feed = spark.read.parquet(f"{tables_dir}/change_feed.parquet")
    quarter = F.ntile(4).over(__import__("pyspark.sql").sql.Window.orderBy("seq"))
    parts = feed.withColumn("q", quarter)
    paths = []
    for q in range(1, 5):
        path = f"{folder}/part{q}"
        parts.where(F.col("q") == q).drop("q").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_into(spark, src, dest):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dest)


def test_movies_stream_resumes_to_the_same_collection(spark):
    tables_dir = data_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="reelsync-stream-")
    parts = _split_feed(spark, tables_dir, f"{scratch}/parts")
    feed = f"{scratch}/feed"

    def run(target, checkpoint):
        query = streams.start_sync_stream(streams.read_changes(spark, feed, max_files_per_trigger=1),
                                          lambda: Catalog(spark, tables_dir), target, "movies",
                                          checkpoint, {"availableNow": True})
        query.awaitTermination()

    stopped = Target(spark, f"{scratch}/stopped")
    for part in parts[:2]:
        _copy_into(spark, part, feed)
    run(stopped, f"{scratch}/ckpt-stopped")
    for part in parts[2:]:
        _copy_into(spark, part, feed)
    run(stopped, f"{scratch}/ckpt-stopped")  # restart: picks up only the new files

    whole = Target(spark, f"{scratch}/whole")
    run(whole, f"{scratch}/ckpt-whole")
    one_shot = streams.stream_movies_sync(spark, tables_dir)

    rows = lambda df: [norm(r) for r in df.collect()]
    assert same_rows(rows(stopped.collection("movies").read()), rows(whole.collection("movies").read()))
    assert same_rows(rows(whole.collection("movies").read()), rows(one_shot))


def test_replayed_epoch_writes_nothing_twice(spark):
    tables_dir = data_dir("sf0.001")
    target = Target(spark, tempfile.mkdtemp(prefix="reelsync-epoch-"))
    batch = spark.read.parquet(f"{tables_dir}/change_feed.parquet")
    cat = lambda: Catalog(spark, tables_dir)
    streams.sync_batch(cat, target, "genres", batch, "query-a-0")
    once = target.collection("genres").written("query-a-0").count()
    streams.sync_batch(cat, target, "genres", batch, "query-a-0")
    assert target.collection("genres").written("query-a-0").count() == once > 0
    assert target.collection("genres").writes() == ["query-a-0"]


def test_dedupe_and_late_flags(spark):
    tables_dir = data_dir("odd")
    out = streams.stream_dedupe_changes(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/change_feed.parquet")
    assert out.count() == raw.select("seq").distinct().count()
    late = streams.stream_late_changes(spark, tables_dir).collect()
    assert all(r["lateness_seconds"] > 3600 for r in late)
    assert len({r["seq"] for r in late}) == len(late)


def test_supervised_streams_build_all_three_collections(spark):
    tables_dir = data_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="reelsync-service-")
    target = Target(spark, f"{scratch}/target")
    streams.run_sync_streams(spark, f"{tables_dir}/change_feed.parquet", lambda: Catalog(spark, tables_dir),
                             target, f"{scratch}/checkpoints", {"availableNow": True}, poll=0.2)
    rows = lambda df: [norm(r) for r in df.collect()]
    assert same_rows(rows(target.collection("movies").read()), rows(streams.stream_movies_sync(spark, tables_dir)))
    assert same_rows(rows(target.collection("persons").read()), rows(streams.stream_persons_sync(spark, tables_dir)))
    assert same_rows(rows(target.collection("genres").read()), rows(streams.stream_genres_sync(spark, tables_dir)))


class FakeStream:
    """A stream that has ended: with an error or without, with progress or without."""

    isActive = False

    def __init__(self, error=None, progress=None):
        self.exception, self.lastProgress = lambda: error, progress


def test_failures_count_in_a_row_and_leave_other_streams_alone():
    lost, log, time = ConnectionError("lost"), [], [0.0]  # made-up failures

    def stream(name, runs):
        def start():
            log.append((name, time[0]))
            return next(runs)
        return start

    def sleep(seconds):
        time[0] += seconds

    recovering = stream("a", iter([FakeStream(lost, {"batchId": n}) for n in range(9)] + [FakeStream()]))
    other = stream("b", iter([FakeStream(lost), FakeStream(lost), FakeStream()]))
    streams.supervise({"a": recovering, "b": other}, retries=2, backoff=4, poll=1, sleep=sleep, clock=lambda: time[0])
    assert [at for name, at in log if name == "a"] == [4.0 * n for n in range(10)]
    assert [at for name, at in log if name == "b"] == [0.0, 4.0, 12.0]
    with pytest.raises(RuntimeError, match="3 times in a row"):
        streams.supervise({"a": lambda: FakeStream(lost)}, retries=2, sleep=sleep, clock=lambda: time[0])


def test_the_index_stream_equals_its_sql_and_survives_a_stop(spark, tables_dir):
    found = search_index.stream_search_index(spark, tables_dir)
    assert_matches(found, tables_dir, search_index.STREAM_SEARCH_INDEX_SQL)
    root = tempfile.mkdtemp(prefix="reelsync-index-")
    cat = Catalog(spark, tables_dir)
    feed = f"{root}/feed"
    references = search_index.stored_references(cat.index_snapshot, cat.person_snapshot)
    for part in _split_feed(spark, tables_dir, f"{root}/parts"):  # each start resumes after the last stop
        _copy_into(spark, part, feed)
        search_index.start_index_stream(streams.read_changes(spark, feed), lambda: Catalog(spark, tables_dir), root, references,
                                        f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    movies = search_index.current_index(spark, root, "movies", cat.index_snapshot)
    assert same_rows(*[[norm(r) for r in df.where("index_name = 'movies'").collect()] for df in (movies, found)])
