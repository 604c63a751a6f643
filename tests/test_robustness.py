"""Session zones, replaced tables, folder feeds, overlapping writers and failing sources."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from reelsync.functions.ids import canonical_id
from reelsync.functions.timestamps import format_instant, parse_instant
from reelsync.operators import ordering
from reelsync.operators.index_checks import reconcile
from reelsync.plans import sync
from reelsync.sinks.store import now
from reelsync.sources.catalog import Catalog, SchemaMismatch
from reelsync.sources.schemas import MOVIE_DOCUMENT
from reelsync.streaming import changes
from tests.conftest import data_dir
from tests.test_jobs import _target


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_are_exact_at_clock_changes(new_york):
    texts = ["2021-03-14T02:30:00+00:00", "2021-03-14T07:30:00.000001+00:00", "2021-11-07T05:30:00+00:00",
             "2021-11-07T06:30:00+00:00", "1969-12-31T23:59:59.500000+00:00", "9999-12-31T23:00:00+00:00",
             "2300-06-01T00:00:00.999999+00:00", "9999-12-31T23:59:59.999999+00:00", "0001-01-01T00:00:00.000001+00:00"]
    times = new_york.createDataFrame([(x,) for x in texts], "text string").withColumn("at", parse_instant(F.col("text")))
    assert all(r[0] == r[1] for r in times.select("text", format_instant(F.col("at"))).collect())
    sliced = ordering.time_slices(times, "at", 1).select("text", "slice").collect()
    assert [r["text"] for r in sorted(sliced, key=lambda r: r["slice"])] == sorted(texts)


def test_a_final_line_break_is_not_part_of_an_id_or_time(spark):
    uuid = "00000000-0000-4000-8000-000000000001"
    row = spark.range(1).select(canonical_id(F.lit(uuid)), canonical_id(F.lit(uuid + "\n")),
                                parse_instant(F.lit("2021-01-01T00:00:00Z\n"))).first()
    assert tuple(row) == (uuid, None, None)


def test_a_replaced_table_is_checked_again(spark):
    folder = tempfile.mkdtemp(prefix="reelsync-replaced-")
    genre = Catalog(spark, data_dir("sf0.001")).genre
    genre.write.parquet(f"{folder}/genre.parquet")
    Catalog(spark, folder).genre.count()
    genre.drop("modified").write.mode("overwrite").parquet(f"{folder}/genre.parquet")
    with pytest.raises(SchemaMismatch, match="modified"):
        Catalog(spark, folder).genre


def test_a_feed_may_be_a_folder_with_a_file_name(spark):
    folder = tempfile.mkdtemp(prefix="reelsync-feed-")
    feed = Catalog(spark, data_dir("sf0.001")).change_feed
    feed.repartition(3).write.parquet(f"{folder}/change_feed.parquet")
    for query in (changes.stream_dedupe_changes, changes.stream_late_changes):
        from_folder = query(spark, folder)
        assert from_folder.count() == query(spark, data_dir("sf0.001")).count() > 0


def test_overlapping_writers_keep_each_others_documents(spark):
    store = _target(spark).collection("genres")
    docs = [spark.createDataFrame([(str(i), "name", None)], "id string, name string, description string")
            for i in range(2)]
    checked = [d.withColumns({"errors": F.array().cast("array<string>"), "modified": F.lit(None).cast("timestamp")}) for d in docs]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda n: store.write(checked[n], f"writer-{n}", now()), range(2)))
    assert {r["id"] for r in store.read().collect()} == {"0", "1"}


def test_a_source_that_stays_down_is_reported(spark):
    waits = []

    def down():
        raise ConnectionError("unreachable")  # made up for the test

    reports = sync.run_forever(down, _target(spark), max_cycles=1, retries=3, sleep=waits.append)[0]
    assert [r.error for r in reports] == ["unreachable"] * 3 and len(waits) == 6


def test_a_stored_value_of_another_type_is_stale(spark):
    # made-up stored documents: as built, a number for a title, text for a rating
    stored = ['"title": "1984", "imdb_rating": 7.5', '"title": 1984, "imdb_rating": 7.5',
              '"title": "1984", "imdb_rating": "7.5"']
    lists = ", ".join(f'"{n}": []' for n in ("genre", "actors", "writers", "actors_names", "writers_names", "director"))
    snapshot = spark.createDataFrame(
        [(str(i), f'{{"id": "{i}", "description": null, {s}, {lists}}}') for i, s in enumerate(stored)],
        "doc_id string, source string")
    built = snapshot.select(F.from_json(F.concat(F.lit('{"id": "'), "doc_id", F.lit(
        '", "title": "1984", "imdb_rating": 7.5, ' + lists + "}")), MOVIE_DOCUMENT).alias("d")).select("d.*")
    found = {r["doc_id"]: r["status"] for r in reconcile(snapshot, built).collect()}
    assert found == {"0": "current", "1": "stale", "2": "stale"}
    empty = snapshot.select("doc_id", F.lit(None).cast("string").alias("source"))
    assert {r["status"] for r in reconcile(empty, built).collect()} == {"stale"}
    assert {r["status"] for r in reconcile(empty, built.limit(0)).collect()} == {"extra"}
