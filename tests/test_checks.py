"""Queries without reference SQL, checked against brute force in Python, plus plan shape checks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelsync.functions.ids import packed, unpacked
from reelsync.functions.timestamps import format_instant, parse_instant
from reelsync.operators import changes
from reelsync.plans import delivery, documents, reports, selection
from reelsync.sources.catalog import Catalog, SchemaMismatch
from reelsync.sources.schemas import MOVIE_DOCUMENT
from tests.compare import norm
from tests.conftest import data_dir

DECLARED = {"id", "actors", "actors_names", "description", "director", "genre", "imdb_rating", "title",
            "writers", "writers_names"}


def _unknown(source: str) -> list[str]:
    doc = json.loads(source)
    paths = {k for k in doc if k not in DECLARED}
    for name in ("actors", "writers", "genre"):
        for obj in doc.get(name) or []:
            paths |= {f"{name}[].{k}" for k in obj if k not in ("id", "name")}
    return sorted(paths)


def test_strict_schema_matches_brute_force(spark, tables_dir):
    snapshot = spark.read.parquet(f"{tables_dir}/index_snapshot.parquet").collect()
    expected = {r["doc_id"]: _unknown(r["source"]) for r in snapshot if _unknown(r["source"])}
    got = {r["doc_id"]: r["unknown"] for r in delivery.strict_schema(spark, tables_dir).collect()}
    assert got == expected and expected


def _canonical(doc: dict) -> dict:
    out = dict(doc)
    for name in ("genre", "actors", "writers"):
        out[name] = sorted(json.dumps(x, sort_keys=True) for x in doc[name]) if doc.get(name) is not None else None
    for name in ("actors_names", "writers_names", "director"):
        out[name] = sorted(doc[name], key=lambda v: (v is not None, v)) if doc.get(name) is not None else None
    return out


def test_reconcile_matches_brute_force(spark, tables_dir):
    fields = MOVIE_DOCUMENT.fieldNames()
    rebuilt = delivery.valid_documents(
        documents.build_movie_documents(Catalog(spark, tables_dir)).where("modified IS NOT NULL"), "movies")
    fresh = {r["id"]: json.loads(r["j"]) for r in
             rebuilt.select("id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("j")).collect()}
    snap = {r["doc_id"].lower(): json.loads(r["source"])
            for r in spark.read.parquet(f"{tables_dir}/index_snapshot.parquet").collect()}
    expected = {}
    for doc_id in set(fresh) | set(snap):
        if doc_id not in snap:
            expected[doc_id] = "missing"
        elif doc_id not in fresh:
            expected[doc_id] = "extra"
        else:
            same = set(snap[doc_id]) == DECLARED and not _unknown(json.dumps(snap[doc_id])) \
                and _canonical(snap[doc_id]) == _canonical(fresh[doc_id])
            expected[doc_id] = "current" if same else "stale"
    got = {r["doc_id"]: r["status"] for r in delivery.reconcile_movies_index(spark, tables_dir).collect()}
    assert got == expected
    assert {"current", "stale", "missing"} <= set(got.values())


def test_upsert_replaces_whole_documents_by_id(spark, tables_dir):
    merged = {r["doc_id"]: r for r in delivery.upsert_movies_index(spark, tables_dir).collect()}
    delta = {r["id"] for r in selection.changed_movies(spark, tables_dir).collect()}
    snap = {r["doc_id"].lower(): r["source"] for r in
            spark.read.parquet(f"{tables_dir}/index_snapshot.parquet").collect()}
    written = {r["_id"] for r in delivery.index_actions(spark, tables_dir).collect() if r["_index"] == "movies"}
    assert written <= delta
    assert set(merged) == set(snap) | written
    for doc_id, row in merged.items():
        assert row["replaced"] == (doc_id in written)
        if doc_id not in written:
            assert row["source"] == snap[doc_id]
        else:
            assert set(json.loads(row["source"])) == DECLARED


def test_document_json_keeps_nulls_and_round_trips(spark, tables_dir):
    docs = documents.build_movie_documents(Catalog(spark, tables_dir))
    js = {r["id"]: json.loads(r["source"]) for r in delivery.document_json(spark, tables_dir).collect()}
    for r in docs.collect():
        body = js[r["id"]]
        assert set(body) == DECLARED
        assert body["description"] == r["description"] and body["imdb_rating"] == r["imdb_rating"]
        assert [a["id"] for a in body["actors"]] == [a["id"] for a in r["actors"]]


def test_export_writes_one_folder_per_collection(spark):
    tables_dir = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="reelsync-export-")
    rows = delivery.export_bulk_actions(spark, tables_dir, out=f"{out}/bulk").collect()
    folders = sorted(x for x in os.listdir(f"{out}/bulk") if x.startswith("_index="))
    assert folders == ["_index=genres", "_index=movies", "_index=persons"]
    loads = {name: set(r["id"] for r in q(spark, tables_dir).collect()) for name, q in [
        ("movies", __import__("reelsync.plans.sync", fromlist=["x"]).load_movies_index),
        ("genres", __import__("reelsync.plans.sync", fromlist=["x"]).load_genres_index),
        ("persons", __import__("reelsync.plans.sync", fromlist=["x"]).load_persons_index)]}
    assert {(r["index_name"], r["doc_id"]) for r in rows} == {(k, i) for k, ids in loads.items() for i in ids}
    assert all("modified" not in json.loads(r["source"]) for r in rows)


@pytest.mark.parametrize("size", [100, 7])
def test_slice_bounds_take_the_nearest_rank(spark, size):
    from reelsync.operators.ordering import nearest_rank_bounds

    tables_dir = data_dir("sf0.01")
    times = selection.selected_times(Catalog(spark, tables_dir), "movies", None)
    bounds = nearest_rank_bounds(times, "modified", size).orderBy("slice").collect()
    values = sorted(r["modified"] for r in times.collect())
    n = len(values)
    distinct = sorted(set(values))
    rank = {v: sum(1 for x in values if x <= v) for v in distinct}
    assert [r["slice"] for r in bounds] == list(range(1, (n - 1) // size + 1))
    last = None
    for r in bounds:
        best = min(abs(rank[v] - r["slice"] * size) for v in distinct)  # brute force over all values
        assert abs(rank[r["lower_bound"]] - r["slice"] * size) == best
        assert last is None or r["lower_bound"] >= last
        last = r["lower_bound"]


def test_timestamp_text_round_trip(spark):
    # made-up cursor texts in every saved form
    texts = ["2021-06-16T23:14:09.221838+03:00", "2021-06-16 20:14:09.221838+00:00",
             "2021-06-16 20:14:09.221838", "-infinity", "20210616T201409", "2021-06-16T20:14:09"]
    df = spark.createDataFrame([(x,) for x in texts], "t string").select("t", parse_instant(F.col("t")).alias("i"))
    got = {r["t"]: norm(r["i"]) for r in df.collect()}
    assert got[texts[0]] == got[texts[1]] == got[texts[2]]
    assert got["-infinity"] is None and got["20210616T201409"] is None
    back = df.select("i", parse_instant(format_instant(F.col("i"))).alias("j")).collect()
    assert all(r["i"] == r["j"] for r in back)
    assert df.select(format_instant(F.col("i")).alias("s")).where("s LIKE '%T20:14:09+00:00'").count() == 1


def test_ingest_fails_on_a_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="reelsync-schema-")
    spark.read.parquet(f"{data_dir('sf0.001')}/genre.parquet").drop("name").write.parquet(f"{folder}/genre.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        Catalog(spark, folder).genre


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filters_reach_the_scans(spark):
    tables_dir = data_dir("sf0.01")
    plan = _plan(selection.changed_movies(spark, tables_dir))
    assert plan.count("PushedFilters: [IsNotNull(modified), GreaterThan(modified,") >= 3


def test_builders_have_no_python_or_cartesian_steps(spark):
    tables_dir = data_dir("sf0.01")
    cat = Catalog(spark, tables_dir)
    for df in (documents.build_movie_documents(cat), documents.build_person_documents(cat),
               documents.build_genre_documents(cat)):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_change_times_come_with_the_selection(spark, monkeypatch):
    """Selected documents are not looked up again for their change times, nor credits read twice to select persons."""
    cat = Catalog(spark, data_dir("sf0.01"))
    since = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    whole = {"movies": changes.film_change_times(cat), "persons": selection.person_change_times(cat)}
    monkeypatch.setattr(selection, "stage", None)
    for collection, times in whole.items():
        found = selection.selected_times(cat, collection, since)
        expected = times.where(F.col("modified") > F.lit(since)).select("id", "modified")
        assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert _plan(changes.changed_person_keys(cat, since)).count("struct<film_work_id:string,person_id:string>") == 1


def test_backlog_is_counted_without_writing(spark, monkeypatch):
    monkeypatch.setattr(selection, "stage", None)
    assert reports.sync_backlog(spark, data_dir("sf0.001")).where("pending > 0").count() == 3


def test_report_slices_the_selection_itself(spark, monkeypatch):
    monkeypatch.setattr(selection, "stage", None)
    report = selection.sync_report(spark, data_dir("sf0.001")).groupBy("state_key").agg(F.sum("documents").alias("pending"))
    assert report.exceptAll(reports.sync_backlog(spark, data_dir("sf0.001")).select("state_key", "pending")).isEmpty()


def test_compact_ids_sort_and_return_as_text(spark):
    ids = spark.createDataFrame([(i,) for i in ("F0000000-0000-4000-8000-00000000000a", "0a000000-0000-4000-8000-000000000001",
                                                "f00000000000400080000000000000000a", "12", None)], "id string")
    rows = ids.select(packed("id").alias("k")).orderBy("k").select(unpacked("k").alias("id"), F.length("k").alias("n")).collect()
    assert [tuple(r) for r in rows if r["n"]] == [("0a000000-0000-4000-8000-000000000001", 16), ("f0000000-0000-4000-8000-00000000000a", 16)]
