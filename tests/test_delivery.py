"""Delivery to a search index: requests, refused documents, repairs, new links, stream reports and the service."""

from __future__ import annotations

import datetime as dt
import json
from urllib.error import HTTPError

import pytest
from pyspark.sql import Row

from reelsync import service
from reelsync.functions.json import normal_text
from reelsync.operators import changes as operators
from reelsync.operators import feed, index_checks, quality
from reelsync.plans import selection, sync
from reelsync.plans.delivery import valid_documents
from reelsync.sinks import bulk, mapping
from reelsync.sinks.actions import to_actions
from reelsync.sinks.store import read_quarantine
from reelsync.sources import schemas
from reelsync.streaming import changes
from tests import golden
from tests.conftest import data_dir
from tests.golden import CREATED, f, g, golden_catalog, p, t
from tests.test_jobs import _target


class FakeIndex(bulk.BulkIndexWriter):
    """A writer whose requests go to a list; it answers with the given status, first failing to connect."""

    def __init__(self, status=201, failures=0, **options):
        super().__init__({"url": "http://index.invalid", **options})
        self.status, self.failures, self.requests = status, failures, []

    def post(self, body):
        if self.failures:
            self.failures -= 1
            raise ConnectionError
        self.requests.append(body.decode().splitlines())
        kinds = [next(iter(json.loads(line))) for line in self.requests[-1] if line.startswith(('{"index', '{"delete'))]
        return {"items": [{kind: {"status": self.status}} for kind in kinds]}


def _actions(n, source='{"id": "x"}'):
    return [Row(_index="movies", _id=str(i), _source=source) for i in range(n)]


def test_bulk_requests_are_bounded_in_actions_and_bytes(monkeypatch):
    index = FakeIndex(batch_size="3", failures=1)
    assert index.write(iter(_actions(7))).requests == 3
    assert [len(lines) for lines in index.requests] == [6, 6, 2]
    monkeypatch.setattr(bulk, "MAX_BYTES", 200)
    index = FakeIndex()
    index.write(iter(_actions(3, json.dumps("x" * 300))))
    assert len(index.requests) == 3


def test_only_items_pushed_back_are_sent_again(monkeypatch):
    monkeypatch.setattr(bulk.time, "sleep", lambda seconds: None)

    class BusyIndex(FakeIndex):
        def post(self, body):
            answer = super().post(body)
            for n, item in enumerate(answer["items"][::-1]):  # takes one more item each time
                item["index"]["status"] = 201 if n < len(self.requests) else (429, 503)[n % 2]
            return answer

    index = BusyIndex()
    index.write(iter(_actions(4)))
    assert [[json.loads(line)["index"]["_id"] for line in lines[::2]] for lines in index.requests] == [
        ["0", "1", "2", "3"], ["0", "1", "2"], ["0"]]
    with pytest.raises(bulk.BulkRejected, match="1 items pushed back 3 times"):
        FakeIndex(status=429, retries="3").write(iter(_actions(1)))


def test_refused_requests_are_not_repeated():
    class RefusingIndex(FakeIndex):
        def post(self, body):
            super().post(body)
            raise HTTPError("http://index.invalid", 413, "too large", {}, None)  # made up for the test

    index = RefusingIndex()
    with pytest.raises(bulk.BulkRejected, match="too large"):
        index.write(iter(_actions(1)))
    assert len(index.requests) == 1


def test_mappings_declare_exactly_the_fields_of_the_documents():
    person = mapping.index_mapping("persons")["mappings"]
    raw = {"type": "text", "fields": {"raw": {"type": "keyword"}}}
    assert person == {"dynamic": "strict", "properties": {
        "id": {"type": "keyword"}, "name": raw,
        "films": {"type": "nested", "dynamic": "strict", "properties": {
            "id": {"type": "keyword"}, "title": raw, "roles": {"type": "text"}}}}}
    movie = mapping.index_mapping("movies")["mappings"]["properties"]
    assert set(movie) == set(schemas.MOVIE_DOCUMENT.fieldNames()) and movie["imdb_rating"] == {"type": "float"}
    sent = []

    def send(method, url, body=None):
        sent.append((method, url.rsplit("/", 1)[1]))
        return 404 if method == "HEAD" and url.endswith("genres") else 200

    mapping.create_indexes("http://index.invalid", send)
    assert sent == [("HEAD", "movies"), ("HEAD", "genres"), ("PUT", "genres"), ("HEAD", "persons")]


def test_refused_documents_raise_and_missing_deletions_do_not():
    with pytest.raises(bulk.BulkRejected):
        FakeIndex(status=400).write(iter(_actions(1)))
    FakeIndex(status=404).write(iter(_actions(1, None)))
    with pytest.raises(bulk.BulkRejected):
        FakeIndex(status=404).write(iter(_actions(1)))


def test_the_cursor_waits_for_the_index(spark):
    sent = []

    def refuse(actions):
        raise bulk.BulkRejected("full")  # made up for the test

    target = _target(spark)
    target.index = refuse
    with pytest.raises(bulk.BulkRejected):
        sync.run_cycle(golden_catalog(spark), target, "movies")
    assert target.cursor("movies") is None and target.collection("movies").read().isEmpty()
    target.index = lambda actions: sent.extend(r["_id"] for r in actions.collect())
    sync.run_cycle(golden_catalog(spark), target, "movies")
    assert target.cursor("movies") == t(8) and sorted(sent) == [f(i) for i in range(1, 6)]


def test_the_service_starts_from_its_settings(spark, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(service, "deliver_bulk", lambda actions, url: sent.append((url, actions.count())))
    monkeypatch.setattr(service, "create_indexes", sent.append)
    env = {"REELSYNC_SOURCE": data_dir("sf0.001"), "REELSYNC_STATE": str(tmp_path), "REELSYNC_INDEX_URL": "http://index"}
    waits = []
    first, second = service.run(spark, env, max_cycles=2, fold_after=1, sleep=waits.append)
    assert sent.pop(0) == "http://index"  # the indexes exist before the first document
    assert waits == [30.0] and sorted(sent) == sorted(("http://index", r.written) for r in first)
    assert all(r.written and r.error is None for r in first) and not any(r.selected for r in second)


def test_a_replayed_cycle_quarantines_once(spark):
    target = _target(spark)
    cat = golden_catalog(spark, films=[*golden.FILMS, (f(6), None, None, None, "movie", CREATED, t(1))])
    for _ in range(2):  # as after a crash before the cursor was saved
        docs = selection.selected_documents(cat, "movies", None)
        assert sync.deliver(target, "movies", docs)[0].quarantined == 1
    assert [r["errors"] for r in read_quarantine(spark, target.root).collect()] == [["title"]]


def test_equal_json_has_one_text():
    assert normal_text('{"a": [2, 1.0], "b": null}') == normal_text('{"b": null, "a": [1, 2.00]}')
    texts = ['{"a": "1"}', '{"a": 1}', '{"a": true}', '{"a": null}', "{}", '{"a": [1, 1]}', '{"a": [1]}']
    assert len(set(map(normal_text, texts))) == len(texts)
    assert normal_text("{") is None and normal_text(None) is None


def test_repairs_change_what_is_wrong_and_nothing_else(spark):
    built = valid_documents(selection.selected_documents(golden_catalog(spark), "persons", None), "persons")
    right = {r["_id"]: r["_source"] for r in to_actions(built, "persons").collect()}
    stored = dict(right)
    kept, renamed, lost = sorted(right)[:3]
    document = json.loads(right[kept])
    stored[kept] = json.dumps({"films": document["films"][::-1], "name": document["name"], "id": kept})
    stored[renamed] = json.dumps(json.loads(right[renamed]) | {"name": "Old Name"})  # made up for the test
    del stored[lost]
    stored[p(8)] = "not JSON"

    def repairs():
        snapshot = spark.createDataFrame(list(stored.items()), "doc_id string, source string")
        return {r["_id"]: r["_source"] for r in index_checks.repairs(snapshot, built, "persons").collect()}

    actions = repairs()
    assert actions == {renamed: right[renamed], lost: right[lost], p(8): None}
    stored = {k: v for k, v in (stored | actions).items() if v is not None}
    assert repairs() == {}


def test_new_links_select_documents_that_no_change_time_shows(spark):
    cat = golden_catalog(spark)
    credits = [(f(5), p(4), "actor", t(9)), (f(5), p(9), "actor", t(9)), (f(1), p(1), "actor", t(8))]
    links = [(f(3), g(3), t(9)), (f(3), g(1), t(9))]
    cat = cat.with_tables(
        person_film_work=cat.person_film_work.union(spark.createDataFrame(credits, schemas.PERSON_FILM_WORK)),
        genre_film_work=cat.genre_film_work.union(spark.createDataFrame(links, schemas.GENRE_FILM_WORK)))
    target = _target(spark)
    for collection, key in schemas.STATE_KEYS.items():
        target.save(sync.CycleReport(collection, key, None, t(8)))
    reports = {r.collection: r for r in sync.deliver_new_links(cat, target)}
    written = {c: sorted(x["id"] for x in target.collection(c).read().collect()) for c in reports}
    assert written == {"movies": [f(3), f(5)], "genres": [g(3)], "persons": [p(4)]}
    assert target.cursor("movies") == t(8)


def test_undated_links_are_new_only_without_a_cursor(spark):
    undated = spark.createDataFrame([(f(1), g(1), None), (f(1), g(1), t(9)), (f(2), g(2), t(9)), (f(3), g(3), None)], schemas.GENRE_FILM_WORK)
    cat = golden_catalog(spark).with_tables(genre_film_work=undated)

    def selected(since):
        return sorted(r["gid"] for r in operators.newly_linked_keys(cat, "genres", since).collect())

    assert selected(t(8)) == [g(2)] and selected(None) == [g(1), g(2), g(3)]


def test_clean_credits(spark):
    # made-up misspelt roles
    credits = [(f(1), p(1), "actor"), (f(1).upper(), p(1), " Actor\n"), (f(1), p(1), None), (f(1), p(1), None),
               (f(1), p(1), "actors"), (f(1), p(1), ""), (f(9), p(1), "actor"), ("x", p(9), "writer")]
    clean, dangling = quality.clean_credits(golden_catalog(spark, credits=credits))
    assert {(r["film_work_id"], r["role"]): r["copies"] for r in clean.collect()} == {
        (f(1), "actor"): 2, (f(1), None): 2, (f(1), "actors"): 1, (f(1), ""): 1}
    assert {r["film_work_id"]: r["reason"] for r in dangling.collect()} == {
        f(9): "no such film", "x": "no such film and no such person"}


def test_late_records_are_missed_by_polling(spark):
    hour = dt.timedelta(hours=1)
    cursors = spark.createDataFrame([("movies_timestamp", t(5), t(6))],
                                    "state_key string, cursor timestamp, saved_at timestamp")
    records = [(1, "film_work", f(1), "update", t(5), t(6) + hour), (1, "film_work", f(1), "update", t(5), t(6) + hour),
               (2, "film_work", f(2), "update", t(5), t(6)), (3, "film_work", f(3), "update", t(5) + hour, t(7)),
               (4, "person", p(1), "update", t(1), t(7))]
    found = feed.missed_by_polling(spark.createDataFrame(records, schemas.CHANGE_FEED), cursors)
    assert [r["seq"] for r in found.collect()] == [1]


def test_stream_reports_add_up_and_are_written_once(spark):
    tables_dir = data_dir("sf0.001")
    totals = {r["collection"]: r for r in changes.stream_sync_report(spark, tables_dir).collect()}
    movies = changes.stream_movies_sync(spark, tables_dir)
    assert set(totals) == {"movies", "genres", "persons"} and totals["movies"]["written"] == movies.count()
    assert all(r["rebuilt"] == r["written"] + r["quarantined"] for r in totals.values())

    target, batch = _target(spark), spark.read.parquet(f"{tables_dir}/change_feed.parquet")
    for _ in range(2):  # as after a restart
        changes.sync_batch(lambda: changes.Catalog(spark, tables_dir), target, "movies", batch, "query-0")
        changes.report_batch(target, "movies", batch, "query-0")
    reports = changes.batch_reports(target, "movies").rows().collect()
    assert [(r["rebuilt"], r["written"]) for r in reports] == [(totals["movies"]["rebuilt"], totals["movies"]["written"])]
