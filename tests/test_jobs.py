"""Sync jobs on the hand-sized catalog: cycles, replays, rebuilds, backfills and invalid rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from reelsync.plans import selection, sync
from reelsync.plans.delivery import valid_documents
from reelsync.sinks.store import Ledger, now, read_quarantine
from reelsync.sources.schemas import DOCUMENTS
from tests import golden
from tests.compare import norm, same_rows
from tests.golden import f, g, golden_catalog, p, t


def _target(spark):
    return sync.Target(spark, tempfile.mkdtemp(prefix="reelsync-job-"))


def _rows(df, collection):
    return [norm(r) for r in df.select(*DOCUMENTS[collection].fieldNames()).collect()]


def _full_build(cat, collection):
    docs = selection.build_documents(cat, collection).where("modified IS NOT NULL")
    return valid_documents(docs, collection)


def _renamed_person(n, name, when):
    return [(pid, name if pid == golden.p(n) else full, created, when if pid == golden.p(n) else mod)
            for pid, full, created, mod in golden.PERSONS]


def test_first_cycle_loads_everything_and_saves_the_cursor(spark):
    cat, target = golden_catalog(spark), _target(spark)
    report = sync.run_cycle(cat, target, "movies")
    assert report.written == 5 and report.cursor_before is None and report.cursor_after == t(8)
    assert target.cursor("movies") == t(8)
    assert same_rows(_rows(target.collection("movies").read(), "movies"),
                     _rows(_full_build(cat, "movies"), "movies"))


def test_empty_cycle_writes_nothing_and_keeps_the_cursor(spark):
    cat, target = golden_catalog(spark), _target(spark)
    sync.run_cycle(cat, target, "movies")
    writes = target.collection("movies").writes()
    again = sync.run_cycle(cat, target, "movies")
    assert again.selected == 0 and again.written == 0 and again.cursor_after == t(8)
    assert target.collection("movies").writes() == writes


@pytest.mark.parametrize("collection", ["movies", "genres", "persons"])
def test_person_rename_rewrites_exactly_the_affected_documents(spark, collection):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, collection)
    changed = golden_catalog(spark, persons=_renamed_person(1, "Ann Lee-Smith", t(9)))
    report = sync.run_cycle(changed, target, collection)
    written = sorted(r["id"] for r in target.collection(collection).written(report.write or "").collect())
    expected = {"movies": [f(1), f(2)], "genres": [], "persons": [p(1)]}[collection]
    assert written == expected
    # incremental equals a full rebuild of the changed catalog
    assert same_rows(_rows(target.collection(collection).read(), collection),
                     _rows(_full_build(changed, collection), collection))


def test_genre_rename_rewrites_its_movies(spark):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, "movies")
    genres = [(gid, "Comedy!" if gid == g(2) else name, d, c, t(9) if gid == g(2) else m)
              for gid, name, d, c, m in golden.GENRES]
    report = sync.run_cycle(golden_catalog(spark, genres=genres), target, "movies")
    assert sorted(r["id"] for r in target.collection("movies").written(report.write).collect()) == [f(1), f(4)]


def test_film_rename_keeps_whole_filmographies(spark):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, "persons")
    films = [(fid, "Beta II" if fid == f(2) else title, d, r, ty, c, t(9) if fid == f(2) else m)
             for fid, title, d, r, ty, c, m in golden.FILMS]
    sync.run_cycle(golden_catalog(spark, films=films), target, "persons")
    p1 = [r for r in target.collection("persons").read().collect() if r["id"] == p(1)][0]
    assert [(x["id"], x["title"]) for x in p1["films"]] == [(f(1), "Alpha"), (f(2), "Beta II")]


def test_link_only_change_is_not_seen_by_polling(spark):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, "movies")
    report = sync.run_cycle(golden_catalog(spark, links=golden.LINKS + [(f(5), g(3))]), target, "movies")
    assert report.selected == 0
    rebuilt = _target(spark)
    sync.rebuild(golden_catalog(spark, links=golden.LINKS + [(f(5), g(3))]), rebuilt, "movies")
    f5 = [r for r in rebuilt.collection("movies").read().collect() if r["id"] == f(5)][0]
    assert [x["id"] for x in f5["genre"]] == [g(3)]  # a rebuild repairs it


def test_replay_after_a_crash_before_the_cursor_gives_the_same_collection(spark):
    cat = golden_catalog(spark)
    clean, crashed = _target(spark), _target(spark)
    sync.run_cycle(cat, clean, "movies")
    docs = selection.selected_documents(cat, "movies", None)
    sync.deliver(crashed, "movies", docs)  # written, cursor never saved
    assert crashed.cursor("movies") is None
    sync.run_cycle(cat, crashed, "movies")  # the rerun selects and writes the same documents again
    assert same_rows(_rows(crashed.collection("movies").read(), "movies"),
                     _rows(clean.collection("movies").read(), "movies"))
    assert crashed.cursor("movies") == clean.cursor("movies")


def test_backfill_resumes_after_a_stop(spark):
    cat = golden_catalog(spark)
    target = _target(spark)
    first = sync.backfill(cat, target, "movies", slice_size=1, max_slices=2)
    assert len(first) == 2 and target.cursor("movies") == t(6)  # slices t5 (f1, f5) and t6 (f3)
    while sync.backfill(cat, target, "movies", slice_size=1):
        pass
    assert same_rows(_rows(target.collection("movies").read(), "movies"),
                     _rows(_full_build(cat, "movies"), "movies"))
    assert target.cursor("movies") == t(8)


def test_invalid_documents_are_quarantined_with_paths(spark):
    # made-up bad rows: a NULL title, a malformed film id and a NULL person name
    films = golden.FILMS + [(f(6), None, "x", 1.0, "movie", golden.CREATED, t(9)),
                            ("not-a-uuid", "Bad", None, None, "movie", golden.CREATED, t(9))]
    persons = golden.PERSONS + [(p(7), None, golden.CREATED, t(1))]
    credits = golden.CREDITS + [(f(5), p(7), "actor"), (f(5), p(4), None)]
    cat = golden_catalog(spark, films=films, persons=persons, credits=credits)
    target = _target(spark)
    report = sync.run_cycle(cat, target, "movies")
    assert report.quarantined == 3 and report.written == 4
    rejected = {r["id"]: r["errors"] for r in read_quarantine(spark, target.root).collect()}
    assert rejected == {f(6): ["title"], "not-a-uuid": ["id"], f(5): ["actors[].name", "actors_names[]"]}
    persons_report = sync.run_cycle(cat, target, "persons")
    bad = {r["id"]: r["errors"] for r in read_quarantine(spark, target.root).collect()
           if r["collection"] == "persons"}
    assert bad == {p(7): ["name"], p(4): ["films[].roles[]"]} and persons_report.quarantined == 2


def test_fail_mode_writes_nothing(spark):
    films = golden.FILMS + [(f(6), None, "x", 1.0, "movie", golden.CREATED, t(9))]
    target = _target(spark)
    with pytest.raises(sync.InvalidDocuments):
        sync.run_cycle(golden_catalog(spark, films=films), target, "movies", on_invalid="fail")
    assert target.collection("movies").writes() == [] and target.cursor("movies") is None


def test_rebuild_replaces_the_live_collection(spark):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, "movies")
    fewer = [r for r in golden.FILMS if r[0] != f(2)]
    sync.rebuild(golden_catalog(spark, films=fewer), target, "movies")
    assert sorted(r["id"] for r in target.collection("movies").read().collect()) == [f(1), f(3), f(4), f(5)]


def test_service_loop_retries_and_reports(spark):
    target = _target(spark)
    calls = {"n": 0}

    def flaky_catalog():
        calls["n"] += 1
        if calls["n"] == 1:
            raise ConnectionError("source unreachable")  # made up: the first connection fails
        return golden_catalog(spark)

    cycles = sync.run_forever(flaky_catalog, target, interval=0, max_cycles=2, sleep=lambda s: None)
    assert [[r.written for r in c] for c in cycles] == [[5, 2, 4], [0, 0, 0]]


def test_folding_keeps_the_live_documents(spark):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, "movies")
    sync.run_cycle(golden_catalog(spark, persons=_renamed_person(1, "Ann Lee-Smith", t(9))), target, "movies")
    store = target.collection("movies")
    before = _rows(store.read(), "movies")
    store.fold(settled=dt.timedelta(0))
    assert same_rows(_rows(store.read(), "movies"), before)
    assert len(store.writes()) == 1


@pytest.mark.parametrize("collection", ["movies", "persons"])
def test_a_change_between_selection_and_build_is_delivered_next(spark, monkeypatch, collection):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, collection)
    films = [(fid, "Beta II" if fid == f(2) else title, d, r, ty, c, t(9) if fid == f(2) else m)
             for fid, title, d, r, ty, c, m in golden.FILMS]
    selected = golden_catalog(spark, films=films)
    # made up: while the cycle runs, person 1 is renamed, who is in films 1 and 2; so is film 3
    films = [(fid, "Gamma II" if fid == f(3) else title, d, r, ty, c, t(11) if fid == f(3) else m)
             for fid, title, d, r, ty, c, m in films]
    later = golden_catalog(spark, films=films, persons=_renamed_person(1, "Ann Lee-Smith", t(10)))
    with monkeypatch.context() as patch:
        build = selection.build_documents
        patch.setattr(selection, "build_documents", lambda cat, name, ids=None: build(later, name, ids))
        assert sync.run_cycle(selected, target, collection).cursor_after == t(9)
    assert sync.run_cycle(later, target, collection).selected
    assert same_rows(_rows(target.collection(collection).read(), collection), _rows(_full_build(later, collection), collection))


def test_writes_that_overlap_a_fold_or_a_rebuild_survive(spark):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, "genres")
    store = target.collection("genres")

    def docs(name):
        rows = [(g(1), name, None, [], t(9))]
        return spark.createDataFrame(rows, "id string, name string, description string, errors array<string>, modified timestamp")

    def stored():
        return {r["id"]: r["name"] for r in store.read().collect()}

    built = now()
    store.fold()
    store.write(docs("Overlaps the fold"), "a", built)
    assert stored() == {g(1): "Overlaps the fold", g(2): "Comedy"}
    sync.rebuild(golden_catalog(spark), target, "genres")
    assert stored() == {g(1): "Drama", g(2): "Comedy"}
    store.write(docs("Built before the rebuild"), "b", built)
    assert stored()[g(1)] == "Drama"
    store.write(docs("Built after it began"), "c", now())
    store.write(docs("Built after it began, repeated"), "c", now())
    assert stored() == {g(1): "Built after it began, repeated", g(2): "Comedy"}
    assert store.written("c").count() == 1


def test_collections_are_published_together_or_not_at_all(spark, monkeypatch):
    target = _target(spark)
    sync.publish(golden_catalog(spark), target)
    before = {c: _rows(target.collection(c).read(), c) for c in DOCUMENTS}
    assert [len(rows) for rows in before.values()] == [5, 2, 4]
    changed = golden_catalog(spark, films=golden.FILMS[:3], persons=_renamed_person(1, "Ann Lee-Smith", t(9)))
    deliver = sync.deliver

    def broken(target, collection, *args):
        if collection == "persons":
            raise ConnectionError("source unreachable")  # made up for the test
        return deliver(target, collection, *args)

    with monkeypatch.context() as patch:
        patch.setattr(sync, "deliver", broken)
        with pytest.raises(ConnectionError):
            sync.publish(changed, target)
    assert all(same_rows(_rows(target.collection(c).read(), c), rows) for c, rows in before.items())
    assert target.cursor("movies") == t(8)
    sync.publish(changed, target)
    assert [target.collection(c).read().count() for c in DOCUMENTS] == [3, 2, 4]


def test_saved_state_stays_small(spark):
    ledger = Ledger(spark, f"{_target(spark).root}/ledger", "name string, n int", "name", keep=5)
    for n in range(20):
        ledger.save((f"row {n % 7}", n))
    assert sorted(r["n"] for r in ledger.rows().collect()) == [15, 16, 17, 18, 19]
    files = [name for _, _, names in os.walk(ledger.path) for name in names if name.endswith(".parquet")]
    assert len(files) == 2


def test_every_cycle_leaves_a_report(spark):
    target = _target(spark)
    sync.run_forever(lambda: golden_catalog(spark), target, interval=0, max_cycles=3, sleep=lambda s: None)
    rows = target.cycles().orderBy("saved_at").collect()
    assert sorted((r["collection"], r["written"]) for r in rows) == sorted(
        [("movies", 5), ("genres", 2), ("persons", 4)] + [(c, 0) for c in DOCUMENTS] * 2)
    assert {r["cursor_after"] is not None for r in rows} == {True}


def test_cycles_with_links_deliver_new_links_once(spark):
    target = _target(spark)
    sync.run_cycle(golden_catalog(spark), target, "movies", links=True)
    cat = golden_catalog(spark)
    linked = cat.with_tables(genre_film_work=cat.genre_film_work.union(
        spark.createDataFrame([(f(5), g(3), t(9))], cat.genre_film_work.schema)))
    assert sync.run_cycle(linked, target, "movies").selected == 0
    assert sync.run_cycle(linked, target, "movies", links=True).selected == 1
    assert sync.run_cycle(linked, target, "movies", links=True).selected == 0
