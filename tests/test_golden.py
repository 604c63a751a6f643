"""The hand-sized catalog: full builds, legacy (compat) results and incremental selection."""

from __future__ import annotations

import datetime as dt

import pytest

from reelsync.operators import changes
from reelsync.plans import documents, selection
from reelsync.sources.cursors import cursor_values
from tests.golden import f, g, golden_catalog, p, t, with_cursor


def _utc(value):
    if value is None:
        return None
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


@pytest.fixture(scope="module")
def movies(spark):
    rows = documents.build_movie_documents(golden_catalog(spark)).collect()
    return {r["id"]: r for r in rows}


def test_movie_people_and_genres(movies):
    m1 = movies[f(1)]
    assert [a["id"] for a in m1["actors"]] == [p(1), p(2)]
    assert m1["actors_names"] == ["Ann Lee"]  # namesakes merge in name lists
    assert [w["id"] for w in m1["writers"]] == [p(1)]
    assert m1["director"] == ["Пётр Ильин"]
    assert [x["id"] for x in m1["genre"]] == [g(1), g(2)]
    assert [a["id"] for a in movies[f(2)]["actors"]] == [p(1)]  # the unknown person p9 is ignored
    assert movies[f(3)]["actors"] == [] and [w["id"] for w in movies[f(3)]["writers"]] == [p(2)]
    assert movies[f(3)]["genre"] == [] and movies[f(3)]["director"] == []
    assert [x["id"] for x in movies[f(4)]["genre"]] == [g(2)]
    assert all(movies[f(5)][c] == [] for c in ("actors", "writers", "genre", "director"))
    assert movies[f(2)]["description"] is None and movies[f(2)]["imdb_rating"] is None


def test_movie_change_times(movies):
    expected = {f(1): t(5), f(2): t(7), f(3): t(6), f(4): t(8), f(5): t(5)}
    assert {k: _utc(v["modified"]) for k, v in movies.items()} == expected


def test_movie_change_times_compat(spark):
    rows = documents.build_movie_documents(golden_catalog(spark), compat=True).collect()
    got = {r["id"]: _utc(r["modified"]) for r in rows}
    assert got == {f(1): t(5), f(2): t(7), f(3): None, f(4): t(4), f(5): None}


def test_person_documents(spark):
    rows = {r["id"]: r for r in documents.build_person_documents(golden_catalog(spark)).collect()}
    assert set(rows) == {p(1), p(2), p(3), p(5)}
    assert [(x["id"], x["title"], x["roles"]) for x in rows[p(1)]["films"]] == [
        (f(1), "Alpha", ["actor", "actor", "writer"]), (f(2), "Beta", ["actor"])]
    assert _utc(rows[p(1)]["modified"]) == t(7)
    assert _utc(rows[p(2)]["modified"]) == t(3)
    assert [(x["id"], x["roles"]) for x in rows[p(5)]["films"]] == [(f(3), ["producer"])]


def test_genre_documents(spark):
    rows = documents.build_genre_documents(golden_catalog(spark)).collect()
    assert sorted(r["id"] for r in rows) == [g(1), g(2)]


@pytest.mark.parametrize("cursor,films,genres,persons", [
    ("2021-01-03T00:00:00+00:00", [1, 2, 3, 4, 5], [2], [1, 3, 5]),
    ("2021-01-05 00:00:00", [2, 3, 4], [], [1, 5]),
    ("2021-01-07T03:00:00+03:00", [4], [], []),
    ("2021-01-08T00:00:00", [], [], []),
])
def test_incremental_selection(spark, cursor, films, genres, persons):
    cat = with_cursor(spark, cursor)
    since = cursor_values(cat.sync_cursor)
    got_f = sorted(r["fid"] for r in changes.changed_film_keys(cat, since["movies_timestamp"]).collect())
    got_g = sorted(r["gid"] for r in changes.changed_genre_keys(cat, since["genres_timestamp"]).collect())
    got_p = sorted(r["pid"] for r in changes.changed_person_keys(cat, since["persons_timestamp"]).collect())
    assert got_f == [f(n) for n in films]
    assert got_g == [g(n) for n in genres]
    assert got_p == [p(n) for n in persons]


def test_legacy_incremental_persons_truncate_filmographies(spark):
    cat = with_cursor(spark, "2021-01-05T00:00:00")
    rows = changes.changed_credit_rows(cat, t(5))
    legacy = {r["id"]: r for r in documents.build_person_documents(cat, pairs=rows, compat=True).collect()}
    assert [x["id"] for x in legacy[p(1)]["films"]] == [f(2)]  # the legacy build loses f1 here
    fixed = selection.selected_documents(cat, "persons", t(5)).collect()
    assert [x["id"] for x in {r["id"]: r for r in fixed}[p(1)]["films"]] == [f(1), f(2)]


def test_slices_never_split_a_timestamp(spark):
    from reelsync.operators.ordering import time_slices

    cat = golden_catalog(spark)
    times = selection.selected_times(cat, "movies", None)
    slices = {r["id"]: r["slice"] for r in time_slices(times, "modified", 1).collect()}
    assert slices[f(1)] == slices[f(5)]  # both changed at t5
    assert len(set(slices.values())) == 4


def test_sql_text_with_a_bound_cursor(spark):
    from reelsync.sources.query import extract

    sql = "SELECT id FROM genre WHERE modified > :since ORDER BY id"
    cat = golden_catalog(spark)
    assert [r["id"] for r in extract(cat, sql, t(3)).collect()] == [g(2)]
    assert len(extract(cat, sql, None, "id string").collect()) == 3
    plan = extract(cat, "SELECT id FROM film_work WHERE modified > :since", t(3))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "2021-01-03" in plan or "1609632000000000" in plan
