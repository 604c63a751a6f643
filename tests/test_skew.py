"""Hot keys: one film with most credits, one genre on most links, one instant on many films.

The catalog is made up for the test and written as Parquet files, so both Spark
and DuckDB read the very same tables.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelsync.operators import nest
from reelsync.plans import documents, reports, selection
from reelsync.sources.catalog import Catalog
from tests.compare import assert_matches
from tests.golden import f, g, p

UTC = dt.timezone.utc
BATCH_EDIT = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day)


def _write(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def hot_dir():
    folder = tempfile.mkdtemp(prefix="reelsync-hot-")
    ts = pa.timestamp("us", tz="UTC")
    s = pa.string()
    films = [{"id": f(n), "title": f"Film {n}", "description": None if n % 9 == 0 else "d",
              "rating": None if n % 7 == 0 else n / 10, "type": "movie", "created": _ts(0),
              "modified": BATCH_EDIT if n % 3 == 0 else (None if n == 5 else _ts(n))} for n in range(1, 301)]
    persons = [{"id": p(n), "full_name": None if n == 13 else f"Person {n % 40}", "created": _ts(0),
                "modified": BATCH_EDIT if n % 4 == 0 else _ts(n)} for n in range(1, 201)]
    genres = [{"id": g(n), "name": f"Genre {n}", "description": None, "created": _ts(0),
               "modified": _ts(10 * n)} for n in range(1, 6)]
    credits = []
    for n in range(1, 201):  # the hot series: every person, several roles, repeats
        credits.append({"film_work_id": f(1), "person_id": p(n), "role": "actor", "created": _ts(1)})
        if n % 2 == 0:
            credits.append({"film_work_id": f(1), "person_id": p(n), "role": "actor", "created": _ts(2)})
        if n % 5 == 0:
            credits.append({"film_work_id": f(1), "person_id": p(n).upper(), "role": "writer", "created": _ts(3)})
    for n in range(2, 301):
        credits.append({"film_work_id": f(n), "person_id": p(n % 200 + 1), "role": ["actor", "director", "Actor ", None][n % 4],
                        "created": _ts(4)})
    credits.append({"film_work_id": f(999), "person_id": p(1), "role": "actor", "created": _ts(5)})
    credits.append({"film_work_id": f(2), "person_id": "unknown", "role": "actor", "created": _ts(5)})
    links = [{"film_work_id": f(n), "genre_id": g(1), "created": _ts(1)} for n in range(1, 281)]  # the hot genre
    links += [{"film_work_id": f(n), "genre_id": g(2 + n % 4), "created": _ts(1)} for n in range(1, 301, 7)]
    links += [{"film_work_id": f(3), "genre_id": g(9), "created": _ts(1)}]
    cursors = [{"state_key": k, "cursor": "2024-02-01T00:00:00+00:00", "saved_at": _ts(40)}
               for k in ("movies_timestamp", "genres_timestamp", "persons_timestamp")]
    feed = [{"seq": i, "entity": e, "entity_id": x, "op": "update", "modified": BATCH_EDIT,
             "arrived": BATCH_EDIT} for i, (e, x) in enumerate(
        [("genre", g(1)), ("person", p(4)), ("film_work", f(1)), ("person", p(999)), ("genre", g(1))])]
    _write(folder, "film_work", films, pa.schema([("id", s), ("title", s), ("description", s),
                                                  ("rating", pa.float64()), ("type", s), ("created", ts),
                                                  ("modified", ts)]))
    _write(folder, "person", persons, pa.schema([("id", s), ("full_name", s), ("created", ts), ("modified", ts)]))
    _write(folder, "genre", genres, pa.schema([("id", s), ("name", s), ("description", s), ("created", ts),
                                               ("modified", ts)]))
    _write(folder, "person_film_work", credits, pa.schema([("film_work_id", s), ("person_id", s), ("role", s),
                                                           ("created", ts)]))
    _write(folder, "genre_film_work", links, pa.schema([("film_work_id", s), ("genre_id", s), ("created", ts)]))
    _write(folder, "sync_cursor", cursors, pa.schema([("state_key", s), ("cursor", s), ("saved_at", ts)]))
    _write(folder, "change_feed", feed, pa.schema([("seq", pa.int64()), ("entity", s), ("entity_id", s),
                                                   ("op", s), ("modified", ts), ("arrived", ts)]))
    _write(folder, "index_snapshot", [], pa.schema([("doc_id", s), ("index_name", s), ("source", s),
                                                    ("indexed_at", ts)]))
    return folder


@pytest.mark.parametrize("query,sql", [
    (documents.movie_documents, documents.MOVIE_DOCUMENTS_SQL),
    (documents.person_documents, documents.PERSON_DOCUMENTS_SQL),
    (documents.genre_documents, documents.GENRE_DOCUMENTS_SQL),
    (reports.film_credits, reports.FILM_CREDITS_SQL),
    (reports.used_genres, reports.USED_GENRES_SQL),
    (reports.change_fanout, reports.CHANGE_FANOUT_SQL),
    (reports.orphan_links, reports.ORPHAN_LINKS_SQL),
    (selection.changed_movies, selection.CHANGED_MOVIES_SQL),
    (selection.changed_persons, selection.CHANGED_PERSONS_SQL),
    (selection.change_order, selection.CHANGE_ORDER_SQL),
    (selection.change_slices, selection.CHANGE_SLICES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys_match_sql(spark, hot_dir, query, sql):
    assert_matches(query(spark, hot_dir), hot_dir, sql)


def test_genre_side_is_broadcast(spark, hot_dir):
    cat = Catalog(spark, hot_dir)
    for df in (nest.linked_genres(cat), nest.used_genres(cat)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
