"""Properties of incremental syncs on randomly changed copies of the hand-sized catalog."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from reelsync.plans import documents, selection, sync
from reelsync.plans.delivery import valid_documents
from reelsync.sources.schemas import DOCUMENTS
from tests import golden
from tests.compare import norm, same_rows
from tests.golden import f, g, golden_catalog, p


def _rows(df, collection):
    return [norm(r) for r in df.select(*DOCUMENTS[collection].fieldNames()).collect()]


def _mutate(rng: random.Random, step: int):
    """Random renames, retitles and new links; every change moves its row's timestamp forward."""
    when = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=step)
    persons = [(pid, f"{name} {step}", c, when) if rng.random() < 0.4 else (pid, name, c, m)
               for pid, name, c, m in golden.PERSONS]
    films = [(fid, f"{t} {step}", d, r, ty, c, when) if rng.random() < 0.3 else (fid, t, d, r, ty, c, m)
             for fid, t, d, r, ty, c, m in golden.FILMS]
    credits, links = list(golden.CREDITS), list(golden.LINKS)
    if rng.random() < 0.7:  # a new credit, with both of its ends touched
        film, person = f(rng.randint(1, 5)), p(rng.choice([1, 2, 3, 5]))
        credits.append((film, person, rng.choice(["actor", "writer", "director"])))
        films = [(fid, t, d, r, ty, c, when if fid == film else m) for fid, t, d, r, ty, c, m in films]
        persons = [(pid, n, c, when if pid == person else m) for pid, n, c, m in persons]
    new_genres = set()
    if rng.random() < 0.5:  # a new genre link, with both of its ends touched
        film, genre = f(rng.randint(1, 5)), g(rng.randint(1, 3))
        links.append((film, genre))
        new_genres.add(genre)
        films = [(fid, t, d, r, ty, c, when if fid == film else m) for fid, t, d, r, ty, c, m in films]
    genres = [(gid, n, d, c, when if gid in new_genres else m) for gid, n, d, c, m in golden.GENRES]
    return dict(films=films, persons=persons, genres=genres, credits=credits, links=links)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_incremental_equals_full_rebuild(spark, seed):
    rng = random.Random(seed)
    target = sync.Target(spark, tempfile.mkdtemp(prefix="reelsync-prop-"))
    for collection in ("movies", "genres", "persons"):
        sync.run_cycle(golden_catalog(spark), target, collection)
    before = {c: target.cursor(c) for c in ("movies", "genres", "persons")}
    changed = golden_catalog(spark, **_mutate(rng, seed))
    for collection in ("movies", "genres", "persons"):
        sync.run_cycle(changed, target, collection)
        full = valid_documents(selection.build_documents(changed, collection).where("modified IS NOT NULL"),
                               collection)
        assert same_rows(_rows(target.collection(collection).read(), collection), _rows(full, collection))
        assert target.cursor(collection) >= before[collection]
        again = sync.run_cycle(changed, target, collection)
        assert again.written == 0 and again.cursor_after == target.cursor(collection)


def test_partitioning_does_not_change_results(spark, tables_dir):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([norm(r) for r in documents.movie_documents(spark, tables_dir).collect()])
        assert same_rows(*results)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
