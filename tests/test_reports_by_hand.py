"""Reports over the hand-sized catalog, with the expected rows written out."""

from __future__ import annotations

from reelsync.operators import feed, nest, quality
from tests.golden import f, g, golden_catalog, p, t

FEED = "seq long, entity string, entity_id string, op string, modified timestamp, arrived timestamp"


def rows(df, *columns) -> set[tuple]:
    """The rows as a set, once it is sure that none is repeated."""
    found = [tuple(r) for r in df.select(*(columns or df.columns)).collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_links_and_their_gaps(spark):
    cat = golden_catalog(spark)
    credits = nest.film_credits(cat)
    assert rows(credits.where(credits.film_id.isin(f(2), f(4)))) == {
        (f(2), p(1), "Ann Lee", "actor"), (f(2), None, None, "actor"), (f(4), None, None, None)}
    assert rows(nest.film_genres(cat)) == {
        (f(1), g(1), "Drama"), (f(1), g(2), "Comedy"), (f(2), g(1), "Drama"), (f(4), g(2), "Comedy"),
        (f(3), None, None), (f(5), None, None)}
    assert rows(nest.used_genres(cat)) == {(g(1), "Drama"), (g(2), "Comedy")}
    assert rows(quality.orphan_links(cat), "table_name", "film_work_id", "target_id", "missing", "rows") == {
        ("person_film_work", f(2), p(9), "target", 1), ("person_film_work", f(9), p(4), "film", 1),
        ("genre_film_work", f(9), g(3), "film", 1)}


def test_repeats_and_hot_films(spark):
    cat = golden_catalog(spark)
    assert rows(quality.duplicate_credits(cat)) == {(f(1), p(1), "actor", 2)}
    assert [(r["full_name"], r["persons"], r["ids"]) for r in quality.namesakes(cat).collect()] == [
        ("Ann Lee", 2, [p(1), p(2)])]
    assert rows(quality.hot_documents(cat)) == {(f(1), 5, 1), (f(2), 2, 2), (f(3), 2, 3)}
    assert rows(quality.hot_documents(cat, top=1)) == {(f(1), 5, 1)}


def test_misspelt_roles(spark):
    cat = golden_catalog(spark, credits=[
        (f(1), p(1), "Actor "), (f(1), p(1).upper(), "actor"), (f(1), p(1), "producer"), (f(1), p(2), None),
        (f(9), p(1), "actor"), (f(2), p(9), "WRITER")])
    assert rows(quality.dirty_roles(cat)) == {("Actor ", "actor", 1), ("WRITER", "writer", 1), (None, None, 1)}
    clean, dangling = quality.clean_credits(cat)
    assert rows(clean, "film_work_id", "person_id", "role", "copies") == {
        (f(1), p(1), "actor", 2), (f(1), p(1), "producer", 1), (f(1), p(2), None, 1)}
    assert rows(dangling, "film_work_id", "person_id", "reason") == {
        (f(9), p(1), "no such film"), (f(2), p(9), "no such person")}


def test_change_feed(spark):
    records = [(1, "film_work", f(1), "insert", t(3), t(6)), (1, "film_work", f(1), "insert", t(3), t(6)),
               (2, "film_work", f(1), "update", t(4), t(5)), (3, "film_work", f(5), "update", t(5), t(6)),
               (4, "person", p(1), "update", t(1), t(6)), (5, "person", p(1), "delete", t(1), t(6)),
               (6, "genre", g(1), "update", t(4), t(6)), (7, "person", p(9), "delete", t(7), t(7)),
               (8, "genre", g(3), "update", t(7), t(7))]
    changes = spark.createDataFrame(records, FEED)
    assert rows(feed.latest_per_entity(changes), "entity_id", "seq", "op", "records") == {
        (f(1), 2, "update", 2), (f(5), 3, "update", 1), (p(1), 5, "delete", 2), (g(1), 6, "update", 1),
        (p(9), 7, "delete", 1), (g(3), 8, "update", 1)}
    assert rows(feed.fanout(golden_catalog(spark), changes), "entity_id", "movies") == {
        (f(1), 1), (f(5), 1), (p(1), 2), (g(1), 2), (p(9), 0), (g(3), 0)}
    cursors = spark.createDataFrame(
        [("movies_timestamp", t(4), t(5)), ("persons_timestamp", None, t(5)), ("genres_timestamp", t(4), t(5))],
        "state_key string, cursor timestamp, saved_at timestamp")
    # record 2 had arrived when the cursor was saved, record 3 changed after it, persons have no cursor
    assert rows(feed.missed_by_polling(changes, cursors), "seq") == {(1,), (6,)}
