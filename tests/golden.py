"""A hand-sized catalog with one of each edge case, built in the test session.

Names and titles are made up for the tests. ``f(n)``, ``p(n)``, ``g(n)`` are
well-formed ids of film, person and genre n; ``t(n)`` is 2021-01-0n 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from reelsync.sources import schemas
from reelsync.sources.catalog import Catalog


def uid(kind: int, n: int) -> str:
    return f"0000000{kind}-0000-4000-8000-{n:012d}"


def f(n: int) -> str:
    return uid(1, n)


def p(n: int) -> str:
    return uid(2, n)


def g(n: int) -> str:
    return uid(3, n)


def t(n: int) -> dt.datetime:
    return dt.datetime(2021, 1, n, tzinfo=dt.timezone.utc)


CREATED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

FILMS = [(f(1), "Alpha", "First", 8.5, "movie", CREATED, t(3)),
         (f(2), "Beta", None, None, "movie", CREATED, t(7)),
         (f(3), "Gamma", "No genre", 6.0, "movie", CREATED, t(2)),
         (f(4), "Delta", "No people", 7.0, "movie", CREATED, t(8)),
         (f(5), "Epsilon", "No links", 0.0, "movie", CREATED, t(5))]
PERSONS = [(p(1), "Ann Lee", CREATED, t(1)), (p(2), "Ann Lee", CREATED, t(2)),
           (p(3), "Пётр Ильин", CREATED, t(5)), (p(4), "Kim Roe", CREATED, t(1)),
           (p(5), "Sam Poe", CREATED, t(6))]
GENRES = [(g(1), "Drama", "Serious", CREATED, t(1)), (g(2), "Comedy", None, CREATED, t(4)),
          (g(3), "Noir", "Unused", CREATED, t(1))]
CREDITS = [(f(1), p(1), "actor"), (f(1), p(1), "actor"), (f(1), p(1), "writer"), (f(1), p(2), "actor"),
           (f(1), p(3), "director"), (f(2), p(1), "actor"), (f(2), p(9), "actor"), (f(3), p(2), "writer"),
           (f(3), p(5), "producer"), (f(9), p(4), "actor")]
LINKS = [(f(1), g(1)), (f(1), g(2)), (f(2), g(1)), (f(4), g(2)), (f(9), g(3))]


def golden_catalog(spark, films=FILMS, persons=PERSONS, genres=GENRES, credits=CREDITS, links=LINKS,
                   cursors=()) -> Catalog:
    tables = {
        "film_work": spark.createDataFrame(films, schemas.FILM_WORK),
        "person": spark.createDataFrame(persons, schemas.PERSON),
        "genre": spark.createDataFrame(genres, schemas.GENRE),
        "person_film_work": spark.createDataFrame([(*c, CREATED) for c in credits], schemas.PERSON_FILM_WORK),
        "genre_film_work": spark.createDataFrame([(*l, CREATED) for l in links], schemas.GENRE_FILM_WORK),
        "sync_cursor": spark.createDataFrame(list(cursors), schemas.SYNC_CURSOR),
    }
    return Catalog(spark, overrides=tables)


def with_cursor(spark, cursor_text: str, **changes) -> Catalog:
    """The golden catalog with the same saved cursor for all three keys."""
    rows = [(key, cursor_text, CREATED) for key in schemas.STATE_KEYS.values()]
    return golden_catalog(spark, cursors=rows, **changes)
