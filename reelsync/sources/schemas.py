"""Declared schemas of the catalog tables, the documents and the job state.

Nothing is inferred: every table is read with one of these and checked
against the file's own schema first (see :mod:`reelsync.sources.catalog`).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILM_WORK = _struct(("id", S), ("title", S), ("description", S), ("rating", T.DoubleType()),
                    ("type", S), ("created", TS), ("modified", TS))
PERSON = _struct(("id", S), ("full_name", S), ("created", TS), ("modified", TS))
GENRE = _struct(("id", S), ("name", S), ("description", S), ("created", TS), ("modified", TS))
PERSON_FILM_WORK = _struct(("film_work_id", S), ("person_id", S), ("role", S), ("created", TS))
GENRE_FILM_WORK = _struct(("film_work_id", S), ("genre_id", S), ("created", TS))
CHANGE_FEED = _struct(("seq", T.LongType()), ("entity", S), ("entity_id", S), ("op", S),
                      ("modified", TS), ("arrived", TS))
SYNC_CURSOR = _struct(("state_key", S), ("cursor", S), ("saved_at", TS))
INDEX_SNAPSHOT = _struct(("doc_id", S), ("index_name", S), ("source", S), ("indexed_at", TS))

TABLES: dict[str, T.StructType] = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
    "change_feed": CHANGE_FEED,
    "sync_cursor": SYNC_CURSOR,
    "index_snapshot": INDEX_SNAPSHOT,
    "person_snapshot": INDEX_SNAPSHOT,
}

# Identifier columns of each catalog table; a row is only usable when all are valid.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "film_work": ("id",),
    "person": ("id",),
    "genre": ("id",),
    "person_film_work": ("film_work_id", "person_id"),
    "genre_film_work": ("film_work_id", "genre_id"),
}

CATALOG_TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work")

ID_NAME = _struct(("id", S), ("name", S))
FILM_ENTRY = _struct(("id", S), ("title", S), ("roles", T.ArrayType(S)))

# Delivered documents: field order of the movies, genres and persons collections.
MOVIE_DOCUMENT = _struct(
    ("id", S), ("title", S), ("description", S), ("imdb_rating", T.DoubleType()),
    ("genre", T.ArrayType(ID_NAME)), ("actors", T.ArrayType(ID_NAME)),
    ("actors_names", T.ArrayType(S)), ("writers", T.ArrayType(ID_NAME)),
    ("writers_names", T.ArrayType(S)), ("director", T.ArrayType(S)))
GENRE_DOCUMENT = _struct(("id", S), ("name", S), ("description", S))
PERSON_DOCUMENT = _struct(("id", S), ("name", S), ("films", T.ArrayType(FILM_ENTRY)))

DOCUMENTS: dict[str, T.StructType] = {
    "movies": MOVIE_DOCUMENT,
    "genres": GENRE_DOCUMENT,
    "persons": PERSON_DOCUMENT,
}

# Each collection's saved-cursor key.
STATE_KEYS: dict[str, str] = {
    "movies": "movies_timestamp",
    "genres": "genres_timestamp",
    "persons": "persons_timestamp",
}
