"""Document validation as data-quality columns.

Instead of checking one object at a time and stopping at the first bad one,
each rule is a column expression; a document gets ``errors``, the sorted,
distinct field paths that fail. Jobs then deliver the valid rows and
quarantine the rest, or fail (``on_invalid='fail'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import is_uuid

# Fields a strict movie mapping declares, and the fields of its nested objects.
MOVIE_FIELDS = ("id", "actors", "actors_names", "description", "director", "genre",
                "imdb_rating", "title", "writers", "writers_names")
OBJECT_LISTS = ("actors", "writers", "genre")
OBJECT_FIELDS = ("id", "name")


def _not_uuid(c: Column) -> Column:
    return c.isNull() | ~is_uuid(c)


def _paths(rules: list[tuple[Column, str]]) -> Column:
    """Sorted distinct paths of the rules that hold (a NULL rule counts as not holding)."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(path)) for cond, path in rules])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def _object_list_rules(name: str) -> list[tuple[Column, str]]:
    lst = F.col(name)
    return [(lst.isNull(), name),
            (F.exists(lst, lambda e: _not_uuid(e["id"])), f"{name}[].id"),
            (F.exists(lst, lambda e: e["name"].isNull()), f"{name}[].name")]


def _name_list_rules(name: str) -> list[tuple[Column, str]]:
    lst = F.col(name)
    return [(lst.isNull(), name), (F.exists(lst, lambda e: e.isNull()), f"{name}[]")]


def movie_errors() -> Column:
    """Failing paths of a movie document (empty when valid)."""
    rules = [(_not_uuid(F.col("id")), "id"), (F.col("title").isNull(), "title")]
    for name in ("actors", "writers", "genre"):
        rules += _object_list_rules(name)
    for name in ("actors_names", "writers_names", "director"):
        rules += _name_list_rules(name)
    return _paths(rules)


def genre_errors() -> Column:
    """Failing paths of a genre document."""
    return _paths([(_not_uuid(F.col("id")), "id"), (F.col("name").isNull(), "name")])


def person_errors() -> Column:
    """Failing paths of a person document."""
    films = F.col("films")
    return _paths([
        (_not_uuid(F.col("id")), "id"), (F.col("name").isNull(), "name"), (films.isNull(), "films"),
        (F.exists(films, lambda e: _not_uuid(e["id"])), "films[].id"),
        (F.exists(films, lambda e: e["title"].isNull()), "films[].title"),
        (F.exists(films, lambda e: e["roles"].isNull()), "films[].roles"),
        (F.exists(films, lambda e: F.exists(e["roles"], lambda r: r.isNull())), "films[].roles[]"),
    ])


ERRORS = {"movies": movie_errors, "genres": genre_errors, "persons": person_errors}


def with_errors(docs: DataFrame, collection: str) -> DataFrame:
    """``docs`` plus ``errors``: the failing paths, empty for a valid document."""
    return docs.withColumn("errors", ERRORS[collection]())


def invalid_documents(docs: DataFrame, collection: str) -> DataFrame:
    """id and errors of every invalid document."""
    checked = with_errors(docs, collection)
    return checked.where(F.size("errors") > 0).select("id", "errors")


# --------------------------------------------------------------------------- strict mapping

def _prefixer(prefix: str):
    """A one-argument lambda for ``transform`` (a second argument would be the index)."""
    return lambda k: F.concat(F.lit(prefix), k)


def unknown_fields(source: Column) -> Column:
    """Sorted distinct paths of fields a strict movie mapping does not declare.

    Top-level keys come from ``json_object_keys``; the nested object lists are
    parsed with string elements, which keeps each object as its raw JSON text, so
    its keys can be listed too (a typed parse would drop unknown fields silently).
    """
    declared = F.array(*[F.lit(f) for f in MOVIE_FIELDS])
    top = F.array_except(F.coalesce(F.json_object_keys(source), F.array().cast("array<string>")), declared)
    parsed = F.from_json(source, ", ".join(f"{name} array<string>" for name in OBJECT_LISTS))
    nested = []
    allowed = F.array(*[F.lit(f) for f in OBJECT_FIELDS])
    for name in OBJECT_LISTS:
        keys = F.flatten(F.transform(F.coalesce(parsed[name], F.array().cast("array<string>")),
                                     lambda e: F.coalesce(F.json_object_keys(e), F.array().cast("array<string>"))))
        extra = F.array_except(keys, allowed)
        nested.append(F.transform(extra, _prefixer(f"{name}[].")))
    return F.array_sort(F.array_distinct(F.concat(top, *nested)))
