"""Checks and merges against a search index's current content.

The index content arrives as a snapshot table (doc_id, index_name, source JSON
text, indexed_at). These operators compare it with freshly built documents,
merge a delta into it by id, and find documents carrying fields a strict
mapping rejects.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.json import document_source, normal_json
from reelsync.operators.validate import MOVIE_FIELDS, unknown_fields
from reelsync.sinks.actions import to_actions
from reelsync.sources.schemas import MOVIE_DOCUMENT, PERSON_DOCUMENT


def strict_violations(snapshot: DataFrame) -> DataFrame:
    """doc_id and unknown (sorted undeclared field paths) of each document holding one."""
    found = snapshot.select("doc_id", unknown_fields(F.col("source")).alias("unknown"))
    return found.where(F.size("unknown") > 0)


def merge_into_index(snapshot: DataFrame, delta: DataFrame, index_name: str = "movies") -> DataFrame:
    """The index after replacing documents by id with ``delta`` (whole documents, never fields).

    Snapshot documents outside the delta stay as stored (replaced = false);
    delta documents are written as JSON with every field (replaced = true).
    Rerunning with the same delta gives the same result.
    """
    fields = MOVIE_DOCUMENT.fieldNames() if index_name == "movies" else delta.columns
    new = delta.select(F.col("id").alias("doc_id"), F.lit(index_name).alias("index_name"),
                       F.lit(True).alias("replaced"), document_source(fields).alias("source"))
    kept = (snapshot.select(F.lower("doc_id").alias("doc_id"), "index_name",
                            F.lit(False).alias("replaced"), "source")
            .join(new.select("doc_id"), "doc_id", "left_anti"))
    return kept.unionByName(new)


def _sorted(c: Column) -> Column:
    return F.array_sort(c)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _has_declared_types(source: str) -> Column:
    """Whether the rating is a number or null and every other value a text or null, as JSON stores them."""
    number = r"(TINYINT|SMALLINT|BIGINT|INT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"
    stored = F.schema_of_variant(F.try_parse_json(source))
    others = F.regexp_replace(stored, rf"imdb_rating: ({number}|VOID)", "")
    return ~others.rlike(rf": ({number}|BOOLEAN|VARIANT)|ARRAY<({number}|BOOLEAN|VARIANT)|imdb_rating")


def reconcile(snapshot: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """doc_id and status (current, stale, missing, extra) of every document in either side.

    'current' needs exactly the declared fields with equal values: lists compare
    as multisets (both sorted), numbers by value, text exactly, NULL only with
    NULL. Any undeclared field, nested ones included, makes a document stale.
    """
    keys_expected = F.array(*[F.lit(f) for f in sorted(MOVIE_FIELDS)])
    snap = snapshot.select(
        F.lower("doc_id").alias("doc_id"),
        F.from_json("source", MOVIE_DOCUMENT).alias("s"),
        F.array_sort(F.json_object_keys("source")).alias("keys"),
        unknown_fields(F.col("source")).alias("unknown"), _has_declared_types("source").alias("typed"),
        F.lit(True).alias("stored"))  # a stored document without a source is there all the same
    new = rebuilt.select(F.col("id").alias("doc_id"), F.struct(*MOVIE_DOCUMENT.fieldNames()).alias("r"))
    joined = snap.join(new, "doc_id", "full_outer")
    s, r = F.col("s"), F.col("r")
    equal = (_same(s["id"], r["id"]) & _same(s["title"], r["title"])
             & _same(s["description"], r["description"]) & _same(s["imdb_rating"], r["imdb_rating"]))
    for name in ("genre", "actors", "writers", "actors_names", "writers_names", "director"):
        equal = equal & _same(_sorted(s[name]), _sorted(r[name]))
    current = F.col("typed") & (F.col("keys") == keys_expected) & (F.size("unknown") == 0) & equal
    status = (F.when(F.col("stored").isNull(), "missing")
              .when(r.isNull(), "extra")
              .when(F.coalesce(current, F.lit(False)), "current")
              .otherwise("stale"))
    return joined.select("doc_id", status.alias("status"))


def stale_documents(snapshot: DataFrame, change_times: DataFrame) -> DataFrame:
    """Snapshot documents indexed before the latest change of their entity: doc_id, indexed_at, modified."""
    times = change_times.select("id", "modified")
    return (snapshot.join(times, F.lower("doc_id") == F.col("id")).where(F.col("indexed_at") < F.col("modified"))
            .select("doc_id", "indexed_at", "modified"))


def repairs(snapshot: DataFrame, documents: DataFrame, collection: str) -> DataFrame:
    """Index actions that turn the stored documents of a collection into ``documents``; right ones get none.

    ``_index, _id, _source``: a missing or wrong document is sent whole, and one
    that should not be there is deleted (``_source`` is null). Contents are compared by
    SHA-256, so the stored ones are not shuffled.
    """
    def digest(source: str) -> Column:
        return F.unhex(F.sha2(normal_json(source), 256))

    stored = snapshot.select(F.col("doc_id").alias("_id"), digest("source").alias("stored"))
    wanted = to_actions(documents, collection).withColumn("wanted", digest("_source"))
    return (stored.join(wanted, "_id", "full_outer").where(F.col("_source").isNull() | ~_same(F.col("stored"), F.col("wanted")))
            .select(F.lit(collection).alias("_index"), "_id", "_source"))


def broken_references(movies: DataFrame, persons: DataFrame) -> DataFrame:
    """References between the stored movies and persons that point nowhere or carry an old name.

    ``collection, doc_id`` pointed to, ``problem`` (missing or renamed) and the
    number of ``documents`` with such a reference.
    """
    movie = movies.select("doc_id", F.from_json("source", MOVIE_DOCUMENT).alias("d"))
    person = persons.select("doc_id", F.from_json("source", PERSON_DOCUMENT).alias("d"))
    people = [movie.select(F.lit("persons").alias("collection"), F.col("doc_id").alias("holder"), F.inline(f"d.{role}"))
              for role in ("actors", "writers")]
    films = person.select(F.lit("movies").alias("collection"), "doc_id", F.explode("d.films").alias("f")).select(
        "collection", "doc_id", "f.id", "f.title")
    references = people[0].union(people[1]).union(films).where("id IS NOT NULL")
    known = (person.select(F.lit("persons").alias("collection"), F.col("doc_id").alias("id"), F.col("d.name").alias("current"))
             .union(movie.select(F.lit("movies"), "doc_id", "d.title")).withColumn("found", F.lit(True)))
    problem = (F.when(F.col("found").isNull(), "missing")
               .when(~_same(F.col("name"), F.col("current")), "renamed"))
    # a popular person is on the left, where its references can be split over tasks
    broken = (references.join(known, ["collection", "id"], "left").withColumn("problem", problem)
              .where("problem IS NOT NULL").select("collection", "id", "problem", "holder").distinct())
    return (broken.groupBy("collection", F.col("id").alias("doc_id"), "problem")
            .agg(F.count(F.lit(1)).alias("documents")))


def dangling_references(collections: dict[str, DataFrame]) -> DataFrame:
    """``index_name`` and how many distinct documents its documents refer to that are in no collection.

    Actors and writers refer to persons, genres to genres and films to movies.
    """
    def ids(of: str, field: str, to: str) -> DataFrame:
        return collections[of].select(F.lit(of).alias("index_name"), F.lit(to).alias("to"), F.explode(f"{field}.id").alias("id"))

    references = (ids("movies", "actors", "persons").union(ids("movies", "writers", "persons"))
                  .union(ids("movies", "genre", "genres")).union(ids("persons", "films", "movies")).distinct())
    known = [docs.select(F.lit(name).alias("to"), "id") for name, docs in collections.items()]
    missing = references.join(functools.reduce(DataFrame.union, known), ["to", "id"], "left_anti")
    return missing.groupBy("index_name").agg(F.count(F.lit(1)).alias("dangling"))
