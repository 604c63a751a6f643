"""Document builders: movies, genres and persons.

Each builder is one lazy plan from the catalog tables to one row per document.
An optional ``ids`` DataFrame (one key column) restricts the build to the
documents a change affects: the inputs are semi-joined on those ids *before*
anything is aggregated, so an incremental cycle only nests what it delivers,
and a document is still built whole from all of its current rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.ids import id_bytes, id_text, packed, unpacked
from reelsync.functions.timestamps import latest, legacy_credit_modified, legacy_movie_modified
from reelsync.operators import nest
from reelsync.plans.oracle_sql import GENRE_DOCS, MOVIE_DOCS, PERSON_DOCS, with_views
from reelsync.sources.catalog import Catalog

MOVIE_COLUMNS = ["id", "title", "description", "imdb_rating", "genre", "actors", "actors_names",
                 "writers", "writers_names", "director"]
GENRE_COLUMNS = ["id", "name", "description"]
PERSON_COLUMNS = ["id", "name", "films"]


def _as_bytes(ids: DataFrame | None) -> DataFrame | None:
    return None if ids is None else ids.select(id_bytes(ids.columns[0]).alias("id"))


def _with_text_ids(objects: str) -> Column:
    """A list of objects whose packed ``id`` becomes text again; credits carry packed ids through the shuffles."""
    return F.transform(objects, lambda e: e.withField("id", unpacked(e["id"])))


def movie_parts(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """Films joined to their separately nested people and genres.

    One row per film (restricted to ``ids`` of lower-case film ids when given)
    with every document field plus film_modified, people_modified and
    genres_modified. The films are restricted and joined by one key, so their texts
    are shuffled once.
    """
    ids = _as_bytes(ids)
    f = nest.restrict(nest.films(cat).withColumn("key", id_bytes("id")).drop("id", "fk"), "key", ids)
    people = nest.people_by_role_agg(nest.restrict(nest.credited_people(cat, packed), "fid", ids))
    genre = nest.genres_agg(nest.restrict(nest.linked_genres(cat, packed), "fid", ids))
    joined = (f.join(people, f.key == people.fid, "left").drop("fid")
              .join(genre, f.key == genre.fid, "left").drop("fid"))
    return joined.select(
        id_text("key").alias("id"), "title", "description", F.col("rating").alias("imdb_rating"),
        F.coalesce("genre", nest.empty_objects()).alias("genre"),
        F.coalesce(_with_text_ids("actors"), nest.empty_objects()).alias("actors"),
        F.coalesce("actors_names", nest.empty_names()).alias("actors_names"),
        F.coalesce(_with_text_ids("writers"), nest.empty_objects()).alias("writers"),
        F.coalesce("writers_names", nest.empty_names()).alias("writers_names"),
        F.coalesce("director", nest.empty_names()).alias("director"),
        F.col("modified").alias("film_modified"), "people_modified", "genres_modified")


def build_movie_documents(cat: Catalog, ids: DataFrame | None = None, compat: bool = False) -> DataFrame:
    """One movie document per film: people by role, genres, and its change time.

    ``modified`` is the latest non-NULL time of the film, of every credited
    person (any role) and of every linked genre. With ``compat=True`` it is the
    legacy three-way CASE instead, which falls back to the genre time or NULL
    when people or genres are missing.
    """
    parts = movie_parts(cat, ids)
    f, p, g = F.col("film_modified"), F.col("people_modified"), F.col("genres_modified")
    modified = legacy_movie_modified(f, p, g) if compat else latest(f, p, g)
    return parts.select(*MOVIE_COLUMNS, modified.alias("modified"))


def build_genre_documents(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """One genre document per genre linked to at least one existing film."""
    g = nest.restrict(nest.genres(cat), "gk", ids)
    used = nest.used_genre_keys(cat)
    return g.join(used, g.gk == used.gid, "left_semi").select("id", "name", "description", "modified")


def build_person_documents(cat: Catalog, ids: DataFrame | None = None,
                           pairs: DataFrame | None = None, compat: bool = False) -> DataFrame:
    """One person document per person credited in an existing film.

    films lists every credited film with its roles, sorted by film id;
    ``modified`` is the latest time of the person and of those films. The person
    is joined to the finished list, so its name does not travel with every credit.
    ``pairs`` replaces the credit rows used (the legacy incremental build feeds
    only credits that passed its change filter); ``compat`` then uses the
    legacy two-way CASE for the per-film time.
    """
    if pairs is not None or compat:
        return _documents_of_pairs(nest.restrict(nest.credit_pairs(cat) if pairs is None else pairs, "pid", ids), compat)
    c = nest.credits(cat, packed).where(F.col("fid").isNotNull() & F.col("pid").isNotNull())
    f = nest.films(cat, packed).where(F.col("fk").isNotNull()).select(
        F.col("fk").alias("fid"), "title", F.col("modified").alias("film_modified"))
    per_film = nest.restrict(c, "pid", _as_bytes(ids)).join(f, "fid").groupBy("pid", "fid").agg(
        nest.sorted_roles(F.col("role")).alias("roles"), F.first("title").alias("title"),
        F.first("film_modified").alias("film_modified"))
    films = per_film.groupBy("pid").agg(_film_list(), F.max("film_modified").alias("films_modified"))
    p = nest.persons(cat, packed).select(F.col("pk").alias("pid"), F.col("full_name").alias("name"), "modified")
    return films.join(p, "pid").select(unpacked("pid").alias("id"), "name", _with_text_ids("films").alias("films"),
                                       latest(F.col("films_modified"), F.col("modified")).alias("modified"))


def _film_list() -> Column:
    return F.sort_array(F.collect_list(F.struct(F.col("fid").alias("id"), "title", "roles"))).alias("films")


def _documents_of_pairs(pairs: DataFrame, compat: bool) -> DataFrame:
    """Person documents from the rows of :func:`nest.credit_pairs` alone."""
    fm, pm = F.col("film_modified"), F.col("person_modified")
    pair_time = legacy_credit_modified(fm, pm) if compat else latest(fm, pm)
    return nest.roles_per_credit_agg(pairs).groupBy(F.col("pid").alias("id")).agg(
        F.first("name").alias("name"), _film_list(), F.max(pair_time).alias("modified"))


# --------------------------------------------------------------------------- queries

def movie_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie documents of the whole catalog, with their change time."""
    return build_movie_documents(Catalog(spark, tables_dir))


def genre_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre documents of every genre used by an existing film."""
    return build_genre_documents(Catalog(spark, tables_dir))


def person_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person documents of every person credited in an existing film."""
    return build_person_documents(Catalog(spark, tables_dir))


def compat_movies_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's change time as the legacy movie build computes it."""
    return build_movie_documents(Catalog(spark, tables_dir), compat=True).select("id", "modified")


MOVIE_DOCUMENTS_SQL = with_views(MOVIE_DOCS) + """
SELECT id, title, description, imdb_rating, genre, actors, actors_names, writers, writers_names,
       director, modified FROM md
"""

GENRE_DOCUMENTS_SQL = with_views(GENRE_DOCS) + "SELECT id, name, description, modified FROM gd"

PERSON_DOCUMENTS_SQL = with_views(PERSON_DOCS) + "SELECT id, name, films, modified FROM pd"

COMPAT_MOVIES_BUILD_SQL = with_views() + """,
pm AS (SELECT pfw.fid, max(p.modified) AS pmod FROM pfw JOIN p ON p.k = pfw.pid GROUP BY pfw.fid),
gm AS (SELECT gfw.fid, max(g.modified) AS gmod FROM gfw JOIN g ON g.k = gfw.gid GROUP BY gfw.fid)
SELECT f.id,
       CASE WHEN f.modified >= pm.pmod AND f.modified >= gm.gmod THEN f.modified
            WHEN pm.pmod >= gm.gmod THEN pm.pmod
            ELSE gm.gmod END AS modified
FROM f LEFT JOIN pm ON pm.fid = f.k LEFT JOIN gm ON gm.fid = f.k
"""
