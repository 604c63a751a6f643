"""Link joins and nesting: the building blocks of the three document types.

Every entity gets a join key, its canonical id (:func:`canonical_id`), so ids
match ignoring case and malformed ids match nothing. Entity rows keep their id
in lower case for output even when it is malformed. Where many rows are shuffled,
``key=packed`` gives the join keys as 16 bytes (:func:`reelsync.functions.ids.packed`).

Children are aggregated *separately* and only then joined to their parent:
credits per film and genre links per film are nested on their own, so the work
per film is credits + genres rather than credits x genres. Each aggregation is
keyed by the parent id and runs as a partial (map-side) aggregation followed by
a final one, so a hot parent (one series carrying a tenth of all credits)
reaches its final task already collapsed to distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import canonical_id, packed
from reelsync.sources.catalog import Catalog

MOVIE_ROLES = ("actor", "writer", "director")

#: Gives the join key of an id column: its canonical text or 16 bytes.
Key = Callable[[str], Column]


# --------------------------------------------------------------------------- keyed views

def films(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    """film_work with ``id`` in lower case and the join key ``fk``."""
    fw = cat.film_work
    return fw.select(F.lower("id").alias("id"), key("id").alias("fk"),
                     "title", "description", "rating", "modified")


def persons(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    """person with ``id`` in lower case and the join key ``pk``."""
    p = cat.person
    return p.select(F.lower("id").alias("id"), key("id").alias("pk"),
                    "full_name", "modified")


def genres(cat: Catalog) -> DataFrame:
    """genre with ``id`` in lower case and the join key ``gk``.

    The table does not grow with the catalog. It stays below the session's
    broadcast threshold, so links joined to it do not shuffle on the genre key,
    whose most common value can carry a third of all links.
    """
    return cat.genre.select(F.lower("id").alias("id"), canonical_id("id").alias("gk"),
                            "name", "description", "modified")


def credits(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    """person_film_work as join keys ``fid``, ``pid`` (NULL when malformed) and ``role`` as stored."""
    return cat.person_film_work.select(key("film_work_id").alias("fid"), key("person_id").alias("pid"), "role")


def genre_links(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    """genre_film_work as join keys ``fid`` and ``gid`` (NULL when malformed); ``key`` is for ``fid``."""
    return cat.genre_film_work.select(key("film_work_id").alias("fid"),
                                      canonical_id("genre_id").alias("gid"))


def film_keys(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    return films(cat, key).select(F.col("fk").alias("fid")).where(F.col("fid").isNotNull())


def person_keys(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    return persons(cat, key).select(F.col("pk").alias("pid")).where(F.col("pid").isNotNull())


def genre_keys(cat: Catalog) -> DataFrame:
    return genres(cat).select(F.col("gk").alias("gid")).where(F.col("gid").isNotNull())


def restrict(df: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``ids``; all of them without ``ids``."""
    if ids is None:
        return df
    return df.join(ids.select(F.col(ids.columns[0]).alias(key)), key, "left_semi")


# --------------------------------------------------------------------------- joins

def credited_people(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    """Credits joined to their existing persons: fid, pid, role, name, person_modified.

    Inner join on the person key; credits with a malformed or unknown person
    drop out. The film is not checked here: the later join to the film does it.
    """
    c = credits(cat, key).where(F.col("fid").isNotNull() & F.col("pid").isNotNull())
    p = persons(cat, key).where(F.col("pk").isNotNull()).select(
        F.col("pk").alias("pid"), F.col("full_name").alias("name"),
        F.col("modified").alias("person_modified"))
    return c.join(p, "pid")


def linked_genres(cat: Catalog, key: Key = canonical_id) -> DataFrame:
    """Genre links joined to their existing genres: fid, gid, name, genre_modified.

    The genre side is broadcast (see :func:`genres`). ``key`` gives the form of fid.
    """
    gl = genre_links(cat, key).where(F.col("fid").isNotNull() & F.col("gid").isNotNull())
    g = genres(cat).where(F.col("gk").isNotNull()).select(
        F.col("gk").alias("gid"), "name", F.col("modified").alias("genre_modified"))
    return gl.join(g, "gid")


def film_credits(cat: Catalog) -> DataFrame:
    """Every film with each credit row naming it, films without credits kept.

    Columns film_id, person_id, full_name, role; person columns are NULL when the
    credit names no existing person. Credits naming no existing film give no row.
    Matched credits come from an inner join (a hot series can be split across
    tasks), films without credits from an anti-join against the distinct
    credited film ids, which a partial aggregation collapses first.
    """
    f = films(cat).select(F.col("id").alias("film_id"), "fk")
    c = credits(cat).where(F.col("fid").isNotNull())
    p = persons(cat).where(F.col("pk").isNotNull()).select(
        "pk", F.col("id").alias("person_id"), "full_name")
    linked = c.join(p, c.pid == p.pk, "left").select("fid", "person_id", "full_name", "role")
    matched = linked.join(f, linked.fid == f.fk).select("film_id", "person_id", "full_name", "role")
    credited = c.select("fid").distinct()
    lonely = f.join(credited, f.fk == credited.fid, "left_anti").select(
        "film_id", F.lit(None).cast("string").alias("person_id"),
        F.lit(None).cast("string").alias("full_name"), F.lit(None).cast("string").alias("role"))
    return matched.unionByName(lonely)


def film_genres(cat: Catalog) -> DataFrame:
    """Every film with each genre link naming it, films without links kept.

    Columns film_id, genre_id, genre_name; genre columns are NULL when the link
    names no existing genre.
    """
    f = films(cat).select(F.col("id").alias("film_id"), "fk")
    gl = genre_links(cat).where(F.col("fid").isNotNull())
    g = genres(cat).where(F.col("gk").isNotNull()).select(
        "gk", F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    linked = gl.join(g, gl.gid == g.gk, "left").select("fid", "genre_id", "genre_name")
    return (f.join(linked, f.fk == linked.fid, "left")
            .select("film_id", "genre_id", "genre_name"))


def used_genre_keys(cat: Catalog) -> DataFrame:
    """Keys of genres linked to at least one existing film (``gid``), one row each."""
    gl = genre_links(cat, packed).where(F.col("gid").isNotNull())
    return gl.join(film_keys(cat, packed), "fid", "left_semi").select("gid").distinct()


def used_genres(cat: Catalog) -> DataFrame:
    """Genres that at least one existing film links to: id, name.

    Written as semi-joins, not join + DISTINCT, so nothing is multiplied by
    links; the used keys are reduced to one row per genre (map-side first)
    before the semi-join, so the most common genre is one row, not a third of
    all links in one task.
    """
    g = genres(cat)
    used = used_genre_keys(cat)
    return g.join(used, g.gk == used.gid, "left_semi").select("id", "name")


def person_films(cat: Catalog) -> DataFrame:
    """Credit rows whose person and film both exist: person_id, full_name, film_id, title, role."""
    c = credits(cat).where(F.col("fid").isNotNull() & F.col("pid").isNotNull())
    p = persons(cat).where(F.col("pk").isNotNull()).select(
        F.col("pk").alias("pid"), F.col("id").alias("person_id"), "full_name")
    f = films(cat).where(F.col("fk").isNotNull()).select(
        F.col("fk").alias("fid"), F.col("id").alias("film_id"), "title")
    return c.join(p, "pid").join(f, "fid").select("person_id", "full_name", "film_id", "title", "role")


def credit_pairs(cat: Catalog) -> DataFrame:
    """Credit rows with both ends existing, with both change times.

    Columns pid, fid, role, name, title, person_modified, film_modified: one row
    per credit row, repeats kept.
    """
    f = films(cat).where(F.col("fk").isNotNull()).select(
        F.col("fk").alias("fid"), "title", F.col("modified").alias("film_modified"))
    return credited_people(cat).join(f, "fid")


# --------------------------------------------------------------------------- aggregates

def distinct_sorted_objects(condition: Column, *fields: Column) -> Column:
    """Distinct structs of ``fields`` where ``condition`` holds, sorted (first field first)."""
    return F.sort_array(F.collect_set(F.when(condition, F.struct(*fields))))


def distinct_sorted_names(condition: Column, name: Column) -> Column:
    """Distinct names where ``condition`` holds, binary order, one NULL kept (first).

    ``collect_set`` drops NULLs, so the name is wrapped in a one-field struct
    and unwrapped after, keeping a NULL name for validation to reject.
    """
    wrapped = F.collect_set(F.when(condition, F.struct(name.alias("n"))))
    return F.sort_array(F.transform(wrapped, lambda e: e["n"]))


def people_by_role_agg(cp: DataFrame) -> DataFrame:
    """Per film key ``fid``: actors, writers, director, actors_names, writers_names, people_modified.

    ``cp`` is :func:`credited_people`. Roles match exactly; ``people_modified``
    covers every credited person, any role, NULL role included. One set of
    distinct (role, id, name) per film is collected (one aggregation buffer
    instead of five) and split into the five lists afterwards.
    """
    role = F.col("role")
    shown = F.when(role.isin(*MOVIE_ROLES), F.struct(role.alias("role"), F.col("pid").alias("id"),
                                                     F.col("name").alias("name")))
    agg = cp.groupBy("fid").agg(F.sort_array(F.collect_set(shown)).alias("_people"),
                                F.max("person_modified").alias("people_modified"))
    people = F.col("_people")

    def objects(r: str) -> Column:
        picked = F.filter(people, lambda e: e["role"] == r)
        return F.transform(picked, lambda e: F.struct(e["id"].alias("id"), e["name"].alias("name")))

    def names(r: str) -> Column:
        picked = F.filter(people, lambda e: e["role"] == r)
        return F.sort_array(F.array_distinct(F.transform(picked, lambda e: e["name"])))

    return agg.select("fid", objects("actor").alias("actors"), objects("writer").alias("writers"),
                      names("director").alias("director"), names("actor").alias("actors_names"),
                      names("writer").alias("writers_names"), "people_modified")


def genres_agg(lg: DataFrame) -> DataFrame:
    """Per film key ``fid``: genre (distinct {id, name} sorted by id) and genres_modified."""
    return lg.groupBy("fid").agg(
        distinct_sorted_objects(F.lit(True), F.col("gid").alias("id"), F.col("name")).alias("genre"),
        F.max("genre_modified").alias("genres_modified"))


def empty_objects() -> Column:
    """An empty ``array<struct<id, name>>``, the value of a list with no match."""
    return F.array().cast("array<struct<id:string,name:string>>")


def empty_names() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def people_by_role(cat: Catalog) -> DataFrame:
    """Per film: id, actors, writers (distinct {id, name} by exact role, sorted by id; [] when none)."""
    f = films(cat).select("id", "fk")
    agg = people_by_role_agg(credited_people(cat))
    return (f.join(agg, f.fk == agg.fid, "left")
            .select("id", F.coalesce("actors", empty_objects()).alias("actors"),
                    F.coalesce("writers", empty_objects()).alias("writers")))


def names_by_role(cat: Catalog) -> DataFrame:
    """Per film: id, director, actors_names, writers_names (distinct names, binary order)."""
    f = films(cat).select("id", "fk")
    agg = people_by_role_agg(credited_people(cat))
    return (f.join(agg, f.fk == agg.fid, "left")
            .select("id", F.coalesce("director", empty_names()).alias("director"),
                    F.coalesce("actors_names", empty_names()).alias("actors_names"),
                    F.coalesce("writers_names", empty_names()).alias("writers_names")))


def genres_per_film(cat: Catalog) -> DataFrame:
    """Per film: id, genre (distinct {id, name} of linked existing genres, sorted by id)."""
    f = films(cat).select("id", "fk")
    agg = genres_agg(linked_genres(cat))
    return (f.join(agg, f.fk == agg.fid, "left")
            .select("id", F.coalesce("genre", empty_objects()).alias("genre")))


def sorted_roles(role: Column) -> Column:
    """Every role of a group, repeats and NULLs kept, ascending with NULLs first."""
    return F.sort_array(F.transform(F.collect_list(F.struct(role.alias("r"))), lambda e: e["r"]))


def roles_per_credit_agg(pairs: DataFrame) -> DataFrame:
    """Per (pid, fid) of :func:`credit_pairs`: roles, title, name and both change times.

    Grouping on both keys spreads a prolific person and a hot series over many
    tasks; the later per-person step only sees one row per film.
    """
    return pairs.groupBy("pid", "fid").agg(
        sorted_roles(F.col("role")).alias("roles"),
        F.first("title").alias("title"), F.first("name").alias("name"),
        F.first("person_modified").alias("person_modified"),
        F.first("film_modified").alias("film_modified"))


def roles_per_credit(cat: Catalog) -> DataFrame:
    """person_id, film_work_id, roles for each (person, film) pair with a credit where both exist."""
    per_pair = roles_per_credit_agg(credit_pairs(cat))
    return per_pair.select(F.col("pid").alias("person_id"), F.col("fid").alias("film_work_id"), "roles")


def filmography_agg(per_pair: DataFrame) -> DataFrame:
    """Per person key ``pid``: films = [{id, title, roles}] sorted by film id."""
    return per_pair.groupBy("pid").agg(
        F.sort_array(F.collect_list(F.struct(F.col("fid").alias("id"), F.col("title"),
                                             F.col("roles")))).alias("films"))


def filmography(cat: Catalog) -> DataFrame:
    """id, films for every existing person with a credit to an existing film."""
    per_person = filmography_agg(roles_per_credit_agg(credit_pairs(cat)))
    return per_person.select(F.col("pid").alias("id"), "films")
