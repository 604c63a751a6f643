"""Change selection: which documents a cursor makes stale.

A movie document must be rebuilt when the film, any credited person or any
linked genre changed after the cursor. Grouping the whole catalog and then
filtering on ``max(modified) > cursor`` would read and nest everything on
every poll, since no engine can push such a filter into a scan. Here each entity table is filtered on its own
``modified`` first (the filter reaches the Parquet reader as a pushed filter),
the hits are mapped to document ids through the links, and only then are the
inputs semi-joined on those ids. ``max(x) > c`` holds exactly when some
``x > c``, so the same documents are selected.

``since=None`` means "no saved cursor": every non-NULL time passes, NULL never.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import canonical_id, id_bytes, id_text, packed, unpacked
from reelsync.functions.timestamps import from_micros, latest, legacy_movie_modified
from reelsync.operators import nest
from reelsync.sources.catalog import Catalog


def after(col: Column | str, since: dt.datetime | None, lookback: dt.timedelta | None = None,
          until: dt.datetime | None = None) -> Column:
    """``col > since`` (less an optional look-back); with no cursor, ``col IS NOT NULL``. At most ``until``, if given."""
    c = F.col(col) if isinstance(col, str) else col
    since = since - lookback if since and lookback else since
    later = c.isNotNull() if since is None else c > F.lit(since)
    return later if until is None else later & (c <= F.lit(until))


def _latest_per(rows: DataFrame, key: str) -> DataFrame:
    """Each ``key`` once, with the latest change that touched it; aggregated before the shuffle."""
    return rows.groupBy(key).agg(F.max("changed").alias("changed"))


def changed_film_keys(cat: Catalog, since, lookback=None, until=None) -> DataFrame:
    """Ids (``fid``, lower case) of existing films whose movie document a change in the window makes stale.

    The window is after ``since`` and not after ``until``; ``changed`` is the latest change in it.
    A film is touched by its own change even when its id is malformed; through links only
    films with a valid id can be reached. Touched ids are aggregated first, so a hot series
    touched through thousands of its people is one row when it meets the films.
    """
    def touched(rows: DataFrame, key: str, name: str) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull() & after("modified", since, lookback, until))
        return rows.select(F.col(key).alias(name), F.col("modified").alias("changed"))

    via_people = (nest.credits(cat, packed).where(F.col("fid").isNotNull()).select("fid", "pid")
                  .join(touched(nest.persons(cat, packed), "pk", "pid"), "pid").select("fid", "changed"))
    via_genres = (nest.genre_links(cat, packed).where(F.col("fid").isNotNull())
                  .join(touched(nest.genres(cat), "gk", "gid"), "gid").select("fid", "changed"))
    own = nest.films(cat).where(after("modified", since, lookback, until)).select(
        id_bytes("id").alias("fid"), F.col("modified").alias("changed"))
    rows = own.union(via_people).union(via_genres)
    existing = nest.films(cat).select(id_bytes("id").alias("fid"))
    return existing.join(_latest_per(rows, "fid"), "fid").select(id_text("fid").alias("fid"), "changed")


def changed_genre_keys(cat: Catalog, since, until=None) -> DataFrame:
    """Keys (``gid``) of used genres whose own change time, ``changed``, is in the window."""
    g = nest.genres(cat).where(F.col("gk").isNotNull() & after("modified", since, until=until))
    return (g.select(F.col("gk").alias("gid"), F.col("modified").alias("changed"))
            .join(nest.used_genre_keys(cat), "gid", "left_semi"))


def changed_person_keys(cat: Catalog, since, until=None) -> DataFrame:
    """Keys (``pid``) of documented persons changed, or credited in a film changed, in the window.

    ``changed`` is the latest such change.
    """
    def dated(rows: DataFrame, key: str, name: str) -> DataFrame:
        in_window = F.when(after("modified", since, until=until), F.col("modified"))
        return rows.where(F.col(key).isNotNull()).select(F.col(key).alias(name), in_window.alias(f"{name}_changed"))

    c = nest.credits(cat, packed).where(F.col("fid").isNotNull() & F.col("pid").isNotNull()).select("fid", "pid")
    # one row per person from here on: the credits are shuffled once, for their films
    credited = (c.join(dated(nest.films(cat, packed), "fk", "fid"), "fid")
                .groupBy("pid").agg(F.max("fid_changed").alias("fid_changed")))
    rows = credited.join(dated(nest.persons(cat, packed), "pk", "pid"), "pid").select(
        "pid", latest(F.col("fid_changed"), F.col("pid_changed")).alias("changed"))
    return _latest_per(rows.where(F.col("changed").isNotNull()), "pid").select(unpacked("pid").alias("pid"), "changed")


def newly_linked_keys(cat: Catalog, collection: str, since, until=None) -> DataFrame:
    """Ids of the documents of ``collection`` that a link created in the window adds to.

    Movies gain credits and genres, persons gain credits. A genre document does not
    list its films: it is new when all of its links are. Links count where both ends exist.
    Without a cursor every link is new; with one, a link without a date is not.
    ``changed`` is the latest date of such a link.
    """
    window = F.lit(True) if since is None else F.coalesce(F.col("created") > F.lit(since), F.lit(False))
    if until is not None:
        window = window & F.coalesce(F.col("created") <= F.lit(until), F.lit(since is None))

    def links(table: str, target: str, targets: DataFrame) -> DataFrame:
        key = targets.columns[0]
        rows = cat.table(table).select(canonical_id("film_work_id").alias("fid"), canonical_id(target).alias(key),
                                       F.col("created").alias("changed"), window.alias("new"))
        if collection != "genres":
            rows = rows.where("new")
        return rows.join(targets, key, "left_semi").join(nest.film_keys(cat), "fid", "left_semi")

    if collection == "genres":
        found = links("genre_film_work", "genre_id", nest.genre_keys(cat)).groupBy("gid").agg(
            F.max("changed").alias("changed"), F.bool_and("new").alias("new"))
        return found.where("new").drop("new")
    credits = links("person_film_work", "person_id", nest.person_keys(cat))
    if collection == "persons":
        return _latest_per(credits, "pid")
    genres = links("genre_film_work", "genre_id", nest.genre_keys(cat))
    return _latest_per(credits.select("fid", "changed").union(genres.select("fid", "changed")), "fid")


def latest_change(cat: Catalog, collection: str, links: bool = False) -> dt.datetime | None:
    """The latest change time in the tables of ``collection``; with ``links``, of their links as well.

    Read before anything is selected, it bounds what a cycle can know of.
    """
    tables = {"movies": ("film_work", "person", "genre"), "genres": ("genre",), "persons": ("film_work", "person")}
    sources = [(name, "modified") for name in tables[collection]]
    if links:
        sources += [(name, "created") for name in ("person_film_work", "genre_film_work")]
    tops = [cat.table(name).agg(F.max(F.unix_micros(column)).alias("top")) for name, column in sources]
    return from_micros(functools.reduce(DataFrame.union, tops).agg(F.max("top")).first()[0])


def changed_credit_rows(cat: Catalog, since) -> DataFrame:
    """Credit rows (both ends existing) passing the legacy pre-grouping filter.

    The person's or the film's time is after ``since``; NULL never passes.
    Columns as :func:`nest.credit_pairs`.
    """
    pairs = nest.credit_pairs(cat)
    return pairs.where(after(latest(F.col("person_modified"), F.col("film_modified")), since))


def film_change_times(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """Per film (of ``ids`` when given): id, fk, film_modified, people_modified, genres_modified, modified.

    Only the ``max`` aggregates of :func:`nest.people_by_role_agg`, so no arrays are built.
    """
    f = nest.restrict(nest.films(cat), "id", ids)
    pm = nest.restrict(nest.credited_people(cat), "fid", ids).groupBy("fid").agg(F.max("person_modified").alias("people_modified"))
    gm = nest.restrict(nest.linked_genres(cat), "fid", ids).groupBy("fid").agg(F.max("genre_modified").alias("genres_modified"))
    joined = (f.join(pm, f.fk == pm.fid, "left").drop("fid")
              .join(gm, f.fk == gm.fid, "left").drop("fid"))
    fm, p, g = F.col("modified"), F.col("people_modified"), F.col("genres_modified")
    return joined.select("id", "fk", fm.alias("film_modified"), "people_modified", "genres_modified",
                         latest(fm, p, g).alias("modified"),
                         legacy_movie_modified(fm, p, g).alias("legacy_modified"))
