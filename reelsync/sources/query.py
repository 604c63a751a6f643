"""Running a SQL text over the catalog with the cursor bound, not formatted in.

Teams with existing extraction SQL can keep it: the catalog tables are
registered as temporary views under their own names and the text runs through
``spark.sql`` with ``:since`` bound as a named parameter, so the value can
never change the statement and Catalyst still folds it into a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from reelsync.sources.catalog import Catalog
from reelsync.sources.schemas import CATALOG_TABLES


def register_views(cat: Catalog, tables=CATALOG_TABLES) -> None:
    """Make each catalog table queryable in SQL under its own name."""
    for name in tables:
        cat.table(name).createOrReplaceTempView(name)


def extract(cat: Catalog, sql_text: str, since: dt.datetime | None,
            schema_of_result: str | None = None) -> DataFrame:
    """Run ``sql_text`` (which may use ``:since``) over the catalog views.

    ``since=None`` binds the earliest representable instant, so ``modified >
    :since`` passes every non-NULL time. With ``schema_of_result`` (a DDL
    string) the result is cast to it, so callers get typed rows.
    """
    register_views(cat)
    bound = since or dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)
    df = cat.spark.sql(sql_text, args={"since": bound})
    if schema_of_result:
        from pyspark.sql import functions as F
        from pyspark.sql.types import _parse_datatype_string

        target = _parse_datatype_string(schema_of_result)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    return df


_UUID = "'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'"

# Changed genre documents as SQL text: used genres whose own change time is after :since.
CHANGED_GENRE_DOCUMENTS_TEXT = f"""
SELECT lower(g.id) AS id, g.name, g.description, g.modified
FROM genre g
WHERE g.modified > :since
  AND lower(g.id) RLIKE {_UUID}
  AND EXISTS (SELECT 1 FROM genre_film_work l JOIN film_work f ON lower(l.film_work_id) = lower(f.id)
              WHERE lower(l.genre_id) = lower(g.id) AND lower(f.id) RLIKE {_UUID})
"""


def extract_changed_genres(spark, tables_dir: str) -> DataFrame:
    """Changed genre documents selected by a SQL text, the saved genres cursor bound as ``:since``."""
    from reelsync.sources.cursors import cursor_values

    cat = Catalog(spark, tables_dir)
    since = cursor_values(cat.sync_cursor)["genres_timestamp"]
    return extract(cat, CHANGED_GENRE_DOCUMENTS_TEXT, since)
