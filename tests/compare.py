"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work",
          "change_feed", "sync_cursor", "index_snapshot", "person_snapshot")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in filter(lambda n: os.path.exists(f"{tables_dir}/{n}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    """A hashable, comparable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, str) and value.startswith("{"):  # JSON compares by content
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "is_integer") and not isinstance(value, (int, float)):
        return round(float(value), 9)
    return value


def rows_of_spark(df):
    return [norm(r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [norm(r) for r in con.execute(sql).fetchall()]


def same_rows(left, right):
    key = lambda r: json.dumps(r, default=str, ensure_ascii=False)
    return sorted(left, key=key) == sorted(right, key=key)


def diff(left, right, limit=5):
    key = lambda r: json.dumps(r, default=str, ensure_ascii=False)
    ls, rs = {key(r) for r in left}, {key(r) for r in right}
    return {"only_spark": sorted(ls - rs)[:limit], "only_duck": sorted(rs - ls)[:limit],
            "counts": (len(left), len(right))}


def assert_matches(df, tables_dir, sql):
    left = rows_of_spark(df)
    right = rows_of_duck(duck(tables_dir), sql)
    assert same_rows(left, right), diff(left, right)
