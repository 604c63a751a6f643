"""Saved sync cursors: ISO-8601 text history -> the current instant per state key.

Cursors are saved as text (with or without 'T', with or without an offset, and
'-infinity' for "no cursor"); several saves per key form a history and the
latest save is the current cursor. Only the three current values ever reach the
driver, where they become literals in the change filters, so those filters are
pushed down to the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.timestamps import from_micros, parse_instant
from reelsync.plans.oracle_sql import LATEST_CURSORS, PARSED_CURSORS
from reelsync.sources.catalog import Catalog
from reelsync.sources.schemas import STATE_KEYS

EARLIEST = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def parse_cursor_history(history: DataFrame) -> DataFrame:
    """Every saved row with its text parsed: state_key, saved_at, cursor_text, instant."""
    return history.select("state_key", "saved_at", F.col("cursor").alias("cursor_text"),
                          parse_instant(F.col("cursor")).alias("instant"))


def current_cursors(history: DataFrame) -> DataFrame:
    """The latest save of each key: state_key, cursor (NULL = none), saved_at.

    Ties on saved_at go to the later instant; '-infinity' counts as earliest.
    """
    parsed = parse_cursor_history(history)
    rank = F.struct("saved_at", F.coalesce("instant", F.lit(EARLIEST)).alias("at"), "instant")
    best = parsed.groupBy("state_key").agg(F.max(rank).alias("best"))
    return best.select("state_key", F.col("best.instant").alias("cursor"),
                       F.col("best.saved_at").alias("saved_at"))


def cursor_values(history: DataFrame | None) -> dict[str, dt.datetime | None]:
    """The current cursor of every state key as Python values (NULL -> None).

    The history holds a handful of rows per key, so this collects at most one
    row per key. Keys without a save map to None.
    """
    values: dict[str, dt.datetime | None] = {key: None for key in STATE_KEYS.values()}
    if history is not None:
        rows = current_cursors(history).select("state_key", F.unix_micros("cursor").alias("us")).collect()
        for row in rows:
            values[row["state_key"]] = from_micros(row["us"])
    return values


def saved_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current cursor of each state key as a UTC instant."""
    return current_cursors(Catalog(spark, tables_dir).sync_cursor)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved cursor row with its text parsed to a UTC instant."""
    return parse_cursor_history(Catalog(spark, tables_dir).sync_cursor)


SAVED_CURSORS_SQL = ("WITH " + PARSED_CURSORS.strip() + ",\n" + LATEST_CURSORS.strip()
                     + "\nSELECT state_key, cursor, saved_at FROM cursors")

PARSE_TIMESTAMPS_SQL = ("WITH " + PARSED_CURSORS.strip()
                        + "\nSELECT state_key, saved_at, cursor AS cursor_text, instant FROM parsed")
