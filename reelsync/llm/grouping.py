"""Connected components, and groups of rows handed to a task one at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.sinks.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the links ``a, b``; a component is named by its smallest node.

    Links are turned into stars in turns: every node's larger neighbours are linked
    to its smallest neighbour, then its smaller ones are. A popular node is one row
    on the side of the smallest neighbours, so its links can be split over tasks.
    The state of each turn is a table in the shared folder.
    """
    links = stage(_downward(links.select("a", "b")), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_smallest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = _downward(larger)
        near = larger.join(_smallest(larger), "a")
        links = stage(_downward(near.select("a", F.col("least").alias("b"))
                                .union(near.select(F.col("b").alias("a"), F.col("least").alias("b")))),
                      "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def by_group(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Puts each group's rows next to each other in one partition, for :func:`groups`."""
    return rows.repartition(group).sortWithinPartitions(group, *order)


def groups(batches: Iterator[pa.RecordBatch], group: str, least: int = 2) -> Iterator[pa.Table]:
    """The groups of ``least`` rows or more, from batches in the order of ``group``; holds one at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[group].to_pylist()
        start = 0
        for end in range(1, len(keys) + 1):
            if end < len(keys) and keys[end] == keys[start]:
                continue
            if held and held[-1][group][0].as_py() != keys[start]:
                yield from _together(held, least)
                held = []
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield from _together(held, least)
                held = []
            start = end
    yield from _together(held, least)


def _together(held: list[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    if sum(map(len, held)) >= least:
        yield pa.Table.from_batches(held)
