"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

A row's leaf is the digest of its framed columns. The leaves of a group (a source)
stand in the order of their keys; every ``FANOUT`` neighbours are hashed to a
parent until one node, the group's subroot, is left. The subroots, in the order of
their groups, are hashed to the root in the same way.

Each level is a slot pivot: conditional aggregates over the children of a parent
spread their digests into ``FANOUT`` columns. All columns together hash to the
parent; without the own one they are the siblings, which the row's proof keeps.
Rows are dealt to tasks in aligned blocks of ``FANOUT ** LEVELS`` neighbours, so
one shuffle serves ``LEVELS`` levels and no group, however large, meets in a task.

Nulls: a null column is framed as ``-``; a null group is a group of its own and
comes first; null keys come first in their group. Equal keys stand in the order of
their leaves and are told apart by ``copy``. No rows give no manifest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.operators.ordering import positions
from reelsync.sinks.staging import stage

FANOUT = 3
#: Levels that are hashed between two shuffles.
LEVELS = 6
BLOCK = FANOUT ** LEVELS


def digest(*texts: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hex."""
    return F.sha2(F.concat(*texts), 256)


def framed(value: Column) -> Column:
    """A value as text that no other value can run into: its length in bytes, ``:`` and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaves(rows: DataFrame, columns: list[str], key: str, group: str) -> DataFrame:
    """``key``, ``group``, the ``leaf`` of the row's ``columns``, and ``copy``: its number among equal keys."""
    hashed = rows.select(key, group, digest(*[framed(F.col(c)) for c in columns]).alias("leaf"))
    same = Window.partitionBy(key).orderBy("leaf", group)
    return hashed.withColumn("copy", F.row_number().over(same))


def build_manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """One row per row: :func:`leaves` with ``subroot``, ``root`` and ``proof``.

    ``proof`` lists, from the leaf's level to the root's, the digests ``left`` and
    ``right`` of the node (see :func:`fold`).
    """
    ranked = stage(positions(stage(leaves(rows, columns, key, group), "leaves"), [group, key, "leaf", "copy"],
                             "_place"), "ranked-leaves")
    groups = ranked.groupBy(F.col(group).alias("_name")).agg(
        F.min("_place").alias("_group"), F.count("*").alias("_nodes"))
    # the large side comes first, where a popular group can be split over tasks
    nodes = (ranked.join(groups, F.col(group).eqNullSafe(F.col("_name")))
             .withColumn("_at", F.col("_place") - F.col("_group")).withColumn("_node", F.col("leaf")))
    largest = groups.agg(F.max("_nodes")).first()[0] or 0
    return _climb(nodes, largest, _join_subroots).select(
        key, group, "copy", "leaf", "subroot", "root", F.col("_path").alias("proof"))


def _join_subroots(subroots: DataFrame) -> DataFrame:
    """``_group, subroot, root, _path`` for one ``_node`` per group; groups are numbered in their order."""
    ranked = positions(subroots.withColumn("subroot", F.col("_node")).withColumnRenamed("_group", "_of"), ["_of"], "_place")
    ranked = stage(ranked, "subroots")
    many = ranked.count()
    nodes = ranked.select("_of", "subroot", "_node", (F.col("_place") - 1).alias("_at"),
                          F.lit(0).alias("_group"), F.lit(many).alias("_nodes"))
    crowned = _climb(nodes, many, lambda top: top.select(
        "_group", F.col("_node").alias("root"), _no_path().alias("_path")))
    return crowned.select(F.col("_of").alias("_group"), "subroot", "root", "_path")


def _no_path() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _climb(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the path to the root, and the columns that ``crown`` gives each group's last node.

    A node has its ``_group``, its place ``_at`` in it, the number of ``_nodes`` there and its digest ``_node``.
    """
    blocks = nodes.withColumn("_block", F.expr(f"_at div {BLOCK}")).repartition("_group", "_block")
    blocks = blocks.withColumn("_steps", _no_path())
    for level in range(LEVELS):
        if largest > FANOUT ** level:
            blocks = _parents(blocks, FANOUT ** level)
    blocks = stage(blocks.drop("_parent", "_slot"), "manifest-blocks")
    tops = blocks.groupBy("_group", "_block").agg(F.first("_node").alias("_node"), F.first("_nodes").alias("_nodes"))
    if largest > BLOCK:
        above = _climb(tops.select("_group", "_node", F.col("_block").alias("_at"),
                                   F.expr(f"(_nodes + {BLOCK - 1}) div {BLOCK}").alias("_nodes")),
                       -(-largest // BLOCK), crown).withColumnRenamed("_at", "_block")
        on = ["_group", "_block"]
    else:
        above, on = crown(tops.select("_group", "_node")), ["_group"]
    above = above.drop("_node", "_nodes").withColumnRenamed("_path", "_above")
    return (blocks.drop("_node").join(above, on).withColumn("_path", F.concat("_steps", "_above"))
            .drop("_steps", "_above", "_block"))


def _parents(blocks: DataFrame, width: int) -> DataFrame:
    """Replaces every row's node of ``width`` leaves by its parent, and notes the siblings."""
    placed = (blocks.withColumn("_parent", F.expr(f"_at div {width * FANOUT}"))
              .withColumn("_slot", F.expr(f"_at div {width} % {FANOUT}")))
    family = Window.partitionBy("_group", "_block", "_parent")
    slots = [f"_child{slot}" for slot in range(FANOUT)]
    for slot, name in enumerate(slots):
        placed = placed.withColumn(name, F.coalesce(F.max(F.when(F.col("_slot") == slot, F.col("_node"))).over(family),
                                                    F.lit("")))

    def others(side: Callable[[int, Column], Column]) -> Column:
        return F.concat(*[F.when(side(slot, F.col("_slot")), F.col(name)).otherwise("")
                          for slot, name in enumerate(slots)])

    step = F.struct(others(lambda slot, own: own > slot).alias("left"), others(lambda slot, own: own < slot).alias("right"))
    unfinished = F.col("_nodes") > width  # a group's last node is not hashed again
    return (placed.withColumn("_steps", F.when(unfinished, F.concat("_steps", F.array(step))).otherwise(F.col("_steps")))
            .withColumn("_node", F.when(unfinished, digest(*map(F.col, slots))).otherwise(F.col("_node")))
            .drop(*slots))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def verify(manifest: DataFrame, rows: DataFrame, columns: list[str], key: str = "doc_id",
           group: str = "source") -> DataFrame:
    """The manifest with ``folded_root``, from what ``rows`` hold now, and ``verified``.

    A row that is gone has no folded root and is not verified. Rows that the manifest lacks are not listed.
    """
    now = leaves(rows, columns, key, group).select(F.col(key).alias("_key"), F.col("copy").alias("_copy"),
                                                   F.col("leaf").alias("_now"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("copy") == F.col("_copy"))
    return (manifest.join(now, same, "left").withColumn("folded_root", fold(F.col("_now"), F.col("proof")))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
            .drop("_key", "_copy", "_now"))
