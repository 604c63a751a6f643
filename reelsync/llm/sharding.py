"""Sharding by proportional stratified interleaving.

The rows of every source are shuffled by a seeded hash and ranked; the rank as a
fraction of the source's size orders all rows, which spreads each source evenly
over the whole order. The order is cut into shards of equal row counts (at most
one apart), so every shard holds the sources in the proportions of the corpus.

No source is ranked in one task: rows fall into ``BUCKETS`` slices of the hash
(and later of the fraction), each slice is numbered on its own, and the counts of
the slices before it are added.

Nulls: a null source is a source of its own; null keys and texts are hashed as
they are. Equal rows get places of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.llm.words import table
from reelsync.sinks.staging import stage

#: Slices that an order is numbered in; as 12 bits of a hash, and few enough for one task to add up.
BUCKETS = 4096


def interleave(rows: DataFrame, shards: int, seed: int = 11, keys: tuple[str, ...] = ("doc_id",),
               source: str = "source") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place of the row in its shard."""
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    hashed = (rows.select(*[F.col(f"`{c}`") for c in columns],
                          F.xxhash64(F.lit(seed), *keys).alias("_hash"))
              .withColumn("_slice", F.shiftright("_hash", 52)))
    ranked = _ranked(hashed, source)
    fractions = stage(_places(ranked.groupBy("_part").agg(F.count("*").alias("_rows"))), "shard-places")
    in_part = Window.partitionBy("_part").orderBy("_fraction", "_hash", F.col(source), *keys)
    placed = (ranked.withColumn("_number", F.row_number().over(in_part) - 1)
              .join(fractions, "_part")
              .withColumn("_place", F.col("_before") + F.col("_number"))
              .withColumn("shard", F.expr(f"_place * {shards} div _total").cast("int")))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return placed.withColumn("slot", F.col("_place") - first).select(
        *[F.col(f"`{c}`") for c in columns], "shard", "slot")


def _ranked(hashed: DataFrame, source: str) -> DataFrame:
    """Adds each row's ``_fraction`` of its source's order and the ``_part`` of [0, 1) that it falls in."""
    of_source = Window.partitionBy("_source")
    slices = (hashed.groupBy(F.col(source).alias("_source"), F.col("_slice").alias("_at"))
              .agg(F.count("*").alias("_rows"))
              .withColumn("_earlier", F.sum("_rows").over(of_source.orderBy("_at")) - F.col("_rows"))
              .withColumn("_size", F.sum("_rows").over(of_source)).drop("_rows"))
    slices = stage(slices, "shard-slices")
    in_slice = Window.partitionBy(source, "_slice").orderBy("_hash")
    rank = F.col("_earlier") + F.col("_number")
    return (hashed.withColumn("_number", F.row_number().over(in_slice))
            .join(slices, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at")))
            .withColumn("_odd", rank * 2 - 1)
            .withColumn("_fraction", F.col("_odd") / (F.col("_size") * 2))
            .withColumn("_part", F.expr(f"_odd * {BUCKETS} div (_size * 2)")))


def _places(parts: DataFrame) -> DataFrame:
    """The rows before each part and in all; at most ``BUCKETS`` rows."""
    order = Window.orderBy("_part")
    return parts.select("_part", (F.sum("_rows").over(order) - F.col("_rows")).alias("_before"),
                        F.sum("_rows").over(Window.partitionBy()).alias("_total"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave(docs, 8, keys=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
