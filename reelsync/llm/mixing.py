"""Mixing sources to target weights.

The words of every source are added up, each source gets a target (a share by
weight of a total, limited to a number of repeats), and its documents are
repeated ``target / size`` times: the whole part of that rate for every document
and one more copy where a hash of the document, seeded and even in [0, 1), lies
below the fraction. Reruns make the same choice.

Nulls: a null source is a source of its own, last in order; a null text has no
words. A source without words has the target 0 and keeps none of its documents.
Repeated rows are mixed as rows of their own and choose alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.llm.words import table, word_count
from reelsync.sinks.staging import stage

#: Weights dealt to the sources in their order, again and again.
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """``source, source_size`` with the ``target`` words of each source.

    Targets share ``total_share`` of all words by weight. None exceeds
    ``max_repeats`` times its source's size; what a limit leaves over is shared
    again by weight. Sources are few (one row each), so one task orders them.

    A source is limited where its limit per unit of weight lies below the level
    that the others reach. Taken in the order of that ratio, the level at each
    source follows from two running totals.
    """
    everyone = Window.partitionBy()
    ranked = sizes.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    dealt = F.array(*[F.lit(float(w)) for w in weights])[F.col("_rank") % len(weights)]
    ranked = (ranked.withColumn("_weight", dealt)
              .withColumn("_ratio", F.col("source_size") * max_repeats / F.col("_weight")))
    by_ratio = Window.orderBy("_ratio", "_rank")
    limited_before = F.sum("source_size").over(by_ratio) - F.col("source_size")
    weight_left = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everyone) * total_share
    levels = ranked.withColumn("_level", (total - limited_before * max_repeats) / weight_left)
    level = F.max(F.when(F.col("_ratio") > F.col("_level"), F.col("_level"))).over(everyone)
    limit = F.col("source_size") * max_repeats
    return levels.select("source", "source_size",
                         F.least(limit, level * F.col("_weight")).alias("target"))


def with_copies(docs: DataFrame, seed: int = 17, **mixture) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and the number of ``copies`` to take.

    The targets are written as a small table first, so Spark knows their real
    size when it chooses how to join them to the documents.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sizes = (docs.select("source", word_count(F.col("text")).alias("size"))
             .groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stage(source_targets(sizes, **mixture).withColumnRenamed("source", "_source"), "mixture")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    even = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**53)) / F.lit(float(2**53))
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("size", word_count(F.col("text")))
            .withColumn("copies", (F.floor(rate) + (even < rate - F.floor(rate)).cast("long")))
            .drop("_source"))


def mix(docs: DataFrame, seed: int = 17, **mixture) -> DataFrame:
    """The documents of the mixture, each as often as it is taken, with the columns of ``docs``."""
    taken = with_copies(docs, seed, **mixture).where("copies > 0")
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mixture takes of every document."""
    return with_copies(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
