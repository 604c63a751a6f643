"""Global order without a single-partition window.

Delivery order (oldest change first) and commit slices need, for each row, how
many rows come before it in a global order. ``row_number()`` over an unpartitioned
window would pull every row into one task. Instead the rows are range
partitioned on the order key (Spark samples the key to pick balanced
boundaries, and a hot timestamp is split further by the tie-breaking id), each
partition computes its local running total in one sequential pass, and a tiny
table of per-partition totals gives each partition its offset. The locally
numbered data is written to the shared folder first, so the boundaries and the
totals come from one and the same materialisation.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync.sinks.staging import stage

PART = "_part"
LOCAL_BEFORE = "_local_before"


def rows_before(df: DataFrame, order_cols: list[str], weight: str | None = None,
                name: str = "before") -> DataFrame:
    """Add ``name`` = total weight (row count when ``weight`` is None) of all rows before each row.

    Rows are ordered by ``order_cols`` ascending (NULLs first); rows equal in all
    order columns are ordered arbitrarily, so make the key unique for positions.
    """
    w = weight or "_one"
    data = df if weight else df.withColumn(w, F.lit(1).cast("long"))
    ranged = data.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    out_schema = T.StructType(ranged.schema.fields + [
        T.StructField(PART, T.IntegerType(), False), T.StructField(LOCAL_BEFORE, T.LongType(), False)])

    def number_locally(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        running = 0
        for batch in batches:
            weights = pc.fill_null(batch[w], 0).to_numpy(zero_copy_only=False)
            before = running + weights.cumsum() - weights
            running += int(weights.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(weights), pa.int32()), pa.array(before, pa.int64())],
                names=out_schema.fieldNames())

    # Arrow batches keep times as they are, in any session zone and for any year
    local = stage(ranged.mapInArrow(number_locally, out_schema), "ordered")
    totals = local.groupBy(PART).agg(F.sum(w).alias("_total"))
    offsets = totals.select(PART, (F.sum("_total").over(
        Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    # one row per partition: a size bound that does not grow with the data
    result = local.join(F.broadcast(offsets), PART).withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col(LOCAL_BEFORE))
    drop = [PART, LOCAL_BEFORE, "_offset"] + ([] if weight else [w])
    return result.drop(*drop)


def positions(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """1-based global position in the order of ``order_cols`` (make them unique)."""
    return rows_before(df, order_cols, name="_before").withColumn(
        name, F.col("_before") + 1).drop("_before")


def _slice_of_time(df: DataFrame, time_col: str, size: int) -> DataFrame:
    """Each distinct time with its rows (``_n``) and ``slice``: rows with a strictly earlier time / size.

    Counting happens on the distinct times, so a hot instant is one row.
    """
    per_time = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("_n"))
    before = rows_before(per_time, [time_col], weight="_n", name="_before")
    return before.select(time_col, "_n", F.floor(F.col("_before") / size).cast("long").alias("slice"))


def time_slices(df: DataFrame, time_col: str, size: int) -> DataFrame:
    """Adds ``slice`` = floor(rows with a strictly earlier ``time_col`` / size), from 0.

    Rows with equal times always share a slice, so a slice can exceed ``size``
    when a tie crosses its edge. The rows are read twice (to count times, and to
    join the slices back), so they are written once first: pass narrow ones.
    Adaptive execution splits a hot join key.
    """
    df = stage(df, "sliced")
    return df.join(_slice_of_time(df, time_col, size).drop("_n"), time_col)


def slice_ranges(df: DataFrame, time_col: str, size: int) -> DataFrame:
    """One row per slice of :func:`time_slices`, in order: ``slice``, its ``first`` and ``last`` time."""
    return (_slice_of_time(df, time_col, size).groupBy("slice")
            .agg(F.min(F.unix_micros(time_col)).alias("first"), F.max(F.unix_micros(time_col)).alias("last"))
            .orderBy("slice"))


def nearest_rank_bounds(df: DataFrame, time_col: str, size: int) -> DataFrame:
    """For k = 1 .. floor((n - 1) / size), the ``time_col`` value whose rank is nearest k * size.

    The rank of a value is the number of rows at or before it. Ties make ranks
    jump, so both neighbours of each target are considered: the first value
    reaching the target (found by spreading each distinct value over the
    targets its rank range covers; all of them together generate one row per
    target) and the value just before it (the distinct value whose rank equals
    the first one's ``before``, an equi-join). Columns ``slice`` and
    ``lower_bound``; bounds never decrease with k.
    """
    per_time = df.where(F.col(time_col).isNotNull()).groupBy(time_col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rows_before(per_time, [time_col], weight="_n", name="_before").withColumn(
        "_rank", F.col("_before") + F.col("_n"))
    n = ranked.agg(F.sum("_n")).first()[0] or 0
    k_max = (n - 1) // size if n > 0 else 0
    spark = df.sparkSession
    if k_max < 1:
        return spark.createDataFrame([], f"slice bigint, lower_bound {per_time.schema[time_col].dataType.simpleString()}")
    first_k = F.floor(F.col("_before") / size) + 1
    last_k = F.least(F.floor(F.col("_rank") / size), F.lit(k_max))
    reaching = (ranked.where(last_k >= first_k)
                .select(time_col, "_before", "_rank",
                        F.explode(F.sequence(first_k.cast("long"), last_k.cast("long"))).alias("slice")))
    before = ranked.select(F.col(time_col).alias("_prev"), F.col("_rank").alias("_before"))
    pairs = reaching.join(before, "_before", "left")
    target = F.col("slice") * size
    take_prev = F.col("_prev").isNotNull() & ((target - F.col("_before")) <= (F.col("_rank") - target))
    return pairs.select("slice", F.when(take_prev, F.col("_prev")).otherwise(F.col(time_col)).alias("lower_bound"))
