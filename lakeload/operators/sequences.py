"""Order-dependent operators that stay parallel: global positions and running maxima.

A window with no ``PARTITION BY`` runs in a single task.  These operators
instead range-partition the rows on the ordering, so each task holds one
contiguous slice of the order; a per-slice summary (one row per slice, so
its size is bounded by the number of partitions) is combined with a small
prefix computation and broadcast back.  The range-partitioned rows are
checkpointed first, which fixes slice membership even if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_slice"


def _sliced(df: DataFrame, order_by: Sequence[Column], num_slices: int | None) -> DataFrame:
    n = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ranged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    return ranged.checkpoint(eager=True)


def with_global_position(
    df: DataFrame, order_by: Sequence[Column], name: str = "position", num_slices: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_by``.

    Give an ordering without ties for a deterministic answer.
    """
    sliced = _sliced(df, order_by, num_slices)
    sizes = sliced.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = sliced.join(F.broadcast(offsets.select(_PART, "_offset", "_first")), _PART)
    out = out.withColumn(name, F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1))
    return out.drop(_PART, "_seq", "_offset", "_first")


def with_prior_max(
    df: DataFrame, order_col: str, value_col: str, name: str, num_slices: int | None = None
) -> DataFrame:
    """Add the greatest ``value_col`` among rows whose ``order_col`` is strictly smaller.

    NULL when there is no such row.  Rows with equal ``order_col`` land in the
    same slice, so "strictly smaller" is exact.
    """
    sliced = _sliced(df, [F.col(order_col)], num_slices)
    slice_max = sliced.groupBy(_PART).agg(F.max(value_col).alias("_slice_max"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_max.withColumn("_carried", F.max("_slice_max").over(before)).select(_PART, "_carried")
    within = Window.partitionBy(_PART).orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    out = sliced.withColumn("_within", F.max(value_col).over(within))
    out = out.join(F.broadcast(carried), _PART)
    out = out.withColumn(name, F.greatest(F.col("_within"), F.col("_carried")))
    return out.drop(_PART, "_seq", "_within", "_carried")
