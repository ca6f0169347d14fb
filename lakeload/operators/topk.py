"""Top-k rows per group and dense ranking, without gathering a big group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.mapping import quoted


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by``, numbered 1..k.

    First each (group, salt) sub-group keeps its own top ``k``; the salt is a
    hash of the whole row, so a hot group is split over ``salt_buckets``
    tasks.  The second step ranks at most ``k * salt_buckets`` rows per group.
    Give an ordering without ties for a deterministic answer.
    """
    salt = F.pmod(F.xxhash64(*[quoted(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*[quoted(g) for g in group], F.col("_salt")).orderBy(*order_by)
    local = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*[quoted(g) for g in group]).orderBy(*order_by)
    return local.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def dense_rank_desc(df: DataFrame, value: str, rank_name: str = "rank") -> DataFrame:
    """Dense rank of every row by ``value``, greatest first.

    Rows are ranked through the table of *distinct* values: n rows hold at
    most about sqrt(2n) distinct counts, so the one ordered step is small.
    """
    distinct = df.select(quoted(value)).distinct()
    ranks = distinct.withColumn(rank_name, F.dense_rank().over(Window.orderBy(quoted(value).desc())))
    return df.join(F.broadcast(ranks), on=[value], how="inner")
