"""Deal documents into shards by rendezvous hashing of their keys.

Every shard draws a number for every key, weighted by the shard's share; the
highest draw wins.  A new shard changes no other shard's draw, so it only
takes the keys that it wins, and nothing moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import read_table, shared_root


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that wins ``key``; shard i gets a share of weights[i].

    A null key is a key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("there must be shards, each with a positive weight")

    def draw(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) * F.lit(2.0**-53)
        return F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[draw(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(documents: DataFrame, id_col: str, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """``documents`` with ``shard``, its place ``slot`` there, and ``grown_shard``.

    ``grown_shard`` is the shard that the document would have after one more,
    of weight ``new_weight``, is added.  Slots count from 0 without gaps.
    They are numbered by parts of the input, each ordered by id, so no shard
    is ever sorted in one task.  Equal ids share a shard.  The columns
    ``shard``, ``slot`` and ``grown_shard`` of the input are replaced.
    """
    shared_root(documents.sparkSession)
    kept = documents.drop("shard", "slot", "grown_shard", "_part")
    dealt = (
        kept.withColumn("shard", rendezvous_shard(F.col(id_col), weights))
        .withColumn("grown_shard", rendezvous_shard(F.col(id_col), [*weights, new_weight]))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    # One row for each shard and input partition.
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(id_col)) - 1
    placed = dealt.withColumn("_within", within).join(F.broadcast(offsets), ["shard", "_part"])
    slot = (F.col("_before") + F.col("_within")).alias("slot")
    return placed.select(*kept.columns, "shard", slot, "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 equal shards, with the size and checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    shards = assign_shards(documents, "doc_id", [1.0] * 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
