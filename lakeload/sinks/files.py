"""File sinks: staging and curated Parquet, staged bulk loads, reject logs, clustered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.session import committed, write_attempt, write_once
from lakeload.sinks.tables import ParquetTable


def write_staging(df: DataFrame, path: str) -> ParquetTable:
    """Land raw rows as Snappy Parquet, values unchanged, as the dataset's new version.

    The dataset at ``path`` is a :class:`ParquetTable`: readers see the new
    version once it is committed, and earlier versions are kept, not deleted.
    """
    dataset = ParquetTable(df.sparkSession, path)
    dataset.replace(df, keep_schema=False)
    return dataset


def write_curated(df: DataFrame, path: str) -> ParquetTable:
    """Replace a typed curated dataset in full (a new version; see :func:`write_staging`)."""
    return write_staging(df, path)


def bulk_load(df: DataFrame, table: ParquetTable, staging_path: str) -> DataFrame:
    """Write converted rows to a per-run staging folder, then append them in one write.

    Returns the staged rows as read back, which is exactly what was appended.
    """
    df.write.mode("errorifexists").parquet(staging_path)
    staged = df.sparkSession.read.parquet(staging_path)
    table.append(staged)
    return staged


def write_rejects(
    rejected: DataFrame,
    path: str,
    run_id: str,
    step: str,
    lineage: Sequence[str] = (),
    reason: str = "reason",
    once: bool = False,
) -> None:
    """Log skipped rows: run, step, reason, where each row came from, and the row as JSON.

    With ``once`` nothing is written if ``path`` already holds a finished log.
    """
    data_cols = [c for c in rejected.columns if c != reason and c not in lineage]
    logged = rejected.select(
        F.lit(run_id).alias("run_id"),
        F.lit(step).alias("step"),
        F.col(reason).alias("reason"),
        *[F.col(c) for c in lineage],
        F.to_json(F.struct(*[F.col(c) for c in data_cols])).alias("record"),
    )
    if once:
        write_once(logged, path)
    else:
        write_attempt(logged, path)


def read_rejects(spark: SparkSession, path: str, lineage: str = "") -> DataFrame:
    """The rows logged below ``path``; none if nothing was rejected.

    ``lineage`` declares the columns that the log has besides its own, as in
    ``"src_file string, line_no int"``.
    """
    schema = ", ".join(filter(None, ["run_id string, step string, reason string", lineage, "record string"]))
    logs = committed(spark, path)
    return spark.read.schema(schema).parquet(*logs) if logs else spark.createDataFrame([], schema)


def write_clustered(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> None:
    """Write a copy laid out for lookups on ``by``.

    Rows are range-partitioned and sorted on the folder columns then ``by``,
    so each file holds one sorted, non-overlapping key range and Parquet's
    row-group statistics let readers skip files and row groups.  Range
    partitioning on the key and a hash of the row also splits a frequent key
    over several files.
    """
    keys = [*partition_by, *by]
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    laid = df.repartitionByRange(int(n), *[F.col(k).asc_nulls_first() for k in keys], spread)
    laid = laid.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
    writer = laid.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same rows, repeats included (a multiset comparison).

    Both sides are counted per distinct row and the counts compared, so the
    check is two aggregations and one join, whatever the number of repeats.
    """
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    cb = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    cond = [ca[c].eqNullSafe(cb[c]) for c in cols]
    joined = ca.join(cb, cond, "full_outer")
    return joined.where(~F.col("_n").eqNullSafe(F.col("_m"))).isEmpty()


def layout_report(spark: SparkSession, path: str, by: Sequence[str], schema: T.StructType) -> tuple[int, bool]:
    """Rows read back from a clustered copy, and whether its layout holds.

    The layout holds when every file is sorted on ``by`` (nulls first) and
    no two files' key ranges overlap.  Row order inside a file comes from
    Parquet's row index; the check touches each file once and compares only
    one first and one last key per file across files.
    """
    back = spark.read.schema(schema).parquet(path)
    key = F.struct(*[F.col(k) for k in by])
    rows = back.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("idx"), key.alias("k")
    )
    w = Window.partitionBy("file").orderBy("idx")
    unsorted = rows.withColumn("prev", F.lag("k").over(w)).where(F.col("prev") > F.col("k"))
    per_file = rows.groupBy("file").agg(
        F.min_by("k", "idx").alias("first"), F.max_by("k", "idx").alias("last"), F.count("*").alias("n")
    )
    wf = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first())
    overlaps = per_file.withColumn("prev_last", F.lag("last").over(wf)).where(F.col("prev_last") > F.col("first"))
    total = per_file.agg(F.sum("n")).first()[0] or 0
    ordered = unsorted.isEmpty() and overlaps.isEmpty()
    return int(total), bool(ordered)


def folder_name(column: str) -> Column:
    """A text as the name of a folder: folders cannot tell an empty text from none, so an equals sign is put before it."""
    return F.concat(F.lit("="), F.col(column))


def from_folder_name(column: str) -> Column:
    """The text that :func:`folder_name` was given."""
    return F.substring(F.col(column), 2, 2**31 - 1)
