"""SQL database sources and sinks over JDBC.

The incremental load keeps the database doing the work: the mark is one
aggregate query, and the source read is a table read whose ``order_date >
mark`` filter Spark pushes into the database's WHERE clause.  Column names
are always quoted in query text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.incremental import mark_literal

# Source query timeout of the daily job, in seconds (two hours).
DEFAULT_QUERY_TIMEOUT = 7200


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    query_timeout: int = DEFAULT_QUERY_TIMEOUT,
) -> DataFrame:
    """Read a whole table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("queryTimeout", query_timeout)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    query_timeout: int = DEFAULT_QUERY_TIMEOUT,
) -> DataFrame:
    """Run ``query`` in the database and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    reader = reader.option("queryTimeout", query_timeout)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 10000) -> None:
    """Insert rows into an existing table; no upsert, no truncate."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def incremental_load(
    spark: SparkSession,
    url: str,
    source_table: str,
    target_table: str,
    column: str,
    columns: Sequence[str],
    properties: Mapping[str, str] | None = None,
    query_timeout: int = DEFAULT_QUERY_TIMEOUT,
) -> int:
    """Append the source rows newer than the target's mark, all inside the database.

    Returns the number of rows appended.
    """
    mark_query = f'SELECT CAST(MAX("{column}") AS VARCHAR(40)) AS "mark" FROM {target_table}'
    mark = read_query(spark, url, mark_query, properties, query_timeout).first()[0]
    source = read_table(spark, url, source_table, properties, query_timeout=query_timeout)
    if mark is not None:
        source = source.where(F.col(column) > mark_literal(mark, source.schema[column].dataType))
    new = source.select(*[F.col(c) for c in columns]).checkpoint(eager=True)
    added = new.count()
    if added:
        append(new, url, target_table, properties)
    return added
