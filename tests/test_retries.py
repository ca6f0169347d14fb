"""Failed writes, re-delivered files, and values at the edge of what is allowed."""

import os
import time

import pytest
from pyspark.sql import functions as F

from lakeload.functions.casts import to_date, to_decimal, to_int, to_long
from lakeload.plans.multi_source import beyond_col
from lakeload.sinks.files import write_clustered
from lakeload.sinks.tables import ParquetTable


def _half_written(spark, rows):
    """Rows of which the last ones fail when they are written."""
    df = spark.range(rows, numPartitions=4)
    return df.select(F.when(F.col("id") == rows - 1, F.raise_error(F.lit("disk lost"))).otherwise(F.col("id")).cast("long").alias("id"))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_table_write_can_be_repeated_after_a_failure(spark, tmp_path, write):
    table = ParquetTable(spark, str(tmp_path / "t")).create(spark.range(1).schema)
    table.append(spark.range(3))
    with pytest.raises(Exception, match="disk lost"):
        getattr(table, write)(_half_written(spark, 100))
    assert table.read().count() == 3
    getattr(table, write)(spark.range(10, 15))
    assert table.read().count() == (8 if write == "append" else 5)


def test_numbers_at_the_edge_and_white_space(spark):
    row = spark.range(1).select(
        beyond_col(F.lit(-(2**63)), 99999).alias("least"),
        *[f(F.lit(text)).alias(name) for f in (to_int, to_long) for name, text in ((f"{f.__name__}a", "12\n"), (f"{f.__name__}b", "\t\n12"))],
        to_decimal(F.lit("1.5\r\n"), 5, 1).alias("d"),
        to_date(F.lit("\n2024-02-03")).cast("string").alias("t"),
        to_long(F.lit("1\n2")).alias("inner"),
    ).first()
    assert row.least and [row[i] for i in range(1, 5)] == [12] * 4
    assert (str(row.d), row.t, row.inner) == ("1.5", "2024-02-03", None)


def test_frequent_key_spreads_over_files(spark, tmp_path):
    rows = spark.range(20000).withColumn("city", F.lit("Springfield"))
    write_clustered(rows, str(tmp_path / "c"), ["city"], num_partitions=8)
    assert len(list((tmp_path / "c").glob("part-*.parquet"))) >= 4


def test_report_reads_only_the_columns_it_uses(spark, sf0001):
    from lakeload.plans.churn_reports import churn_rate_by_contract

    plan = churn_rate_by_contract(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Contract" in plan and "Monthly_Charges" not in plan and "Churn_Reason" not in plan
