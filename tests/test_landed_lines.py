"""Landed files are parsed once, and their lines meet what is known of their file without a shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.contracts import ColumnSpec, TableContract
from lakeload.operators.quality import flag_rejects
from lakeload.plans.multi_source import first_deliveries

ITEMS = TableContract("wh.items", (ColumnSpec("ID", "bigint", nullable=False, primary_key=True), ColumnSpec("NAME", "varchar", max_length=9)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_tables(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_first_deliveries_do_not_shuffle_lines(spark, tmp_path, no_small_tables):
    early, late = dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 5)
    rows = [("a", early, 2), ("a", early, 3), ("a", late, 2), ("b", late, 2)]
    spark.createDataFrame(rows, "src_file string, landed_at timestamp_ntz, line_no int").write.parquet(str(tmp_path / "lines"))
    first = first_deliveries(spark.read.parquet(str(tmp_path / "lines")))
    assert "SortMergeJoin" not in _plan(first)
    assert sorted(map(tuple, first.collect())) == [rows[0], rows[1], rows[3]]


def test_keys_in_the_target_and_repeated_ones_share_a_shuffle(spark, tmp_path, no_small_tables):
    spark.range(50).selectExpr("IF(id % 5 = 0, NULL, id) AS id", "id AS n").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    flagged = flag_rejects(rows, ["id"], existing=rows.where("n < 10").select("id"), order_by=["n"])
    joined = [line for line in _plan(flagged).splitlines() if "SortMergeJoin" in line]
    assert joined and all("_spread" in line for line in joined)
    assert flagged.where(F.col("reason") == "in_target").count() == 8
