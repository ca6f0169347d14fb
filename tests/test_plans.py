"""Plan shape: curation is one narrow pass, loads stay in the JVM, filters reach the scan."""

from lakeload.plans import churn, orders_incremental


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_shuffle(spark, sf001, tmp_path):
    inputs = churn.ChurnInputs.read(spark, sf001)
    staged = churn.stage_raw(churn.data_rows(spark.read.parquet(f"{sf001}/churn_sheet.parquet")), inputs.headers, str(tmp_path / "s"))
    for mapping in (inputs.analytics_mapping, inputs.customer_info_mapping):
        plan = _plan(churn.curate(staged, mapping, churn.DEFAULT_AT))
        assert "Exchange" not in plan and "Python" not in plan


def test_staging_reads_only_data_columns_with_pushed_sheet_filter(spark, sf001):
    inputs = churn.ChurnInputs.read(spark, sf001)
    rows = churn.data_rows(spark.read.parquet(f"{sf001}/churn_sheet.parquet"))
    plan = _plan(churn.stage(rows, inputs.headers))
    assert "EqualTo(sheet,Telco_Churn)" in plan and "Exchange" not in plan


def test_missed_rows_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(orders_incremental.incremental_missed_rows(spark, sf001))
    assert "Python" not in plan


def _before_first_exchange(plan: str) -> str:
    """The part of a physical plan (printed root first) below its lowest shuffle."""
    return plan[plan.rfind("Exchange"):]


def test_latest_row_per_key_is_reduced_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from lakeload.operators.dedupe import pick_per_key

    # One hot key holds a third of the rows.
    df = spark.range(3000).select((F.col("id") % 3 == 0).cast("string").alias("k"), F.col("id").alias("v"))
    plan = _plan(pick_per_key(df, ["k"], ["v"]))
    assert "partial_max" in _before_first_exchange(plan)


def test_order_gaps_never_window_over_a_whole_customer(spark, sf001):
    from lakeload.plans import orders_reports

    plan = _plan(orders_reports.order_gap_days(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2
    row_window = [w for w in windows if "lag(order_date" in w][0]
    assert "_day" in row_window.split("windowspecdefinition(")[1]
