"""Results do not depend on the session time zone, ANSI mode or the number of shuffle partitions."""

import pytest

from lakeload.plans import churn, churn_checks, churn_reports, multi_source, orders_incremental, orders_reports
from tests.compare import assert_same_rows

CASES = {
    "incremental_daily_replay": (orders_incremental.incremental_daily_replay, orders_incremental.INCREMENTAL_DAILY_REPLAY_SQL),
    "incremental_orders_load": (orders_incremental.incremental_orders_load, orders_incremental.INCREMENTAL_ORDERS_LOAD_SQL),
    "order_gap_days": (orders_reports.order_gap_days, orders_reports.ORDER_GAP_DAYS_SQL),
    "late_arriving_orders": (orders_reports.late_arriving_orders, orders_reports.LATE_ARRIVING_ORDERS_SQL),
    "churn_curate_analytics": (churn.churn_curate_analytics, churn.CHURN_CURATE_ANALYTICS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_in_another_time_zone(spark, sf001, name):
    query, sql = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same_rows(query(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


ANSI_CASES = {
    "churn_curate_analytics": (churn.churn_curate_analytics, churn.CHURN_CURATE_ANALYTICS_SQL),
    "churn_curate_customer_info": (churn.churn_curate_customer_info, churn.CHURN_CURATE_CUSTOMER_INFO_SQL),
    "multi_source_orders_skip_load": (multi_source.multi_source_orders_skip_load, multi_source.MULTI_SOURCE_ORDERS_SKIP_LOAD_SQL),
    "cast_failure_profile": (churn_checks.cast_failure_profile, churn_checks.CAST_FAILURE_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(ANSI_CASES))
def test_same_rows_with_ansi_mode_off(spark, sf001, name):
    query, sql = ANSI_CASES[name]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(query(spark, sf001), sf001, sql)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


PARTITION_CASES = {
    "late_arriving_orders": (orders_reports.late_arriving_orders, orders_reports.LATE_ARRIVING_ORDERS_SQL),
    "top_cltv_churners_per_state": (churn_reports.top_cltv_churners_per_state, churn_reports.TOP_CLTV_CHURNERS_PER_STATE_SQL),
    "churn_load_analytics": (churn.churn_load_analytics, churn.CHURN_LOAD_ANALYTICS_SQL),
    "multi_source_orders_skip_load": (multi_source.multi_source_orders_skip_load, multi_source.MULTI_SOURCE_ORDERS_SKIP_LOAD_SQL),
}


@pytest.mark.parametrize("partitions", ["1", "37"])
@pytest.mark.parametrize("name", sorted(PARTITION_CASES))
def test_same_rows_whatever_the_partitioning(spark, sf001, name, partitions):
    query, sql = PARTITION_CASES[name]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same_rows(query(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
