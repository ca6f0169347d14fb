"""Every query that has reference SQL returns the same rows as DuckDB does over the same tables."""

import pytest

from lakeload.plans import churn, churn_checks, churn_groups, churn_refresh, churn_reports as cr, events, landed_files, multi_source as ms
from lakeload.plans import orders_incremental as oi, orders_reports as orp
from tests.compare import assert_same_rows

CASES = {
    "churn_rate_by_contract": (cr.churn_rate_by_contract, cr.CHURN_RATE_BY_CONTRACT_SQL),
    "churn_rate_cube": (cr.churn_rate_cube, cr.CHURN_RATE_CUBE_SQL),
    "churn_by_tenure_band": (cr.churn_by_tenure_band, cr.CHURN_BY_TENURE_BAND_SQL),
    "churn_by_location": (cr.churn_by_location, cr.CHURN_BY_LOCATION_SQL),
    "churn_reason_ranking": (cr.churn_reason_ranking, cr.CHURN_REASON_RANKING_SQL),
    "revenue_at_risk": (cr.revenue_at_risk, cr.REVENUE_AT_RISK_SQL),
    "churn_score_bands": (cr.churn_score_bands, cr.CHURN_SCORE_BANDS_SQL),
    "top_cltv_churners_per_state": (cr.top_cltv_churners_per_state, cr.TOP_CLTV_CHURNERS_PER_STATE_SQL),
    "service_adoption_churn": (cr.service_adoption_churn, cr.SERVICE_ADOPTION_CHURN_SQL),
    "churn_stage_raw": (churn.churn_stage_raw, churn.CHURN_STAGE_RAW_SQL),
    "churn_curate_analytics": (churn.churn_curate_analytics, churn.CHURN_CURATE_ANALYTICS_SQL),
    "churn_curate_customer_info": (churn.churn_curate_customer_info, churn.CHURN_CURATE_CUSTOMER_INFO_SQL),
    "churn_load_analytics": (churn.churn_load_analytics, churn.CHURN_LOAD_ANALYTICS_SQL),
    "churn_rerun_after_stop": (churn.churn_rerun_after_stop, churn.CHURN_LOAD_ANALYTICS_SQL),
    "churn_reject_log": (churn.churn_reject_log, churn.CHURN_REJECT_LOG_SQL),
    "churn_load_customer_info": (churn.churn_load_customer_info, churn.CHURN_LOAD_CUSTOMER_INFO_SQL),
    "check_primary_key": (churn_checks.check_primary_key, churn_checks.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (churn_checks.check_foreign_key, churn_checks.CHECK_FOREIGN_KEY_SQL),
    "check_not_null": (churn_checks.check_not_null, churn_checks.CHECK_NOT_NULL_SQL),
    "churn_sheet_profile": (churn_checks.churn_sheet_profile, churn_checks.CHURN_SHEET_PROFILE_SQL),
    "normalize_headers": (churn_checks.normalize_headers, churn_checks.NORMALIZE_HEADERS_SQL),
    "incremental_high_water_mark": (oi.incremental_high_water_mark, oi.INCREMENTAL_HIGH_WATER_MARK_SQL),
    "incremental_orders_load": (oi.incremental_orders_load, oi.INCREMENTAL_ORDERS_LOAD_SQL),
    "incremental_orders_rerun": (oi.incremental_orders_rerun, oi.INCREMENTAL_ORDERS_LOAD_SQL),
    "incremental_orders_load_all_columns": (oi.incremental_orders_load_all_columns, oi.INCREMENTAL_ORDERS_LOAD_ALL_COLUMNS_SQL),
    "incremental_empty_target_load": (oi.incremental_empty_target_load, oi.INCREMENTAL_EMPTY_TARGET_LOAD_SQL),
    "map_columns_by_name": (oi.map_columns_by_name, oi.MAP_COLUMNS_BY_NAME_SQL),
    "incremental_missed_rows": (oi.incremental_missed_rows, oi.INCREMENTAL_MISSED_ROWS_SQL),
    "incremental_late_rows_repair": (oi.incremental_late_rows_repair, oi.INCREMENTAL_LATE_ROWS_REPAIR_SQL),
    "orders_dim_upsert": (oi.orders_dim_upsert, oi.ORDERS_DIM_UPSERT_SQL),
    "orders_dim_reconcile": (oi.orders_dim_reconcile, oi.ORDERS_DIM_RECONCILE_SQL),
    "orders_dim_duplicate_audit": (oi.orders_dim_duplicate_audit, oi.ORDERS_DIM_DUPLICATE_AUDIT_SQL),
    "daily_order_volume": (orp.daily_order_volume, orp.DAILY_ORDER_VOLUME_SQL),
    "customer_order_summary": (orp.customer_order_summary, orp.CUSTOMER_ORDER_SUMMARY_SQL),
    "top_customers_by_quantity": (orp.top_customers_by_quantity, orp.TOP_CUSTOMERS_BY_QUANTITY_SQL),
    "product_monthly_quantity": (orp.product_monthly_quantity, orp.PRODUCT_MONTHLY_QUANTITY_SQL),
    "order_gap_days": (orp.order_gap_days, orp.ORDER_GAP_DAYS_SQL),
    "late_arriving_orders": (orp.late_arriving_orders, orp.LATE_ARRIVING_ORDERS_SQL),
    "heavy_hitter_customers": (orp.heavy_hitter_customers, orp.HEAVY_HITTER_CUSTOMERS_SQL),
    "customers_upsert": (ms.customers_upsert, ms.CUSTOMERS_UPSERT_SQL),
    "multi_source_customers_skip_load": (ms.multi_source_customers_skip_load, ms.MULTI_SOURCE_CUSTOMERS_SKIP_LOAD_SQL),
    "multi_source_customers_load": (ms.multi_source_customers_load, ms.MULTI_SOURCE_CUSTOMERS_LOAD_SQL),
    "multi_source_orders_skip_load": (ms.multi_source_orders_skip_load, ms.MULTI_SOURCE_ORDERS_SKIP_LOAD_SQL),
    "multi_source_orders_load": (ms.multi_source_orders_load, ms.MULTI_SOURCE_ORDERS_LOAD_SQL),
    "multi_source_load_rerun": (ms.multi_source_load_rerun, ms.MULTI_SOURCE_LOAD_RERUN_SQL),
    "monthly_revenue": (ms.monthly_revenue, ms.MONTHLY_REVENUE_SQL),
    "order_customer_orphans": (ms.order_customer_orphans, ms.ORDER_CUSTOMER_ORPHANS_SQL),
    "order_rows_file_manifest": (ms.order_rows_file_manifest, ms.ORDER_ROWS_FILE_MANIFEST_SQL),
    "check_column_bounds": (churn_checks.check_column_bounds, churn_checks.CHECK_COLUMN_BOUNDS_SQL),
    "cast_failure_profile": (churn_checks.cast_failure_profile, churn_checks.CAST_FAILURE_PROFILE_SQL),
    "create_typed_tables": (churn_checks.create_typed_tables, churn_checks.CREATE_TYPED_TABLES_SQL),
    "apply_column_defaults": (churn_checks.apply_column_defaults, churn_checks.APPLY_COLUMN_DEFAULTS_SQL),
    "subscriber_changes": (cr.subscriber_changes, cr.SUBSCRIBER_CHANGES_SQL),
    "churn_dated_folder_load": (churn.churn_dated_folder_load, churn.CHURN_DATED_FOLDER_LOAD_SQL),
    "churn_load_customer_info_skip": (churn.churn_load_customer_info_skip, churn.CHURN_LOAD_CUSTOMER_INFO_SKIP_SQL),
    "subscriber_profile": (churn.subscriber_profile, churn.SUBSCRIBER_PROFILE_SQL),
    "churn_full_run": (churn.churn_full_run, churn.CHURN_FULL_RUN_SQL),
    "sink_clustered_layout": (churn.sink_clustered_layout, churn.SINK_CLUSTERED_LAYOUT_SQL),
    "multi_source_load": (ms.multi_source_load, ms.MULTI_SOURCE_LOAD_SQL),
    "customer_revenue": (ms.customer_revenue, ms.CUSTOMER_REVENUE_SQL),
    "incremental_daily_replay": (oi.incremental_daily_replay, oi.INCREMENTAL_DAILY_REPLAY_SQL),
    "orders_dim_drift": (oi.orders_dim_drift, oi.ORDERS_DIM_DRIFT_SQL),
    "customer_cohort_retention": (orp.customer_cohort_retention, orp.CUSTOMER_COHORT_RETENTION_SQL),
    "subscriber_churn_history": (cr.subscriber_churn_history, cr.SUBSCRIBER_CHURN_HISTORY_SQL),
    "events_narrowing_load": (events.events_narrowing_load, events.EVENTS_NARROWING_LOAD_SQL),
    "orders_redelivery_replace": (landed_files.orders_redelivery_replace, landed_files.ORDERS_REDELIVERY_REPLACE_SQL),
    "orders_load_audit": (landed_files.orders_load_audit, landed_files.ORDERS_LOAD_AUDIT_SQL),
    "customers_history": (landed_files.customers_history, landed_files.CUSTOMERS_HISTORY_SQL),
    "orders_customer_at_landing": (landed_files.orders_customer_at_landing, landed_files.ORDERS_CUSTOMER_AT_LANDING_SQL),
    "subscriber_monthly_movement": (cr.subscriber_monthly_movement, cr.SUBSCRIBER_MONTHLY_MOVEMENT_SQL),
    "churn_tables_refresh": (churn_refresh.churn_tables_refresh, churn_refresh.CHURN_TABLES_REFRESH_SQL),
    "churn_risk_groups": (churn_groups.churn_risk_groups, churn_groups.CHURN_RISK_GROUPS_SQL),
    "churn_survival_curve": (cr.churn_survival_curve, cr.CHURN_SURVIVAL_CURVE_SQL),
    "orders_reject_log": (ms.orders_reject_log, ms.ORDERS_REJECT_LOG_SQL),
    "customers_reject_log": (ms.customers_reject_log, ms.CUSTOMERS_REJECT_LOG_SQL),
    "customer_info_reject_log": (churn.customer_info_reject_log, churn.CUSTOMER_INFO_REJECT_LOG_SQL),
}


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def data_dir(request):
    from tests.conftest import data_root

    return str(data_root() / request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, data_dir), data_dir, sql)
