"""Approximate reports stay within their stated error bounds; the classifier learns."""

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeload.plans import churn_reports, orders_reports
from lakeload.plans.reference_sql import SUBSCRIBERS_CTE
from tests.compare import duckdb_rows


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    got = {r["order_day"]: r["customers"] for r in orders_reports.approx_distinct_customers_per_day(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "SELECT CAST(order_date AS DATE), count(DISTINCT customer_id) FROM order_source WHERE order_date IS NOT NULL GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def _rank_ok(values, v, p, tol_frac):
    n = len(values)
    target = math.ceil(p * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    tol = max(1, tol_frac * n)
    return v in values and lo - tol <= target <= hi + tol


def test_quantity_quantiles_rank_within_one_percent(spark, sf001):
    got = {r["product_id"]: (r["q50"], r["q95"]) for r in orders_reports.quantity_quantiles_by_product(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT product_id, list(quantity) FROM (SELECT DISTINCT * FROM order_source) WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1")
    assert set(got) == {p for p, _ in rows}
    for p, values in rows:
        assert _rank_ok(values, got[p][0], 0.5, 0.01) and _rank_ok(values, got[p][1], 0.95, 0.01), p


def test_charges_percentiles_rank_within_one_percent(spark, sf001):
    got = {r["contract"]: r for r in churn_reports.charges_percentiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"WITH {SUBSCRIBERS_CTE} SELECT Contract, list(monthly::DOUBLE) FILTER (WHERE monthly IS NOT NULL) FROM base GROUP BY 1")
    for contract, values in rows:
        values = values or []
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if values:
                assert _rank_ok(values, got[contract][name], p, 0.01)
            else:
                assert got[contract][name] is None


def test_heavy_hitters_bounds(spark, sf001):
    got = {r["customer_id"]: r["share"] for r in orders_reports.heavy_hitter_customers(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "WITH d AS (SELECT DISTINCT * FROM order_source) SELECT customer_id, count(*) / (SELECT count(*) FROM d)::DOUBLE FROM d WHERE customer_id IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    assert {c for c, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[c] >= 0.009 and abs(s - exact[c]) <= 0.05 * exact[c] for c, s in got.items())


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_propensity_model_holds_out_every_fifth_and_ranks_churners(spark, sf):
    from tests.conftest import data_root

    data_dir = str(data_root() / sf)
    # A session that has observed a frame cannot be sent to the executors, nor can anything that holds it.
    observed = Observation()
    spark.range(3).observe(observed, F.count("*").alias("n")).collect()
    assert observed.get == {"n": 3}
    got = {r["CustomerID"]: r["churn_probability"] for r in churn_reports.churn_propensity_model(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, f"WITH {SUBSCRIBERS_CTE} SELECT CustomerID, churned FROM base ORDER BY CustomerID")
    held = [(cid, y) for i, (cid, y) in enumerate(rows, start=1) if i % 5 == 0]
    assert set(got) == {cid for cid, _ in held}
    assert all(0.0 <= p <= 1.0 for p in got.values())
    labels = [y for _, y in held]
    if sum(labels) >= 100 and len(labels) - sum(labels) >= 100:
        assert _auc([got[c] for c, _ in held], labels) >= 0.75
