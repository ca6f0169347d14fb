"""Reports over the transactional orders.

Most reports count each exact duplicate row once, so they start from the
distinct rows; Spark's distinct shuffles on the whole row, which spreads a
hot customer over all tasks.  Per-customer aggregates then run with map-side
partial aggregation.  Order-dependent reports (gaps, late arrivals) avoid
windows over a whole customer or the whole table; see the functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.operators.sequences import with_prior_max
from lakeload.session import read_table

MS_PER_DAY = 86_400_000.0


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_source").distinct()


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month ordered again in the months after it.

    The windows see one row for each month of a customer or cohort, however
    many orders there are.
    """
    orders = read_table(spark, data_dir, "order_source").where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    active = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.select("month", cohort).groupBy("cohort_month", since).agg(F.count("*").alias("customers"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("customers").cast("double") / everyone)


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and distinct customers per calendar day."""
    rows = distinct_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    return rows.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("customer_id").alias("customers"),
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct orders, units, first and last order time."""
    rows = distinct_orders(spark, data_dir).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def top_customers_by_quantity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most units, ties broken by customer_id."""
    rows = distinct_orders(spark, data_dir).where(F.col("customer_id").isNotNull())
    units = rows.groupBy("customer_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    top = units.orderBy(F.col("units").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("customer_id"))))
    return ranked.select(F.col("rank").cast("int"), "customer_id", "units")


def product_monthly_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and distinct orders per product and calendar month."""
    rows = distinct_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    return rows.groupBy("product_id", F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("units"), F.countDistinct("order_id").alias("orders")
    )


def _days_between(start: F.Column, end: F.Column) -> F.Column:
    """Fractional days from ``start`` to ``end``, exact to the microsecond, free of time zones."""
    return F.timestamp_diff("MICROSECOND", start, end) / (MS_PER_DAY * 1000.0)


def order_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest gap between a customer's consecutive orders, in days.

    The average gap telescopes to (last - first) / (orders - 1).  The longest
    gap is the largest of the gaps inside each (customer, day) bucket and the
    gaps between a bucket's first order and the previous bucket's last, so no
    task ever holds more than one customer-day, and the cross-bucket step
    sees one row per bucket.
    """
    rows = distinct_orders(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    rows = rows.select("customer_id", "order_id", "order_date", F.to_date("order_date").alias("_day"))
    inside = Window.partitionBy("customer_id", "_day").orderBy("order_date", "order_id")
    gaps = rows.withColumn("_gap", _days_between(F.lag("order_date").over(inside), F.col("order_date")))
    buckets = gaps.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.max("_gap").alias("_inner"),
    )
    across = Window.partitionBy("customer_id").orderBy("_day")
    buckets = buckets.withColumn("_cross", _days_between(F.lag("_last").over(across), F.col("_first")))
    per_customer = buckets.groupBy("customer_id").agg(
        F.sum("_n").alias("orders"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.greatest(F.max("_inner"), F.max("_cross")).alias("_max_gap"),
    )
    avg = F.when(F.col("orders") > 1, _days_between(F.col("_first"), F.col("_last")) / (F.col("orders") - 1))
    mx = F.when(F.col("orders") > 1, F.col("_max_gap"))
    return per_customer.select(
        "customer_id", F.col("orders").cast("bigint"), avg.alias("avg_gap_days"), mx.alias("max_gap_days")
    )


def late_arriving_orders(spark: SparkSession, data_dir: str, threshold_days: float = 1.0) -> DataFrame:
    """Orders dated more than ``threshold_days`` before the latest date of any earlier-inserted order.

    The running maximum over insertion (order_id) order is computed per
    range slice with a carried prefix, never in a single task.
    """
    rows = distinct_orders(spark, data_dir).where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    rows = rows.select("order_id", "order_date")
    with_prior = with_prior_max(rows, "order_id", "order_date", "prior_max")
    delay = _days_between(F.col("order_date"), F.col("prior_max"))
    return with_prior.where(F.col("prior_max").isNotNull() & (delay > threshold_days)).select(
        "order_id", "order_date", "prior_max", delay.alias("delay_days")
    )


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per day from mergeable HLL sketches.

    Apache DataSketches HLL keeps a list of hashed coupons while a group is
    small, so small days are counted almost exactly, and switches to a
    fixed-size sketch (relative standard error 1.04 / sqrt(2^lg_config_k),
    0.8% at 14) for large ones.  Sketches merge, so the map side reduces
    each day to one sketch per task before the shuffle.
    """
    rows = read_table(spark, data_dir, "order_source").where(F.col("order_date").isNotNull())
    return rows.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("bigint").alias("customers")
    )


def heavy_hitter_customers(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers placing at least ``min_share`` of all (distinct) orders.

    One pass of partially aggregated counts per customer; the counts are
    exact, so every reported share is exact too.
    """
    rows = distinct_orders(spark, data_dir)
    per_customer = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_customer.agg(F.sum("n")).first()[0] or 0
    shares = per_customer.withColumn("share", F.col("n") / F.lit(float(total or 1)))
    return shares.where(F.col("customer_id").isNotNull() & (F.col("share") >= min_share)).select(
        "customer_id", "share"
    )


def quantity_quantiles_by_product(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of quantity per product (mergeable sketches)."""
    rows = distinct_orders(spark, data_dir).where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    q = rows.groupBy("product_id").agg(F.percentile_approx("quantity", [0.5, 0.95], accuracy).alias("q"))
    return q.select("product_id", F.col("q")[0].cast("int").alias("q50"), F.col("q")[1].cast("int").alias("q95"))


# -- reference SQL (DuckDB) over the same tables --------------------------------

DAILY_ORDER_VOLUME_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM order_source) WHERE order_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM (SELECT DISTINCT * FROM order_source) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_QUANTITY_SQL = """
WITH units AS (
  SELECT customer_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM order_source) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, customer_id) AS INTEGER) AS rank, customer_id, units
FROM units ORDER BY units DESC, customer_id LIMIT 10
"""

PRODUCT_MONTHLY_QUANTITY_SQL = """
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT * FROM order_source) WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

ORDER_GAP_DAYS_SQL = """
WITH rows AS (
  SELECT customer_id, order_date,
         epoch_ms(order_date) - epoch_ms(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)) AS gap_ms
  FROM (SELECT DISTINCT * FROM order_source) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, count(*) AS orders, avg(gap_ms) / 86400000.0 AS avg_gap_days, max(gap_ms) / 86400000.0 AS max_gap_days
FROM rows GROUP BY customer_id
"""

LATE_ARRIVING_ORDERS_SQL = """
WITH rows AS (
  SELECT order_id, order_date,
         max(order_date) OVER (ORDER BY order_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (SELECT DISTINCT * FROM order_source) WHERE order_id IS NOT NULL AND order_date IS NOT NULL)
SELECT order_id, order_date, prior_max, (epoch_ms(prior_max) - epoch_ms(order_date)) / 86400000.0 AS delay_days
FROM rows WHERE prior_max IS NOT NULL AND (epoch_ms(prior_max) - epoch_ms(order_date)) / 86400000.0 > 1
"""

HEAVY_HITTER_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_source),
c AS (SELECT customer_id, count(*) AS n FROM d GROUP BY customer_id)
SELECT customer_id, n / (SELECT count(*) FROM d)::DOUBLE AS share FROM c
WHERE customer_id IS NOT NULL AND n / (SELECT count(*) FROM d)::DOUBLE >= 0.01
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', order_date) AS m FROM order_source
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first_month FROM o GROUP BY 1),
size AS (SELECT first_month, count(*) AS n FROM f GROUP BY 1)
SELECT CAST(first_month AS DATE) AS cohort_month, CAST(date_diff('month', first_month, m) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id)::DOUBLE / any_value(n) AS retention
FROM o JOIN f USING (customer_id) JOIN size USING (first_month)
GROUP BY first_month, m
"""
