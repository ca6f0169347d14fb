"""Two landed CSV sources -> renamed, typed rows -> staged bulk loads into the
warehouse customers and orders tables.

Landed lines carry their lineage: the file (``src_file``), when it landed
(``landed_at``) and the line in the file (``line_no``).  A file delivered
again under the same name counts once, at its first landing.  Each mapped
value converts by the target's declared type; a present value that does not
convert makes the line incompatible.  Reasons, first failing wins:
conversion, not_null, out_of_range, in_target, repeated (the earliest line
of a key survives).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import TableContract, load_contracts
from lakeload.functions.casts import convert, to_long
from lakeload.operators.dedupe import merge_latest, pick_per_key
from lakeload.operators.mapping import ColumnMapping, mappings_from_table, quoted, require_columns
from lakeload.operators.quality import LoadRejected, LoadResult, flag_rejects, load, null_in
from lakeload.plans import reference_sql as _r
from lakeload.session import read_table, run_folder
from lakeload.sinks.files import read_rejects
from lakeload.sinks.tables import ParquetTable

CUSTOMERS = "wh.customers"
ORDERS = "wh.orders"
CUSTOMERS_FLOW = "customers_load"
ORDERS_FLOW = "orders_load"
LINEAGE = ("landed_at", "src_file", "line_no")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's first landing; later deliveries of the same name are ignored."""
    first = lines.groupBy("src_file").agg(F.min("landed_at").alias("_first"))
    cond = (lines["src_file"] == first["src_file"]) & (lines["landed_at"] == first["_first"])
    return lines.join(F.broadcast(first), cond, "left_semi")  # one row for each file, so the lines stay where they are


def empty_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Empty text reads as NULL, as a CSV reader gives it."""
    return df.withColumns({c: F.when(quoted(c) != "", quoted(c)) for c in columns})


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column, Column | None]:
    """(value, conversion failed, out of range) for one mapped value."""
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        whole = to_long(raw)
        limit = 10**dtype.precision - 1
        return whole.try_cast(dtype) if dtype.precision < 19 else whole, raw.isNotNull() & whole.isNull(), beyond_col(whole, limit)
    value = convert(raw, dtype)
    return value, raw.isNotNull() & value.isNull(), None


def beyond_col(value: Column, limit: int) -> Column:
    return F.coalesce((value > F.lit(limit)) | (value < F.lit(-limit)), F.lit(False))


def convert_lines(lines: DataFrame, mappings: Sequence[ColumnMapping], contract: TableContract) -> DataFrame:
    """Mapped, typed columns in the target's order, with ``_conversion`` and
    ``_out_of_range`` flags computed from the raw text, and lineage."""
    require_columns(lines, [m.source for m in mappings])
    by_sink = {m.sink: m for m in mappings}
    values, failed, ranged = [], F.lit(False), F.lit(False)
    for c in contract.columns:
        m = by_sink.get(c.name)
        if m is None:
            values.append(F.lit(None).cast(c.spark_type).alias(c.name))
            continue
        value, bad, out = _typed(quoted(m.source), c.spark_type)
        values.append(value.try_cast(c.spark_type).alias(c.name))
        failed = failed | bad
        if out is not None:
            ranged = ranged | out
    return lines.select(*values, failed.alias("_conversion"), ranged.alias("_out_of_range"), *[quoted(c) for c in LINEAGE])


def flag_lines(converted: DataFrame, contract: TableContract, existing: DataFrame | None) -> DataFrame:
    checks = [
        ("conversion", F.col("_conversion")),
        ("not_null", null_in(contract.required)),
        ("out_of_range", F.col("_out_of_range")),
    ]
    flagged = flag_rejects(converted, contract.key, checks, existing=existing, order_by=list(LINEAGE), keep="first")
    return flagged.drop("_conversion", "_out_of_range")


def load_lines(
    lines: DataFrame,
    mappings: Sequence[ColumnMapping],
    contract: TableContract,
    target: ParquetTable,
    *,
    on_error: str,
    run_root: str,
    run_id: str | None = None,
    step: str = "load",
) -> LoadResult:
    """Convert, check and load landed lines (first deliveries only) into ``target``.

    Rows are staged in a per-run folder and appended in one write; a strict
    load validates every line first and writes nothing if one fails.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    converted = convert_lines(first_deliveries(lines), mappings, contract)
    flagged = flag_lines(converted, contract, target.read())
    return load(
        flagged,
        target,
        table_name=contract.name,
        on_error=on_error,
        columns=contract.column_names,
        reject_log=f"{run_root}/rejects/{step}",
        run_id=run_id,
        step=step,
        lineage=LINEAGE,
        staging_path=f"{run_root}/staging/{step}-{run_id}",
    )


# -- queries -----------------------------------------------------------------

TEXT_CUSTOMERS = ("customer_id", "first_name", "last_name", "email", "phone", "address")
TEXT_ORDERS = ("order_id", "customer_id", "product_id", "quantity", "order_date", "total_amount_usd")


def _setup(spark, data_dir):
    contracts = load_contracts(read_table(spark, data_dir, "target_columns"))
    mappings = read_table(spark, data_dir, "column_mappings").collect()
    return (
        contracts,
        mappings_from_table(mappings, CUSTOMERS_FLOW, contracts[CUSTOMERS]),
        mappings_from_table(mappings, ORDERS_FLOW, contracts[ORDERS]),
    )


def landed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_as_null(read_table(spark, data_dir, "customer_rows"), TEXT_CUSTOMERS)


def landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_as_null(read_table(spark, data_dir, "order_rows"), TEXT_ORDERS)


def _reason_counts(spark, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "reason string, rows bigint")


def _strict(spark, data_dir, which: str) -> DataFrame:
    contracts, cmap, omap = _setup(spark, data_dir)
    root = run_folder(spark, f"multi-{which}")
    name, mapping, lines = (
        (CUSTOMERS, cmap, landed_customers(spark, data_dir))
        if which == "customers"
        else (ORDERS, omap, landed_orders(spark, data_dir))
    )
    target = ParquetTable(spark, f"{root}/{name}").create(contracts[name].schema)
    try:
        load_lines(lines, mapping, contracts[name], target, on_error="fail", run_root=root, step=which)
    except LoadRejected as e:
        return _reason_counts(spark, e.counts)
    return _reason_counts(spark, {})


def multi_source_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict bulk load of the landed customers: counts per reason of the failing lines."""
    return _strict(spark, data_dir, "customers")


def multi_source_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict bulk load of the landed orders: counts per reason of the failing lines."""
    return _strict(spark, data_dir, "orders")


def run_multi_source(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    contracts: dict[str, TableContract],
    mappings: tuple[Sequence[ColumnMapping], Sequence[ColumnMapping]],
    targets: tuple[ParquetTable, ParquetTable],
    run_root: str,
    on_error: str = "fail",
) -> list[tuple[str, str, int, int]]:
    """Customers first; orders only if customers loaded.  (table, status, loaded, rejected) each."""
    out = []
    try:
        r = load_lines(customers, mappings[0], contracts[CUSTOMERS], targets[0], on_error=on_error, run_root=run_root, step="customers")
        out.append((CUSTOMERS, "loaded", r.rows_accepted, r.rows_rejected))
    except LoadRejected as e:
        out.append((CUSTOMERS, "failed", 0, sum(e.counts.values())))
        out.append((ORDERS, "not_run", 0, 0))
        return out
    try:
        r = load_lines(orders, mappings[1], contracts[ORDERS], targets[1], on_error=on_error, run_root=run_root, step="orders")
        out.append((ORDERS, "loaded", r.rows_accepted, r.rows_rejected))
    except LoadRejected as e:
        out.append((ORDERS, "failed", 0, sum(e.counts.values())))
    return out


def multi_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per warehouse table of the strict two-source load."""
    contracts, cmap, omap = _setup(spark, data_dir)
    root = run_folder(spark, "multi-load")
    targets = tuple(ParquetTable(spark, f"{root}/{n}").create(contracts[n].schema) for n in (CUSTOMERS, ORDERS))
    rows = run_multi_source(
        spark, landed_customers(spark, data_dir), landed_orders(spark, data_dir), contracts, (cmap, omap), targets, root
    )
    return spark.createDataFrame(rows, "table_name string, status string, rows_loaded bigint, rows_rejected bigint")


def _skip_loaded(spark, data_dir, runs: int = 1):
    contracts, cmap, omap = _setup(spark, data_dir)
    root = run_folder(spark, "multi-skip")
    customers = ParquetTable(spark, f"{root}/{CUSTOMERS}").create(contracts[CUSTOMERS].schema)
    orders = ParquetTable(spark, f"{root}/{ORDERS}").create(contracts[ORDERS].schema)
    results = []
    for i in range(runs):
        results.append(
            run_multi_source(
                spark, landed_customers(spark, data_dir), landed_orders(spark, data_dir), contracts,
                (cmap, omap), (customers, orders), f"{root}/run{i + 1}", on_error="skip",
            )
        )
    return contracts, customers, orders, results


def multi_source_customers_skip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse customers table after a load that skips incompatible lines."""
    contracts, cmap, _ = _setup(spark, data_dir)
    root = run_folder(spark, "multi-customers-skip")
    target = ParquetTable(spark, f"{root}/{CUSTOMERS}").create(contracts[CUSTOMERS].schema)
    load_lines(landed_customers(spark, data_dir), cmap, contracts[CUSTOMERS], target, on_error="skip", run_root=root, step="customers")
    return target.read()


def orders_skip_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    contracts, _, omap = _setup(spark, data_dir)
    root = run_folder(spark, "multi-orders-skip")
    target = ParquetTable(spark, f"{root}/{ORDERS}").create(contracts[ORDERS].schema)
    load_lines(landed_orders(spark, data_dir), omap, contracts[ORDERS], target, on_error="skip", run_root=root, step="orders")
    return target.read()


def _reject_log(spark, data_dir, which: str) -> DataFrame:
    contracts, cmap, omap = _setup(spark, data_dir)
    name, mapping, lines = (
        (CUSTOMERS, cmap, landed_customers(spark, data_dir))
        if which == "customers"
        else (ORDERS, omap, landed_orders(spark, data_dir))
    )
    root = run_folder(spark, f"multi-{which}-rejects")
    target = ParquetTable(spark, f"{root}/{name}").create(contracts[name].schema)
    load_lines(lines, mapping, contracts[name], target, on_error="skip", run_root=root, step=which)
    log_rows = read_rejects(spark, f"{root}/rejects/{which}", "landed_at timestamp_ntz, src_file string, line_no int")
    source_key = {"customers": "customer_id", "orders": "order_id"}[which]
    raw = first_deliveries(lines).select("src_file", "landed_at", "line_no", F.col(source_key).alias("key_text"))
    return log_rows.join(raw, ["src_file", "landed_at", "line_no"], "left").select(
        "src_file", "line_no", "key_text", "reason"
    )


def orders_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed order line the skipping load set aside: file, line, order id text and reason."""
    return _reject_log(spark, data_dir, "orders")


def customers_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed customer line the skipping load set aside: file, line, customer id text and reason."""
    return _reject_log(spark, data_dir, "customers")


def multi_source_orders_skip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse orders table after a load that skips incompatible lines."""
    return orders_skip_loaded(spark, data_dir)


def multi_source_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse orders table after the skipping load ran twice on the same files."""
    _, _, orders, results = _skip_loaded(spark, data_dir, runs=2)
    added = sum(r[2] for r in results[1])
    if added:
        raise AssertionError(f"second run loaded {added} rows")
    return orders.read()


def latest_customers(lines: DataFrame, mappings: Sequence[ColumnMapping], contract: TableContract) -> DataFrame:
    """The latest landed details per customer, with their lineage for later merges."""
    converted = convert_lines(first_deliveries(lines), mappings, contract)
    usable = converted.where(F.col(contract.key[0]).isNotNull()).drop("_conversion", "_out_of_range")
    return pick_per_key(usable, contract.key, list(LINEAGE), keep="last")


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse customers table with every customer's latest landed details."""
    contracts, cmap, _ = _setup(spark, data_dir)
    contract = contracts[CUSTOMERS]
    root = run_folder(spark, "customers-upsert")
    changes = latest_customers(landed_customers(spark, data_dir), cmap, contract)
    table = ParquetTable(spark, f"{root}/{CUSTOMERS}").create(changes.schema)
    table.replace(merge_latest(table.read(), changes, contract.key, list(LINEAGE)))
    return table.read().select(*contract.column_names)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per warehouse customer, with the current name.

    Orders are aggregated per customer before the join, so a hot customer
    is one row by the time it meets the customers table.
    """
    orders = orders_skip_loaded(spark, data_dir).where(F.col("CUSTOMER_ID").isNotNull())
    per_customer = orders.groupBy("CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TOTAL_AMOUNT").alias("revenue")
    )
    customers = customers_upsert(spark, data_dir).select("CUSTOMER_ID", "FIRST_NAME", "LAST_NAME")
    return per_customer.join(customers, "CUSTOMER_ID", "inner").select(
        "CUSTOMER_ID", "FIRST_NAME", "LAST_NAME", "orders", "revenue"
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and units per calendar month of the warehouse orders."""
    orders = orders_skip_loaded(spark, data_dir).where(F.col("ORDER_DATE").isNotNull())
    return orders.groupBy(F.trunc("ORDER_DATE", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TOTAL_AMOUNT").alias("revenue"),
        F.sum("ORD_QTY").cast("bigint").alias("units"),
    )


def order_customer_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines whose (convertible) customer is not among the landed customers."""
    customers = first_deliveries(landed_customers(spark, data_dir))
    keys = customers.select(to_long(F.col("customer_id")).alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    orders = first_deliveries(landed_orders(spark, data_dir)).withColumn("_cid", to_long(F.col("customer_id")))
    orphans = orders.where(F.col("_cid").isNotNull()).join(keys, "_cid", "left_anti")
    return orphans.select("src_file", "line_no", "order_id", "customer_id")


def order_rows_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed orders file delivery: lines, delivery number and date range."""
    lines = read_table(spark, data_dir, "order_rows")
    day = convert(F.col("order_date"), T.DateType())
    per_delivery = lines.groupBy("src_file", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.min(day).alias("min_order_date"), F.max(day).alias("max_order_date")
    )
    nth = F.row_number().over(Window.partitionBy("src_file").orderBy("landed_at"))
    return per_delivery.select(
        "src_file", "landed_at", "lines", nth.cast("int").alias("delivery"), "min_order_date", "max_order_date"
    )


# -- reference SQL (DuckDB) over the same tables --------------------------------

_FIRST = """
SELECT * FROM {t} l
WHERE l.landed_at = (SELECT min(landed_at) FROM {t} x WHERE x.src_file = l.src_file)
"""

_CUSTOMER_LINES = f"""
lines AS (
  SELECT src_file, landed_at, line_no,
         nullif(customer_id, '') AS raw_id, nullif(first_name, '') AS FIRST_NAME, nullif(last_name, '') AS LAST_NAME,
         nullif(email, '') AS EMAIL, nullif(phone, '') AS PHONE, nullif(address, '') AS ADDRESS
  FROM ({_FIRST.format(t='customer_rows')})),
conv AS (SELECT *, {_r.bigint('raw_id')} AS CUSTOMER_ID FROM lines)
"""

CUSTOMERS_UPSERT_SQL = f"""
WITH {_CUSTOMER_LINES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn
  FROM conv WHERE CUSTOMER_ID IS NOT NULL)
SELECT CUSTOMER_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE, ADDRESS FROM ranked WHERE rn = 1
"""

_CUSTOMER_FLAGGED = f"""
WITH {_CUSTOMER_LINES},
first AS (
  SELECT *, CASE WHEN raw_id IS NOT NULL AND CUSTOMER_ID IS NULL THEN 'conversion'
                 WHEN CUSTOMER_ID IS NULL THEN 'not_null' END AS reason FROM conv),
flagged AS (
  SELECT *, coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY CUSTOMER_ID, reason IS NULL
                                  ORDER BY landed_at, src_file, line_no) > 1 THEN 'repeated' END) AS final_reason
  FROM first)
"""

MULTI_SOURCE_CUSTOMERS_SKIP_LOAD_SQL = _CUSTOMER_FLAGGED + """
SELECT CUSTOMER_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE, ADDRESS FROM flagged WHERE final_reason IS NULL
"""

MULTI_SOURCE_CUSTOMERS_LOAD_SQL = _CUSTOMER_FLAGGED + """
SELECT final_reason AS reason, count(*) AS rows FROM flagged WHERE final_reason IS NOT NULL GROUP BY 1
"""

_ORDER_FLAGGED = f"""
WITH lines AS (
  SELECT src_file, landed_at, line_no, nullif(order_id, '') AS raw_order, nullif(customer_id, '') AS raw_customer,
         nullif(quantity, '') AS raw_qty, nullif(order_date, '') AS raw_date,
         nullif(total_amount_usd, '') AS raw_amount
  FROM ({_FIRST.format(t='order_rows')})),
conv AS (
  SELECT *, {_r.bigint('raw_order')} AS ORDER_ID, {_r.bigint('raw_customer')} AS CUSTOMER_ID,
         {_r.iso_date('raw_date')} AS ORDER_DATE, {_r.double('raw_amount')} AS TOTAL_AMOUNT,
         {_r.bigint('raw_qty')} AS qty
  FROM lines),
first AS (
  SELECT *, CASE WHEN (raw_order IS NOT NULL AND ORDER_ID IS NULL) OR (raw_customer IS NOT NULL AND CUSTOMER_ID IS NULL)
                   OR (raw_date IS NOT NULL AND ORDER_DATE IS NULL) OR (raw_amount IS NOT NULL AND TOTAL_AMOUNT IS NULL)
                   OR (raw_qty IS NOT NULL AND qty IS NULL) THEN 'conversion'
                 WHEN ORDER_ID IS NULL THEN 'not_null'
                 WHEN abs(qty) > 99999 THEN 'out_of_range' END AS reason FROM conv),
flagged AS (
  SELECT *, coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY ORDER_ID, reason IS NULL
                                  ORDER BY landed_at, src_file, line_no) > 1 THEN 'repeated' END) AS final_reason
  FROM first)
"""

MULTI_SOURCE_ORDERS_SKIP_LOAD_SQL = _ORDER_FLAGGED + """
SELECT ORDER_ID, CUSTOMER_ID, ORDER_DATE, TOTAL_AMOUNT, CAST(qty AS DECIMAL(5,0)) AS ORD_QTY
FROM flagged WHERE final_reason IS NULL
"""

MULTI_SOURCE_LOAD_RERUN_SQL = MULTI_SOURCE_ORDERS_SKIP_LOAD_SQL

MULTI_SOURCE_ORDERS_LOAD_SQL = _ORDER_FLAGGED + """
SELECT final_reason AS reason, count(*) AS rows FROM flagged WHERE final_reason IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE_SQL = _ORDER_FLAGGED + """
SELECT CAST(date_trunc('month', ORDER_DATE) AS DATE) AS month, count(*) AS orders, sum(TOTAL_AMOUNT) AS revenue,
       CAST(sum(qty) AS BIGINT) AS units
FROM flagged WHERE final_reason IS NULL AND ORDER_DATE IS NOT NULL GROUP BY 1
"""

ORDER_CUSTOMER_ORPHANS_SQL = f"""
WITH c AS (SELECT DISTINCT {_r.bigint("nullif(customer_id, '')")} AS cid FROM ({_FIRST.format(t='customer_rows')})),
o AS (SELECT src_file, line_no, order_id, customer_id, {_r.bigint("nullif(customer_id, '')")} AS cid
      FROM ({_FIRST.format(t='order_rows')}))
SELECT src_file, line_no, nullif(order_id, '') AS order_id, customer_id FROM o
WHERE cid IS NOT NULL AND cid NOT IN (SELECT cid FROM c WHERE cid IS NOT NULL)
"""

ORDER_ROWS_FILE_MANIFEST_SQL = f"""
SELECT src_file, landed_at, count(*) AS lines,
       CAST(dense_rank() OVER (PARTITION BY src_file ORDER BY landed_at) AS INTEGER) AS delivery,
       min({_r.iso_date('order_date')}) AS min_order_date, max({_r.iso_date('order_date')}) AS max_order_date
FROM order_rows GROUP BY src_file, landed_at
"""

MULTI_SOURCE_LOAD_SQL = _CUSTOMER_FLAGGED + f""",
c AS (SELECT count(*) FILTER (WHERE final_reason IS NOT NULL) AS bad, count(*) AS n FROM flagged),
o AS (SELECT count(*) FILTER (WHERE final_reason IS NOT NULL) AS bad, count(*) AS n
      FROM ({_ORDER_FLAGGED} SELECT * FROM flagged))
SELECT 'wh.customers' AS table_name, CASE WHEN bad = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN bad = 0 THEN n ELSE 0 END AS rows_loaded, bad AS rows_rejected FROM c
UNION ALL
SELECT 'wh.orders',
       CASE WHEN (SELECT bad FROM c) > 0 THEN 'not_run' WHEN bad = 0 THEN 'loaded' ELSE 'failed' END,
       CASE WHEN (SELECT bad FROM c) = 0 AND bad = 0 THEN n ELSE 0 END,
       CASE WHEN (SELECT bad FROM c) > 0 THEN 0 ELSE bad END
FROM o
"""

CUSTOMER_REVENUE_SQL = _ORDER_FLAGGED + f""",
cust AS (SELECT * FROM ({CUSTOMERS_UPSERT_SQL})),
per AS (SELECT CUSTOMER_ID, count(*) AS orders, sum(TOTAL_AMOUNT) AS revenue FROM flagged
        WHERE final_reason IS NULL AND CUSTOMER_ID IS NOT NULL GROUP BY 1)
SELECT per.CUSTOMER_ID, cust.FIRST_NAME, cust.LAST_NAME, per.orders, per.revenue
FROM per JOIN cust USING (CUSTOMER_ID)
"""

ORDERS_REJECT_LOG_SQL = _ORDER_FLAGGED + """
SELECT src_file, line_no, raw_order AS key_text, final_reason AS reason FROM flagged WHERE final_reason IS NOT NULL
"""

CUSTOMERS_REJECT_LOG_SQL = _CUSTOMER_FLAGGED + """
SELECT src_file, line_no, raw_id AS key_text, final_reason AS reason FROM flagged WHERE final_reason IS NOT NULL
"""
