"""Landed files that are delivered again, timed loads of landed files, and the history of what they say.

Three ways to keep a warehouse right while files keep landing:

- :func:`replace_files` lets a new delivery of a file replace everything that the file's
  earlier deliveries loaded;
- :func:`timed_loads` runs the loads of a schedule, also those that were missed, and
  audits each file that they took;
- :func:`extend_history` keeps every version of a keyed row with the time it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import TableContract, load_contracts
from lakeload.operators.dedupe import pick_per_key
from lakeload.operators.mapping import ColumnMapping, mappings_from_table
from lakeload.operators.quality import REASON
from lakeload.plans import reference_sql as _r
from lakeload.plans.multi_source import (
    CUSTOMERS,
    CUSTOMERS_FLOW,
    ORDERS,
    ORDERS_FLOW,
    TEXT_ORDERS,
    _ORDER_FLAGGED as ORDERS_FLAGGED_SQL,
    convert_lines,
    empty_as_null,
    first_deliveries,
    flag_lines,
    landed_customers,
    landed_orders,
)
from lakeload.session import committed, read_table, run_folder, shared_root, write_once
from lakeload.sinks.buckets import BucketedTable
from lakeload.streaming.recurring import BATCH, BatchFolders

#: Why a line can be rejected, in the order of the checks.
REASONS = ("conversion", "not_null", "out_of_range", "in_target", "repeated")
#: When a file first landed; a new delivery takes over its place among the files.
_ORIGIN = [
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
]
_FLAGS = [T.StructField("_conversion", T.BooleanType()), T.StructField("_out_of_range", T.BooleanType())]


def landing_hour() -> Column:
    """The hour in which a line landed, as text like ``2025-03-04 23``."""
    return F.substring(F.col("landed_at").cast("string"), 1, 13)


def hours(lines: DataFrame) -> list[str]:
    """The hours in which anything landed, in order."""
    return sorted(r[0] for r in lines.select(landing_hour()).distinct().collect())


# -- files that are delivered again ---------------------------------------------


def lines_in_force(spark: SparkSession, root: str, contract: TableContract, buckets: int = 64) -> BucketedTable:
    """A table of all lines of the latest delivery of every file, each with its origin and the reason it was rejected for.

    The rows without a reason are the warehouse table, the others its reject log.
    """
    schema = T.StructType([*contract.schema.fields, *_ORIGIN, *_FLAGS, T.StructField(REASON, T.StringType())])
    return BucketedTable(spark, root, schema, contract.key, buckets, keyless=["src_file", "line_no"])


def replace_files(table: BucketedTable, lines: DataFrame, mappings: Sequence[ColumnMapping], contract: TableContract) -> list[int]:
    """Let newly landed ``lines`` replace all lines that earlier deliveries of their files loaded.

    Of several deliveries of a file in ``lines`` the latest counts.  A key that
    several files hold belongs to the line whose file landed first, by the file's
    first delivery; if that line disappears, the next one takes its place.  Files change all at
    once for readers.  The same delivery again changes nothing.  Returns the
    buckets that were rewritten.
    """
    shared_root(table.spark)
    deliveries = lines.groupBy("src_file").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("latest"))
    loaded = table.read().join(deliveries.select("src_file"), "src_file", "left_semi")
    known = loaded.groupBy("src_file").agg(F.min("landed_at").alias("known"), F.collect_set(table.bucket()).alias("buckets"))
    files = deliveries.join(known, "src_file", "left").checkpoint()
    before = {b for r in files.select(F.explode("buckets")).distinct().collect() for b in r}
    latest = lines.join(files.select("src_file", F.col("latest").alias("landed_at"), F.least("first", "known").alias("place")), ["src_file", "landed_at"])
    new = convert_lines(latest.withColumn("landed_at", F.col("place")), mappings, contract).checkpoint()

    def combine(current: DataFrame, changes: DataFrame) -> DataFrame:
        others = current.drop(REASON).join(files.select("src_file"), "src_file", "left_anti")
        flags = ["_conversion", "_out_of_range"]
        rows = others.select(*changes.columns).union(changes)
        # The flags are kept, since a line may have to be judged again without its text.
        flagged = flag_lines(rows.withColumns({f"{c}_": F.col(c) for c in flags}), contract, None)
        return flagged.withColumnsRenamed({f"{c}_": c for c in flags})

    return table.merge(new, combine, also=before)


def _orders_setup(spark: SparkSession, data_dir: str) -> tuple[TableContract, list[ColumnMapping], DataFrame]:
    contract = load_contracts(read_table(spark, data_dir, "target_columns"))[ORDERS]
    mappings = mappings_from_table(read_table(spark, data_dir, "column_mappings"), ORDERS_FLOW, contract)
    return contract, mappings, empty_as_null(read_table(spark, data_dir, "order_drops"), TEXT_ORDERS)


def orders_redelivery_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse orders after all deliveries, loaded hour by hour in the order they landed."""
    contract, mappings, lines = _orders_setup(spark, data_dir)
    table = lines_in_force(spark, f"{run_folder(spark, 'redelivery')}/{ORDERS}", contract)
    for hour in hours(lines):
        replace_files(table, lines.where(landing_hour() == hour), mappings, contract)
    return table.read().where(F.col(REASON).isNull()).select(*contract.column_names)


# -- timed loads and their audit --------------------------------------------------


def load_time(landed_at: Column, every_minutes: int = 15, offset_minutes: int = 10) -> Column:
    """The first load at or after ``landed_at``, of loads every so many minutes from ``offset_minutes`` past midnight."""
    minute = F.extract(F.lit("HOUR"), landed_at).cast("long") * 60 + F.extract(F.lit("MINUTE"), landed_at) - offset_minutes
    micros = minute * 60_000_000 + (F.extract(F.lit("SECOND"), landed_at) * 1_000_000).cast("long")
    wait = F.pmod(-micros, F.lit(every_minutes * 60_000_000))
    return landed_at + F.make_dt_interval(secs=(wait / 1_000_000).cast("decimal(18,6)"))


def timed_loads(
    lines: DataFrame,
    mappings: Sequence[ColumnMapping],
    contract: TableContract,
    target: BatchFolders,
    audit: BatchFolders,
    staging: str,
    run: int,
) -> None:
    """Run every load that ``lines`` were due for, and add what they did to ``target`` and ``audit``.

    The result is that of one load after the other: a key that an earlier load
    brought is ``in_target``, one that an earlier line of the same load has is
    ``repeated``.  They run in one pass, so loads missed over days are made up for at
    once.  A file counts once, at its first landing, and never again if ``audit`` lists it.

    ``audit`` gets a row for each load and file with the lines seen, loaded and
    rejected for each reason.  Both tables are written from lines judged once and
    staged; a ``run`` that was stopped in between goes on from there when it is
    started again, so they always agree.
    """
    spark, staging = lines.sparkSession, f"{staging.rstrip('/')}/{run}"
    new = first_deliveries(lines.join(audit.read(before=run).select("src_file"), "src_file", "left_anti"))
    converted = convert_lines(new, mappings, contract)
    flagged = flag_lines(converted, contract, target.read(before=run)).withColumn("load_time", load_time(F.col("landed_at")))
    write_once(flagged, staging)
    staged = spark.read.schema(flagged.schema).parquet(*committed(spark, staging))
    # One line of each key was loaded; what it beat in later loads was in the target by then.
    beaten = staged.where(F.col(REASON) == "repeated").select(*contract.key).distinct()
    brought = staged.where(F.col(REASON).isNull()).join(beaten, contract.key, "left_semi")
    brought = brought.select(*contract.key, F.lit("repeated").alias(REASON), F.col("load_time").alias("brought"))
    reason = F.when(F.col("brought") < F.col("load_time"), F.lit("in_target")).otherwise(F.col(REASON))
    judged = staged.join(brought, [*contract.key, REASON], "left").select("load_time", "src_file", reason.alias(REASON))
    counts = [F.count_if(F.col(REASON) == r).alias(r) for r in REASONS]
    loaded = F.count_if(F.col(REASON).isNull()).alias("loaded")
    target.write(staged.where(F.col(REASON).isNull()), run)
    audit.write(judged.groupBy("load_time", "src_file").agg(F.count("*").alias("lines"), loaded, *counts), run)


AUDIT_SCHEMA = T.StructType(
    [T.StructField("load_time", T.TimestampNTZType()), T.StructField("src_file", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("lines", "loaded", *REASONS)]
)


def orders_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load of the 15-minute schedule did with each landed orders file."""
    contract, mappings, lines = _orders_setup(spark, data_dir)
    root = run_folder(spark, "load-audit")
    target = BatchFolders(spark, f"{root}/{ORDERS}", contract.schema)
    audit = BatchFolders(spark, f"{root}/audit", AUDIT_SCHEMA)
    timed_loads(lines, mappings, contract, target, audit, f"{root}/staging", run=0)
    return audit.read().drop(BATCH)


# -- history of keyed rows ----------------------------------------------------------


def history_table(spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], buckets: int = 64) -> BucketedTable:
    """A table of all versions of keyed rows; ``schema`` has the key and the details."""
    times = [T.StructField(c, T.TimestampNTZType()) for c in ("valid_from", "valid_to")]
    return BucketedTable(spark, root, T.StructType([*schema.fields, *times, T.StructField("is_current", T.BooleanType())]), key, buckets)


def extend_history(table: BucketedTable, states: DataFrame, at: str) -> list[int]:
    """Add new ``states`` (key, details and the time ``at`` which they were seen) to the history.

    A state that differs from the one before it closes that version and opens a
    new one.  Each key has at most one state for each time, and new states are not
    older than those known; the same states again change nothing.  Returns the
    buckets that were rewritten.
    """
    details = [f.name for f in table.schema.fields[:-3] if f.name not in table.key]

    def combine(current: DataFrame, changes: DataFrame) -> DataFrame:
        known = current.select(*table.key, *details, "valid_from")
        points = known.union(changes.select(*table.key, *details, F.col(at).alias("valid_from"))).distinct()
        # A key has one row for each time that it was seen, however many lines named it.
        in_order = Window.partitionBy(*table.key).orderBy("valid_from")
        state = F.struct(*details)
        opened = points.withColumn("_same", F.lag(state).over(in_order).eqNullSafe(state)).where("NOT _same").drop("_same")
        ended = opened.withColumn("valid_to", F.lead("valid_from").over(in_order))
        return ended.withColumn("is_current", F.col("valid_to").isNull())

    return table.merge(states, combine)


def customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer's landed details, loaded hour by hour in the order they landed."""
    contract = load_contracts(read_table(spark, data_dir, "target_columns"))[CUSTOMERS]
    mappings = mappings_from_table(read_table(spark, data_dir, "column_mappings"), CUSTOMERS_FLOW, contract)
    lines = convert_lines(first_deliveries(landed_customers(spark, data_dir)), mappings, contract)
    lines = lines.where(F.col(contract.key[0]).isNotNull()).drop("_conversion", "_out_of_range")
    states = pick_per_key(lines, [*contract.key, "landed_at"], ["src_file", "line_no"])
    table = history_table(spark, f"{run_folder(spark, 'history')}/{CUSTOMERS}", contract.schema, contract.key)
    for hour in hours(lines):
        extend_history(table, states.where(landing_hour() == hour), "landed_at")
    return table.read()


def orders_customer_at_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse order with the customer's details as they were when the order landed."""
    contract = load_contracts(read_table(spark, data_dir, "target_columns"))[ORDERS]
    mappings = mappings_from_table(read_table(spark, data_dir, "column_mappings"), ORDERS_FLOW, contract)
    lines = flag_lines(convert_lines(first_deliveries(landed_orders(spark, data_dir)), mappings, contract), contract, None)
    orders = lines.where(F.col(REASON).isNull()).drop(REASON, "src_file", "line_no", "ORD_QTY")
    versions = customers_history(spark, data_dir).withColumnRenamed("CUSTOMER_ID", "_customer").drop("is_current")
    held = F.expr("CUSTOMER_ID = _customer AND valid_from <= landed_at AND (valid_to IS NULL OR valid_to > landed_at)")
    return orders.join(versions, held, "left").select(
        "ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "TOTAL_AMOUNT", "landed_at",
        "FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE", "ADDRESS", "valid_from",
    )


# -- reference SQL (DuckDB) over the same tables --------------------------------

ORDER_DROPS_JUDGED_SQL = f"""
conv AS (
  SELECT src_file, landed_at, line_no, nullif(order_id, '') AS raw_order, nullif(customer_id, '') AS raw_customer,
         nullif(quantity, '') AS raw_qty, nullif(order_date, '') AS raw_date, nullif(total_amount_usd, '') AS raw_amount,
         {_r.bigint("nullif(order_id, '')")} AS ORDER_ID, {_r.bigint("nullif(customer_id, '')")} AS CUSTOMER_ID,
         {_r.iso_date("nullif(order_date, '')")} AS ORDER_DATE, {_r.double("nullif(total_amount_usd, '')")} AS TOTAL_AMOUNT,
         {_r.bigint("nullif(quantity, '')")} AS qty,
         min(landed_at) OVER (PARTITION BY src_file) AS first_at, max(landed_at) OVER (PARTITION BY src_file) AS last_at
  FROM order_drops),
judged AS (
  SELECT *, CASE WHEN (raw_order IS NOT NULL AND ORDER_ID IS NULL) OR (raw_customer IS NOT NULL AND CUSTOMER_ID IS NULL)
                   OR (raw_date IS NOT NULL AND ORDER_DATE IS NULL) OR (raw_amount IS NOT NULL AND TOTAL_AMOUNT IS NULL)
                   OR (raw_qty IS NOT NULL AND qty IS NULL) THEN 'conversion'
                 WHEN ORDER_ID IS NULL THEN 'not_null'
                 WHEN abs(qty) > 99999 THEN 'out_of_range' END AS reason
  FROM conv)
"""

ORDERS_REDELIVERY_REPLACE_SQL = f"""
WITH {ORDER_DROPS_JUDGED_SQL}
SELECT ORDER_ID, CUSTOMER_ID, ORDER_DATE, TOTAL_AMOUNT, CAST(qty AS DECIMAL(5,0)) AS ORD_QTY
FROM judged WHERE landed_at = last_at AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY ORDER_ID ORDER BY first_at, src_file, line_no) = 1
"""

ORDERS_LOAD_AUDIT_SQL = f"""
WITH {ORDER_DROPS_JUDGED_SQL},
timed AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, landed_at - INTERVAL 1 MICROSECOND, TIMESTAMP '2000-01-01 00:10:00')
            + INTERVAL 15 MINUTE AS load_time
  FROM judged WHERE landed_at = first_at),
ranked AS (
  SELECT *, row_number() OVER w AS place, first_value(load_time) OVER w AS brought
  FROM timed WINDOW w AS (PARTITION BY ORDER_ID, reason IS NULL ORDER BY landed_at, src_file, line_no)),
final AS (
  SELECT load_time, src_file, coalesce(reason, CASE WHEN place = 1 THEN NULL WHEN brought < load_time THEN 'in_target'
                                                    ELSE 'repeated' END) AS reason
  FROM ranked)
SELECT load_time, src_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in REASONS)}
FROM final GROUP BY 1, 2
"""

CUSTOMERS_HISTORY_SQL = f"""
WITH lines AS (
  SELECT {_r.bigint("nullif(customer_id, '')")} AS CUSTOMER_ID, nullif(first_name, '') AS FIRST_NAME,
         nullif(last_name, '') AS LAST_NAME, nullif(email, '') AS EMAIL, nullif(phone, '') AS PHONE,
         nullif(address, '') AS ADDRESS, src_file, landed_at, line_no
  FROM customer_rows QUALIFY landed_at = min(landed_at) OVER (PARTITION BY src_file)),
counted AS (
  SELECT * FROM lines WHERE CUSTOMER_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID, landed_at ORDER BY src_file DESC, line_no DESC) = 1),
opened AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n,
           (FIRST_NAME, LAST_NAME, EMAIL, PHONE, ADDRESS) IS NOT DISTINCT FROM
           (lag(FIRST_NAME) OVER w, lag(LAST_NAME) OVER w, lag(EMAIL) OVER w, lag(PHONE) OVER w, lag(ADDRESS) OVER w) AS same
    FROM counted WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY landed_at))
  WHERE n = 1 OR NOT same)
SELECT CUSTOMER_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE, ADDRESS, landed_at AS valid_from,
       lead(landed_at) OVER v AS valid_to, lead(landed_at) OVER v IS NULL AS is_current
FROM opened WINDOW v AS (PARTITION BY CUSTOMER_ID ORDER BY landed_at)
"""

ORDERS_CUSTOMER_AT_LANDING_SQL = f"""
SELECT o.ORDER_ID, o.CUSTOMER_ID, o.ORDER_DATE, o.TOTAL_AMOUNT, o.landed_at,
       h.FIRST_NAME, h.LAST_NAME, h.EMAIL, h.PHONE, h.ADDRESS, h.valid_from
FROM ({ORDERS_FLAGGED_SQL} SELECT * FROM flagged WHERE final_reason IS NULL) o
LEFT JOIN ({CUSTOMERS_HISTORY_SQL}) h
  ON h.CUSTOMER_ID = o.CUSTOMER_ID AND h.valid_from <= o.landed_at AND (h.valid_to IS NULL OR h.valid_to > o.landed_at)
"""
