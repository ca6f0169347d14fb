"""Incremental loading of the transactional orders into their analytical copy.

The daily job looks up the copy's latest ``order_date`` (the mark) and
appends the source rows strictly newer than it, copying order_id,
customer_id, quantity and order_date (product_id is not copied).  The
functions here run that job and the repairs and audits that go with its
known gaps: ties with the mark, late back-dated rows and NULL dates are
never picked up by the strict rule.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.incremental import high_water_mark, incremental_load, mark_literal, mark_text
from lakeload.operators.mapping import align_to
from lakeload.session import read_table, run_folder
from lakeload.sinks.tables import ParquetTable

log = logging.getLogger("lakeload.orders")

MARK_COLUMN = "order_date"
# The four columns the daily job copies; product_id is left NULL.
COPIED = ("order_id", "customer_id", "quantity", "order_date")
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "order_date")


def _source(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "order_source")


def _target(spark, data_dir, label: str) -> ParquetTable:
    return ParquetTable(spark, run_folder(spark, label), seed=f"{data_dir.rstrip('/')}/orders_dim.parquet")


def incremental_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical table's latest order_date, the value the incremental filter uses."""
    return high_water_mark(read_table(spark, data_dir, "orders_dim"), MARK_COLUMN)


def incremental_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical table after one daily incremental run."""
    target = _target(spark, data_dir, "orders-incremental")
    incremental_load(_source(spark, data_dir), target, MARK_COLUMN, COPIED)
    return target.read()


def incremental_orders_load_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the daily run, copying every shared column, product_id included."""
    target = _target(spark, data_dir, "orders-incremental-all")
    incremental_load(_source(spark, data_dir), target, MARK_COLUMN)
    return target.read()


def incremental_orders_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical table after two runs in a row; the second adds nothing."""
    target = _target(spark, data_dir, "orders-rerun")
    incremental_load(_source(spark, data_dir), target, MARK_COLUMN, COPIED)
    second = incremental_load(_source(spark, data_dir), target, MARK_COLUMN, COPIED)
    if second.rows_added:
        raise AssertionError(f"second run appended {second.rows_added} rows")
    return target.read()


def incremental_empty_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run into an empty table: no mark, so every source row is copied."""
    schema = read_table(spark, data_dir, "orders_dim").schema
    target = ParquetTable(spark, run_folder(spark, "orders-empty"))
    if not target.exists():
        target.create(schema)
    incremental_load(_source(spark, data_dir), target, MARK_COLUMN, COPIED)
    return target.read()


def missed_rows(source: DataFrame, target: DataFrame, mark: str | None) -> DataFrame:
    """Distinct source rows the strict rule will never load, with their cause.

    Their order_id (NULL-safe) is not in the target and their date is NULL
    or not after the mark.
    """
    rows = source.distinct()
    dtype = rows.schema[MARK_COLUMN].dataType
    d = F.col(MARK_COLUMN)
    if mark is None:
        pending = rows.where(d.isNull())
        mark_col = F.lit(None).cast(dtype)
    else:
        mark_col = mark_literal(mark, dtype)
        pending = rows.where(d.isNull() | (d <= mark_col))
    loaded = target.select(F.col("order_id").alias("_id")).distinct()
    pending = pending.join(loaded, pending["order_id"].eqNullSafe(loaded["_id"]), "left_anti")
    cause = F.when(d.isNull(), F.lit("null_date")).when(d == mark_col, F.lit("tie")).otherwise(F.lit("late"))
    return pending.withColumn("cause", cause)


def incremental_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source orders the strict newer-than-mark rule will never load."""
    dim = read_table(spark, data_dir, "orders_dim")
    return missed_rows(_source(spark, data_dir), dim, mark_text(dim, MARK_COLUMN))


def repair_late_rows(source: DataFrame, target: ParquetTable) -> int:
    """Append distinct source rows dated at or before the mark whose order_id the
    target lacks; running it again adds nothing."""
    current = target.read()
    mark = mark_text(current, MARK_COLUMN)
    if mark is None:
        return 0
    rows = source.distinct().where(F.col("order_id").isNotNull() & F.col(MARK_COLUMN).isNotNull())
    rows = rows.where(F.col(MARK_COLUMN) <= mark_literal(mark, rows.schema[MARK_COLUMN].dataType))
    loaded = current.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    missing = rows.join(loaded, "order_id", "left_anti").select(*COPIED)
    fixed = align_to(missing, current.schema).checkpoint(eager=True)
    n = fixed.count()
    if n:
        target.append(fixed)
    return n


def incremental_late_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical table after appending the rows the strict rule skipped."""
    target = _target(spark, data_dir, "orders-repair")
    repair_late_rows(_source(spark, data_dir), target)
    if repair_late_rows(_source(spark, data_dir), target):
        raise AssertionError("second repair appended rows")
    return target.read()


class MergeConflict(RuntimeError):
    """One key has several different source rows; the merge does not run."""


def merge_by_key(target: ParquetTable, source: DataFrame, key: str) -> int:
    """Insert new keys and replace every target row of a key present in the source.

    Target rows with a NULL or unmatched key stay as they are.  The merged
    table is written as a new version, so readers see either the old or the
    new table.  Returns the new version number.
    """
    rows = source.where(F.col(key).isNotNull()).distinct()
    conflicts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not conflicts.isEmpty():
        raise MergeConflict(f"{conflicts.count()} {key} values have conflicting source rows")
    current = target.read()
    keys = rows.select(key)
    kept = current.join(keys, current[key] == keys[key], "left_anti")
    merged = kept.unionByName(align_to(rows, current.schema))
    return target.replace(merged)


def orders_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical table after merging the source orders by order_id.

    When an order_id has conflicting source rows the merge does not run and
    the table is returned unchanged.
    """
    target = _target(spark, data_dir, "orders-upsert")
    try:
        merge_by_key(target, _source(spark, data_dir), "order_id")
    except MergeConflict as e:
        log.warning("merge not applied: %s", e)
    return target.read()


def reconcile(source: DataFrame, target: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Per key, whether the target misses it, has it extra, or holds other values.

    The value sets of a key are compared through a full outer join of
    distinct (key, values) tuples, NULLs equal to NULLs; one aggregate per
    key then gives the status and the row counts of both sides.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key, *compared)
            .agg(F.count(F.lit(1)).alias(f"{tag}_n"))
        )

    s, t = side(source, "s"), side(target, "t")
    cond = [s[key] == t[key]] + [s[c].eqNullSafe(t[c]) for c in compared]
    joined = s.join(t, cond, "full_outer").select(
        F.coalesce(s[key], t[key]).alias(key), F.col("s_n"), F.col("t_n")
    )
    per_key = joined.groupBy(key).agg(
        F.coalesce(F.sum("s_n"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum("t_n"), F.lit(0)).alias("target_rows"),
        F.max(F.col("s_n").isNull() | F.col("t_n").isNull()).alias("_differs"),
    )
    status = (
        F.when(F.col("target_rows") == 0, F.lit("missing"))
        .when(F.col("source_rows") == 0, F.lit("extra"))
        .when(F.col("_differs"), F.lit("changed"))
    )
    return per_key.select(key, status.alias("status"), "source_rows", "target_rows").where(F.col("status").isNotNull())


def orders_dim_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders missing from, extra in, or changed in the analytical table."""
    out = reconcile(
        _source(spark, data_dir), read_table(spark, data_dir, "orders_dim"), "order_id",
        ["customer_id", "quantity", "order_date"],
    )
    return out.select("order_id", "status", F.col("source_rows").cast("bigint"), F.col("target_rows").cast("bigint"))


def drift_by_day(source: DataFrame, target: DataFrame, key: str, compared: list[str], date: str) -> DataFrame:
    """Per day, how many keys the target misses, will get with the next load, has extra or holds changed.

    A missing key is pending if one of its source rows is newer than the
    target's mark, since the next incremental load brings it.  A key's day is
    that of its earliest date in the source, for extra keys in the target.
    """
    mark = mark_text(target, date)
    first = source.groupBy(key).agg(F.min(date).alias("source_first"), F.max(date).alias("source_last"))
    extra = target.groupBy(key).agg(F.min(date).alias("target_first"))
    keys = reconcile(source, target, key, compared).join(first, key, "left").join(extra, key, "left")
    reached = F.lit(True) if mark is None else F.col("source_last") > mark_literal(mark, source.schema[date].dataType)
    status = F.when((F.col("status") == "missing") & reached, F.lit("pending")).otherwise(F.col("status"))
    day = F.when(F.col("status") == "extra", F.col("target_first")).otherwise(F.col("source_first"))
    counts = [F.count_if(F.col("state") == s).alias(s) for s in ("missing", "pending", "extra", "changed")]
    return keys.select(F.to_date(day).alias("order_day"), status.alias("state")).groupBy("order_day").agg(*counts)


def orders_dim_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, pending, extra and changed orders of the analytical table per day, to size a repair."""
    target = read_table(spark, data_dir, "orders_dim")
    return drift_by_day(_source(spark, data_dir), target, "order_id", ["customer_id", "quantity", "order_date"], MARK_COLUMN)


def orders_dim_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the analytical table that occur more than once."""
    dim = read_table(spark, data_dir, "orders_dim")
    g = dim.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def incremental_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily job day by day; each run sees the rows inserted by its day.

    Insertion order is order_id order.  The last id visible on day D is the
    greatest order_id dated from the initial mark up to the end of D; it is
    found with one aggregate per day (a table the size of the replay
    window).  The runs themselves are sequential: each appends to the
    table the previous one left.
    """
    source = _source(spark, data_dir)
    target = _target(spark, data_dir, "orders-replay")
    m0 = mark_text(target.read(), MARK_COLUMN)
    dtype = source.schema[MARK_COLUMN].dataType
    since = source if m0 is None else source.where(F.col(MARK_COLUMN) >= mark_literal(m0, dtype))
    per_day = {
        r["d"]: r["last_id"]
        for r in since.groupBy(F.to_date(MARK_COLUMN).alias("d")).agg(F.max("order_id").alias("last_id")).collect()
        if r["d"] is not None
    }
    last_day = source.agg(F.max(F.to_date(MARK_COLUMN))).first()[0]
    if last_day is None:
        return spark.createDataFrame([], "run_day date, mark_before timestamp_ntz, rows_added bigint")
    first_day = (dt.date.fromisoformat(m0[:10]) + dt.timedelta(days=1)) if m0 else min(per_day)
    visible = None
    for d in sorted(per_day):
        if d < first_day:
            visible = per_day[d] if visible is None else max(visible, per_day[d])
    # Rows up to the id a run has seen are loaded or at most its mark, so each
    # run reads only the ids that became visible since the run before.  The
    # mark is carried from the rows each run appends (one writer).
    out, mark, seen_before, day = [], m0, None, first_day
    while day <= last_day:
        if day in per_day:
            visible = per_day[day] if visible is None else max(visible, per_day[day])
        if visible is None or visible == seen_before:
            out.append((day, mark, 0))
        else:
            seen = source.where(F.col("order_id") <= F.lit(visible))
            if seen_before is not None:
                seen = seen.where(F.col("order_id") > F.lit(seen_before))
            result = incremental_load(seen, target, MARK_COLUMN, COPIED, mark=mark)
            out.append((day, mark, result.rows_added))
            mark, seen_before = result.new_mark, visible
        day += dt.timedelta(days=1)
    rows = spark.createDataFrame(out, "run_day date, mark_before string, rows_added bigint")
    return rows.select("run_day", F.col("mark_before").cast(T.TimestampNTZType()).alias("mark_before"), "rows_added")


def map_columns_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four selected source columns matched to the analytical table by name; product_id is NULL."""
    source = _source(spark, data_dir).select(*COPIED)
    return align_to(source, read_table(spark, data_dir, "orders_dim").schema)


# -- reference SQL (DuckDB) over the same tables --------------------------------

_MARK = "(SELECT max(order_date) FROM orders_dim)"

INCREMENTAL_HIGH_WATER_MARK_SQL = f"SELECT {_MARK} AS most_recent_ord_date"

INCREMENTAL_ORDERS_LOAD_SQL = f"""
SELECT * FROM orders_dim
UNION ALL
SELECT order_id, customer_id, CAST(NULL AS INTEGER) AS product_id, quantity, order_date
FROM order_source WHERE {_MARK} IS NULL OR order_date > {_MARK}
"""

INCREMENTAL_ORDERS_LOAD_ALL_COLUMNS_SQL = f"""
SELECT * FROM orders_dim
UNION ALL
SELECT order_id, customer_id, product_id, quantity, order_date
FROM order_source WHERE {_MARK} IS NULL OR order_date > {_MARK}
"""

INCREMENTAL_EMPTY_TARGET_LOAD_SQL = """
SELECT order_id, customer_id, CAST(NULL AS INTEGER) AS product_id, quantity, order_date FROM order_source
"""

MAP_COLUMNS_BY_NAME_SQL = INCREMENTAL_EMPTY_TARGET_LOAD_SQL

INCREMENTAL_MISSED_ROWS_SQL = f"""
SELECT s.*, CASE WHEN s.order_date IS NULL THEN 'null_date' WHEN s.order_date = {_MARK} THEN 'tie' ELSE 'late' END AS cause
FROM (SELECT DISTINCT * FROM order_source) s
WHERE (s.order_date IS NULL OR s.order_date <= {_MARK})
  AND NOT EXISTS (SELECT 1 FROM orders_dim d WHERE d.order_id IS NOT DISTINCT FROM s.order_id)
"""

INCREMENTAL_LATE_ROWS_REPAIR_SQL = f"""
SELECT * FROM orders_dim
UNION ALL
SELECT order_id, customer_id, CAST(NULL AS INTEGER), quantity, order_date
FROM (SELECT DISTINCT * FROM order_source) s
WHERE s.order_id IS NOT NULL AND s.order_date IS NOT NULL AND s.order_date <= {_MARK}
  AND s.order_id NOT IN (SELECT order_id FROM orders_dim WHERE order_id IS NOT NULL)
"""

ORDERS_DIM_UPSERT_SQL = """
WITH src AS (SELECT DISTINCT * FROM order_source WHERE order_id IS NOT NULL),
conflict AS (SELECT count(*) > 0 AS has_conflict FROM (SELECT order_id FROM src GROUP BY order_id HAVING count(*) > 1))
SELECT * FROM orders_dim d
WHERE (SELECT has_conflict FROM conflict) OR d.order_id IS NULL OR d.order_id NOT IN (SELECT order_id FROM src)
UNION ALL
SELECT * FROM src WHERE NOT (SELECT has_conflict FROM conflict)
"""

_RECONCILE_CTE = """
s AS (SELECT DISTINCT order_id, customer_id, quantity, order_date FROM order_source WHERE order_id IS NOT NULL),
t AS (SELECT DISTINCT order_id, customer_id, quantity, order_date FROM orders_dim WHERE order_id IS NOT NULL),
only_s AS (SELECT * FROM s EXCEPT SELECT * FROM t),
only_t AS (SELECT * FROM t EXCEPT SELECT * FROM s),
ids AS (SELECT order_id FROM s UNION SELECT order_id FROM t),
sc AS (SELECT order_id, count(*) AS n FROM order_source WHERE order_id IS NOT NULL GROUP BY 1),
tc AS (SELECT order_id, count(*) AS n FROM orders_dim WHERE order_id IS NOT NULL GROUP BY 1),
status AS (
  SELECT ids.order_id,
         CASE WHEN tc.n IS NULL THEN 'missing' WHEN sc.n IS NULL THEN 'extra'
              WHEN ids.order_id IN (SELECT order_id FROM only_s UNION SELECT order_id FROM only_t) THEN 'changed' END AS status,
         coalesce(sc.n, 0) AS source_rows, coalesce(tc.n, 0) AS target_rows
  FROM ids LEFT JOIN sc USING (order_id) LEFT JOIN tc USING (order_id))
"""

ORDERS_DIM_RECONCILE_SQL = f"WITH {_RECONCILE_CTE} SELECT * FROM status WHERE status IS NOT NULL"

ORDERS_DIM_DRIFT_SQL = f"""
WITH {_RECONCILE_CTE},
dated AS (
  SELECT status, CAST(CASE WHEN status = 'extra' THEN (SELECT min(order_date) FROM orders_dim d WHERE d.order_id = x.order_id)
                           ELSE (SELECT min(order_date) FROM order_source o WHERE o.order_id = x.order_id) END AS DATE) AS order_day,
         {_MARK} IS NULL OR EXISTS (SELECT 1 FROM order_source o WHERE o.order_id = x.order_id AND o.order_date > {_MARK}) AS reached
  FROM status x WHERE status IS NOT NULL)
SELECT order_day,
       count(*) FILTER (status = 'missing' AND NOT reached) AS missing,
       count(*) FILTER (status = 'missing' AND reached) AS pending,
       count(*) FILTER (status = 'extra') AS extra,
       count(*) FILTER (status = 'changed') AS changed
FROM dated GROUP BY order_day
"""

ORDERS_DIM_DUPLICATE_AUDIT_SQL = """
SELECT order_id, customer_id, product_id, quantity, order_date, count(*) AS copies
FROM orders_dim GROUP BY ALL HAVING count(*) > 1
"""

INCREMENTAL_DAILY_REPLAY_SQL = """
WITH m0 AS (SELECT max(order_date) AS m FROM orders_dim),
days AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT m FROM m0) AS DATE) + 1,
                                     (SELECT max(CAST(order_date AS DATE)) FROM order_source), INTERVAL 1 DAY)) AS DATE) AS run_day),
b AS (
  SELECT run_day,
    (SELECT max(order_id) FROM order_source WHERE order_date >= (SELECT m FROM m0) AND order_date < run_day + INTERVAL 1 DAY) AS b_now,
    CASE WHEN run_day > CAST((SELECT m FROM m0) AS DATE) + 1 THEN
      (SELECT max(order_id) FROM order_source WHERE order_date >= (SELECT m FROM m0) AND order_date < run_day) END AS b_prev
  FROM days),
mk AS (
  SELECT run_day, b_now,
         greatest((SELECT m FROM m0),
                  coalesce((SELECT max(order_date) FROM order_source WHERE order_id <= b_prev), (SELECT m FROM m0))) AS mark_before
  FROM b)
SELECT run_day, mark_before,
       (SELECT count(*) FROM order_source s WHERE s.order_id <= mk.b_now AND s.order_date > mk.mark_before) AS rows_added
FROM mk
"""
