"""Keep both churn tables up to date from new exports, always in step with each other.

Each subscriber has one row with the columns of both tables, so a refresh that
replaces the row changes both at once, and no reader can see one table ahead of
the other.  The two tables are views of these rows: :func:`analytics_view`
has every subscriber, :func:`customer_info_view` those that came from an export.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.dedupe import merge_latest, pick_per_key
from lakeload.operators.mapping import apply_mapping
from lakeload.operators.quality import REASON, first_failing, null_in, too_long
from lakeload.plans.churn import (
    _ANALYTICS_SELECT,
    _ANALYTICS_TEXT,
    _INFO_SELECT,
    _INFO_TEXT,
    DEFAULT_AT,
    KEY,
    LINEAGE,
    ChurnInputs,
    _too_long,
    data_rows,
    stage,
)
from lakeload.session import read_table, run_folder, shared_root
from lakeload.sinks.buckets import BucketedTable
from lakeload.sinks.files import write_rejects

#: The export row that a subscriber's values come from; null for rows of earlier loads.
_FROM = [T.StructField("_workbook", T.StringType()), T.StructField("_row_num", T.IntegerType())]


def subscribers_table(spark: SparkSession, root: str, inputs: ChurnInputs, loaded: DataFrame | None = None, buckets: int = 64) -> BucketedTable:
    """The table of both, which begins with the rows of ``loaded``, an analytics table, if it is new."""
    shared_root(spark)
    further = [f for f in inputs.customer_info.schema if f.name not in inputs.analytics.column_names]
    table = BucketedTable(spark, root, T.StructType([*inputs.analytics.schema, *further, *_FROM]), [KEY], buckets)
    if loaded is not None and not table.version():
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in [*further, *_FROM]]
        table.merge(loaded.select(*inputs.analytics.column_names, *rest), lambda _, rows: rows)
    return table


def refresh(table: BucketedTable, sheet_rows: DataFrame, inputs: ChurnInputs, at: dt.datetime, reject_log: str) -> list[int]:
    """Replace or add the subscribers of the exports' data rows, and return the buckets that were rewritten.

    A row without a key, or with a text that is too long for either table, is
    kept out of both and logged.  Of several rows of a subscriber the one from
    the greatest workbook path, then row, counts.
    """
    both = {m.sink: m for m in [*inputs.customer_info_mapping, *inputs.analytics_mapping]}
    staged = stage(data_rows(sheet_rows), inputs.headers)
    rows = apply_mapping(staged, list(both.values()), keep=LINEAGE).withColumn("_row_num", F.col("_row_num").cast("int"))
    wide = F.lit(False)
    for contract in (inputs.analytics, inputs.customer_info):
        wide |= F.coalesce(too_long(contract, [c for c in contract.column_names if c in rows.columns]), F.lit(False))
    flagged = rows.withColumn("LoadDate", F.lit(at)).withColumn(REASON, first_failing([("not_null", null_in([KEY])), ("too_long", wide)]))
    flagged = flagged.checkpoint()
    write_rejects(flagged.where(F.col(REASON).isNotNull()), reject_log, uuid.uuid4().hex, "refresh", lineage=LINEAGE)
    latest = pick_per_key(flagged.where(F.col(REASON).isNull()).drop(REASON), [KEY], list(LINEAGE))
    changes = latest.select(*[F.col(f.name).cast(f.dataType) for f in table.schema])
    return table.merge(changes, lambda current, new: merge_latest(current, new, [KEY], list(LINEAGE)))


def analytics_view(table: BucketedTable, inputs: ChurnInputs) -> DataFrame:
    return table.read().select(*inputs.analytics.column_names)


def customer_info_view(table: BucketedTable, inputs: ChurnInputs) -> DataFrame:
    return table.read().where("_workbook IS NOT NULL").select(*inputs.customer_info.column_names)


def churn_tables_refresh(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Every subscriber after a refresh from the given exports, with the columns of both tables."""
    inputs = ChurnInputs.read(spark, data_dir)
    root = run_folder(spark, "churn-refresh")
    table = subscribers_table(spark, f"{root}/subscribers", inputs, read_table(spark, data_dir, "analytics_loaded"))
    refresh(table, read_table(spark, data_dir, "churn_sheet"), inputs, at, f"{root}/rejects")
    return table.read().drop(*LINEAGE)


CHURN_TABLES_REFRESH_SQL = f"""
WITH data AS (SELECT * FROM churn_sheet WHERE sheet = 'Telco_Churn'),
analytics AS (SELECT workbook, row_num, {_ANALYTICS_SELECT} FROM data),
info AS (SELECT workbook, row_num, {_INFO_SELECT} FROM data),
kept_info AS (SELECT * EXCLUDE (CustomerID, LoadDate) FROM info WHERE NOT coalesce({_too_long('dbo.telecom_customer_info', _INFO_TEXT)}, false)),
refreshed AS (
  SELECT a.*, i.* EXCLUDE (workbook, row_num)
  FROM (SELECT * FROM analytics WHERE CustomerID IS NOT NULL AND NOT coalesce({_too_long('dbo.telecom_analytics', _ANALYTICS_TEXT)}, false)) a
  JOIN kept_info i USING (workbook, row_num)
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY workbook DESC, row_num DESC) = 1)
SELECT * EXCLUDE (workbook, row_num) FROM refreshed
UNION ALL BY NAME
SELECT * FROM analytics_loaded WHERE CustomerID NOT IN (SELECT CustomerID FROM refreshed)
"""
