"""Contract checks and profiles over raw churn sheet rows, and the table metadata jobs.

Each check maps sheet columns to target columns through the curation
mappings and tests the sheet text against the target's declaration, so a
load can be previewed before it runs.  Checks over many columns unpivot the
columns with ``stack`` and aggregate once, instead of scanning per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import apply_defaults, create_table, describe_contract, load_contracts
from lakeload.functions.casts import NUMERAL, convert, trimmed
from lakeload.operators.mapping import mappings_from_table, quoted, staged_names
from lakeload.operators.quality import REASON, check_foreign_key as orphans, check_primary_key as key_clashes
from lakeload.plans.churn import (
    ANALYTICS,
    ANALYTICS_FLOW,
    CUSTOMER_INFO,
    CUSTOMER_INFO_FLOW,
    DEFAULT_AT,
    KEY,
    STAGE_FLOW,
    ChurnInputs,
    data_rows,
)
from lakeload.plans.churn import _STAGED
from lakeload.plans import reference_sql as _r
from lakeload.session import read_table, run_folder

FLOW_OF_TABLE = {ANALYTICS: ANALYTICS_FLOW, CUSTOMER_INFO: CUSTOMER_INFO_FLOW}


def _sheet_rows(spark, data_dir):
    return data_rows(read_table(spark, data_dir, "churn_sheet"))


def _stacked(df: DataFrame, pairs: list[tuple[str, str, str]], keep: list[str]) -> DataFrame:
    """Unpivot: one row per input row and (label1, label2, column) triple, with its text value."""
    args = ", ".join(f"'{a}', '{b}', `{c}`" for a, b, c in pairs)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(pairs)}, {args}) AS (table_name, column_name, value)")


def column_targets(inputs_mappings: DataFrame, contracts) -> list[tuple[str, str, str]]:
    """(target table, target column, sheet column) for every mapped churn column."""
    inputs_mappings = inputs_mappings.collect()
    out = []
    for table, flow in FLOW_OF_TABLE.items():
        for m in mappings_from_table(inputs_mappings, flow, contracts[table]):
            out.append((table, m.sink, m.source))
    return out


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows leaving a NOT NULL target column empty (blank text is not NULL)."""
    contracts = load_contracts(read_table(spark, data_dir, "target_columns"))
    mappings = read_table(spark, data_dir, "column_mappings")
    required = [
        (t, c, s) for t, c, s in column_targets(mappings, contracts) if not contracts[t].column(c).nullable
    ]
    stacked = _stacked(_sheet_rows(spark, data_dir), required, ["workbook", "row_num"])
    return stacked.where(F.col("value").isNull()).select("workbook", "row_num", "table_name", "column_name")


def decimal_overflows(text, precision: int, scale: int):
    """True for a numeral whose value, rounded half away from zero to ``scale``
    places, needs more than ``precision - scale`` integer digits."""
    t = trimmed(text)
    wide = t.try_cast(T.DecimalType(38, scale))
    limit = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, 0))
    return t.rlike(NUMERAL) & (wide.isNull() | (F.abs(wide) >= limit))


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet values wider than their target varchar or beyond their decimal precision."""
    contracts = load_contracts(read_table(spark, data_dir, "target_columns"))
    mappings = read_table(spark, data_dir, "column_mappings")
    rows = _sheet_rows(spark, data_dir)
    parts = []
    for table, column, source in column_targets(mappings, contracts):
        spec = contracts[table].column(column)
        value = quoted(source)
        if spec.is_text and spec.max_length is not None:
            bad = F.length(value) > F.lit(spec.max_length)
        elif isinstance(spec.spark_type, T.DecimalType):
            bad = decimal_overflows(value, spec.spark_type.precision, spec.spark_type.scale)
        else:
            continue
        parts.append(F.when(value.isNotNull() & bad, F.struct(F.lit(table).alias("t"), F.lit(column).alias("c"), value.alias("v"))))
    flagged = rows.select("workbook", "row_num", F.explode(F.array_compact(F.array(*parts))).alias("bad"))
    return flagged.select(
        "workbook", "row_num", F.col("bad.t").alias("table_name"), F.col("bad.c").alias("column_name"),
        F.col("bad.v").alias("value"),
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows whose CustomerID is already loaded or repeats in the batch."""
    rows = _sheet_rows(spark, data_dir).select("workbook", "row_num", KEY)
    existing = read_table(spark, data_dir, "analytics_loaded").select(KEY)
    flagged = key_clashes(rows, [KEY], existing, order_by=["workbook", "row_num"], keep="last")
    return flagged.select("workbook", "row_num", KEY, REASON)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows whose CustomerID has no parent row in the analytics table."""
    rows = _sheet_rows(spark, data_dir).select("workbook", "row_num", KEY)
    parent = read_table(spark, data_dir, "analytics_loaded").select(KEY)
    return orphans(rows, parent, [KEY]).select("workbook", "row_num", KEY)


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted column: values present, and values present that fail conversion."""
    inputs = ChurnInputs.read(spark, data_dir)
    converted = {}
    for m in inputs.analytics_mapping + inputs.customer_info_mapping:
        if not isinstance(m.data_type, T.StringType):
            converted.setdefault(m.source, m.data_type)
    rows = _sheet_rows(spark, data_dir)
    aggs = []
    for src, dtype in converted.items():
        v = quoted(src)
        aggs.append(F.count(v).alias(f"n_{src}"))
        aggs.append(F.count(F.when(v.isNotNull() & convert(v, dtype).isNull(), 1)).alias(f"f_{src}"))
    one = rows.agg(*aggs)
    args = ", ".join(f"'{s}', `n_{s}`, `f_{s}`" for s in converted)
    return one.selectExpr(f"stack({len(converted)}, {args}) AS (column_name, non_null, failed)")


def churn_sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, distinct values and the longest value.

    Values are unpivoted and counted per (column, value) first, so the
    distinct count is a second, much smaller aggregation.
    """
    inputs = ChurnInputs.read(spark, data_dir)
    names = staged_names(inputs.headers)
    rows = _sheet_rows(spark, data_dir)
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    stacked = rows.selectExpr(f"stack({len(names)}, {args}) AS (column_name, value)")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(trimmed(F.col("value")) == "", F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
    return prof.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        F.col("max_length").cast("int"),
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging column names derived from the workbook header texts."""
    rows = (
        read_table(spark, data_dir, "column_mappings")
        .where(F.col("flow") == STAGE_FLOW)
        .select("position", F.col("source_column").alias("header"))
    )
    headers = [r["header"] for r in rows.orderBy("position").collect()]
    staged_names(headers)
    return rows.withColumn("staged_name", F.regexp_replace("header", " ", "_"))


def create_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every declared namespace and empty typed table, and report their schemas."""
    contracts = load_contracts(read_table(spark, data_dir, "target_columns"))
    root = run_folder(spark, "tables")
    out = []
    for name, contract in contracts.items():
        create_table(spark, contract, f"{root}/{name}")
        create_table(spark, contract, f"{root}/{name}")
        created = spark.table(name).schema
        for table, pos, column, _, nullable in describe_contract(contract):
            out.append((table, pos, column, created[column].dataType.simpleString(), nullable))
    return spark.createDataFrame(
        out, "table_name string, position int, column_name string, spark_type string, nullable boolean"
    )


def apply_column_defaults(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Rows inserted without LoadDate, so the declared default fills it."""
    contract = load_contracts(read_table(spark, data_dir, "target_columns"))[ANALYTICS]
    rows = read_table(spark, data_dir, "analytics_loaded").drop("LoadDate")
    return apply_defaults(rows, contract, at)


# -- reference SQL (DuckDB) over the same tables --------------------------------

CHECK_PRIMARY_KEY_SQL = """
WITH d AS (SELECT workbook, row_num, CustomerID FROM churn_sheet WHERE sheet = 'Telco_Churn' AND CustomerID IS NOT NULL),
r AS (
  SELECT *, CASE WHEN CustomerID IN (SELECT CustomerID FROM analytics_loaded) THEN 'in_target'
                 WHEN row_number() OVER (PARTITION BY CustomerID ORDER BY workbook DESC, row_num DESC) > 1 THEN 'repeated'
            END AS reason
  FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT workbook, row_num, CustomerID FROM churn_sheet
WHERE sheet = 'Telco_Churn' AND CustomerID IS NOT NULL
  AND CustomerID NOT IN (SELECT CustomerID FROM analytics_loaded)
"""

CHECK_NOT_NULL_SQL = f"""
WITH required AS (
  SELECT t.table_name, t.column_name, m.source_column
  FROM target_columns t JOIN column_mappings m
    ON m.sink_column = t.column_name
   AND m.flow = CASE t.table_name WHEN 'dbo.telecom_analytics' THEN 'churn_curate_analytics'
                                  WHEN 'dbo.telecom_customer_info' THEN 'churn_curate_customer_info' END
  WHERE NOT t.nullable),
cells AS (
  SELECT * FROM (SELECT * EXCLUDE (sheet) FROM churn_sheet WHERE sheet = 'Telco_Churn')
  UNPIVOT INCLUDE NULLS (value FOR source_column IN ({_STAGED})))
SELECT c.workbook, c.row_num, r.table_name, r.column_name
FROM cells c JOIN required r USING (source_column) WHERE c.value IS NULL
"""

CHURN_SHEET_PROFILE_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT * EXCLUDE (workbook, sheet, row_num) FROM churn_sheet WHERE sheet = 'Telco_Churn')
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_STAGED})))
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY column_name
"""

NORMALIZE_HEADERS_SQL = """
SELECT position, source_column AS header, replace(source_column, ' ', '_') AS staged_name
FROM column_mappings WHERE flow = 'churn_stage'
"""

_DECIMAL_TARGETS = (
    ("dbo.telecom_analytics", "MonthlyCharges", "Monthly_Charges", 10, 2),
    ("dbo.telecom_analytics", "TotalCharges", "Total_Charges", 10, 2),
    ("dbo.telecom_customer_info", "Latitude", "Latitude", 10, 6),
    ("dbo.telecom_customer_info", "Longitude", "Longitude", 10, 6),
    ("dbo.telecom_customer_info", "ChurnScore", "Churn_Score", 5, 2),
    ("dbo.telecom_customer_info", "CLTV", "CLTV", 10, 2),
)


def _decimal_overflow_sql(x: str, p: int, s: int) -> str:
    wide = f"TRY_CAST(trim({x}) AS DECIMAL(38,{s}))"
    return f"(regexp_full_match(trim({x}), '{_r.NUMERAL}') AND ({wide} IS NULL OR abs({wide}) >= 1e{p - s}))"


CHECK_COLUMN_BOUNDS_SQL = f"""
WITH mapped AS (
  SELECT t.table_name, t.column_name, m.source_column, t.max_length
  FROM target_columns t JOIN column_mappings m
    ON m.sink_column = t.column_name
   AND m.flow = CASE t.table_name WHEN 'dbo.telecom_analytics' THEN 'churn_curate_analytics'
                                  WHEN 'dbo.telecom_customer_info' THEN 'churn_curate_customer_info' END
  WHERE t.data_type = 'varchar'),
cells AS (
  SELECT * FROM (SELECT * EXCLUDE (sheet) FROM churn_sheet WHERE sheet = 'Telco_Churn')
  UNPIVOT (value FOR source_column IN ({_STAGED}))),
text_bad AS (
  SELECT c.workbook, c.row_num, m.table_name, m.column_name, c.value
  FROM cells c JOIN mapped m USING (source_column) WHERE length(c.value) > m.max_length),
num_bad AS (
  {" UNION ALL ".join(
      f"SELECT workbook, row_num, '{t}' AS table_name, '{c}' AS column_name, {src} AS value FROM churn_sheet "
      f"WHERE sheet = 'Telco_Churn' AND {_decimal_overflow_sql(src, p, s)}"
      for t, c, src, p, s in _DECIMAL_TARGETS)})
SELECT * FROM text_bad UNION ALL SELECT * FROM num_bad
"""

CAST_FAILURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS column_name, count({src}) AS non_null, count(*) FILTER (WHERE {src} IS NOT NULL AND {conv} IS NULL) AS failed "
    "FROM churn_sheet WHERE sheet = 'Telco_Churn'"
    for src, conv in (
        ("Senior_Citizen", _r.boolean("Senior_Citizen")),
        ("Tenure_Months", _r.integer("Tenure_Months")),
        ("Monthly_Charges", _r.decimal("Monthly_Charges", 10, 2)),
        ("Total_Charges", _r.decimal("Total_Charges", 10, 2)),
        ("Count", _r.integer("Count")),
        ("Latitude", _r.decimal("Latitude", 10, 6)),
        ("Longitude", _r.decimal("Longitude", 10, 6)),
        ("Churn_Value", _r.integer("Churn_Value")),
        ("Churn_Score", _r.decimal("Churn_Score", 5, 2)),
        ("CLTV", _r.decimal("CLTV", 10, 2)),
    )
)

CREATE_TYPED_TABLES_SQL = """
SELECT table_name, position, column_name,
       CASE data_type WHEN 'varchar' THEN 'string' WHEN 'bit' THEN 'boolean' WHEN 'int' THEN 'int'
            WHEN 'decimal' THEN 'decimal(' || coalesce(numeric_precision, 10) || ',' || coalesce(numeric_scale, 0) || ')'
            WHEN 'number' THEN CASE WHEN coalesce(numeric_scale, 0) = 0 AND coalesce(numeric_precision, 38) > 18 THEN 'bigint'
                                    ELSE 'decimal(' || coalesce(numeric_precision, 38) || ',' || coalesce(numeric_scale, 0) || ')' END
            WHEN 'float' THEN 'double' WHEN 'date' THEN 'date'
            WHEN 'datetime' THEN CASE WHEN default_value = 'current time' THEN 'timestamp' ELSE 'timestamp_ntz' END
       END AS spark_type,
       NOT primary_key AS nullable
FROM target_columns
"""

APPLY_COLUMN_DEFAULTS_SQL = """
SELECT * EXCLUDE (LoadDate), TIMESTAMPTZ '2025-03-01 00:00:00+00' AS LoadDate FROM analytics_loaded
"""
