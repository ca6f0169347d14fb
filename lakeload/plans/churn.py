"""Churn flow: workbook rows -> all-text staging -> two typed curated datasets
-> the analytics table (lenient load) and the customer-info table (strict load).

Staging and curated datasets carry two lineage columns, ``_workbook`` and
``_row_num``, that record each row's source; they decide which of two rows
with the same key survives and let a rejected row be traced to its sheet
row.  Target tables never receive them.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import TableContract, load_contracts
from lakeload.functions.casts import with_load_date
from lakeload.plans import reference_sql as _r
from lakeload.operators.mapping import (
    ColumnMapping,
    apply_mapping,
    mappings_from_table,
    normalize_headers,
    quoted,
    staged_names,
)
from lakeload.operators.quality import (
    LoadRejected,
    LoadResult,
    row_count,
    flag_rejects,
    load,
    null_in,
    too_long,
)
from lakeload.session import read_table, run_folder
from lakeload.sinks.files import (
    folder_name,
    from_folder_name,
    layout_report,
    read_rejects,
    same_rows,
    write_clustered,
    write_curated,
    write_staging,
)
from lakeload.sinks.tables import ParquetTable

log = logging.getLogger("lakeload.churn")

DATA_SHEET = "Telco_Churn"
ANALYTICS = "dbo.telecom_analytics"
CUSTOMER_INFO = "dbo.telecom_customer_info"
STAGE_FLOW = "churn_stage"
ANALYTICS_FLOW = "churn_curate_analytics"
CUSTOMER_INFO_FLOW = "churn_curate_customer_info"
KEY = "CustomerID"
LINEAGE = ("_workbook", "_row_num")
# The load timestamp used when a caller gives none, so that reruns compare equal.
DEFAULT_AT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


@dataclass
class ChurnInputs:
    """The declarations a churn run needs, read once."""

    headers: list[str]
    analytics_mapping: list[ColumnMapping]
    customer_info_mapping: list[ColumnMapping]
    analytics: TableContract
    customer_info: TableContract

    @classmethod
    def from_tables(cls, target_columns: DataFrame, column_mappings: DataFrame) -> "ChurnInputs":
        contracts = load_contracts(target_columns)
        column_mappings = column_mappings.collect()
        stage = mappings_from_table(column_mappings, STAGE_FLOW)
        return cls(
            headers=[m.source for m in stage],
            analytics_mapping=mappings_from_table(column_mappings, ANALYTICS_FLOW, contracts[ANALYTICS]),
            customer_info_mapping=mappings_from_table(column_mappings, CUSTOMER_INFO_FLOW, contracts[CUSTOMER_INFO]),
            analytics=contracts[ANALYTICS],
            customer_info=contracts[CUSTOMER_INFO],
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ChurnInputs":
        return cls.from_tables(read_table(spark, data_dir, "target_columns"), read_table(spark, data_dir, "column_mappings"))


# -- steps -------------------------------------------------------------------


def data_rows(sheet_rows: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Rows of the data sheet; other sheets (notes, decoys) are never data."""
    return sheet_rows.where(F.col("sheet") == F.lit(sheet))


def stage(rows: DataFrame, headers: list[str], lineage: tuple[str, str] = ("workbook", "row_num")) -> DataFrame:
    """The staging projection: the sheet's columns, named by their headers with
    spaces as underscores, in header order, values unchanged, plus lineage.

    Every staged column is text, the lineage (workbook path, sheet row) too.
    """
    names = staged_names(headers)
    rows = normalize_headers(rows)
    return rows.select(
        *[quoted(n).cast(T.StringType()).alias(n) for n in names],
        quoted(lineage[0]).cast(T.StringType()).alias(LINEAGE[0]),
        quoted(lineage[1]).cast(T.StringType()).alias(LINEAGE[1]),
    )


def stage_raw(rows: DataFrame, headers: list[str], staging_path: str) -> DataFrame:
    """Land data rows as all-text Snappy Parquet and return them as read back."""
    staged = write_staging(stage(rows, headers), staging_path).read()
    log.info("staged %s rows into %s", row_count(staged), staging_path)
    return staged


def curate(staged: DataFrame, mapping: list[ColumnMapping], at: dt.datetime | None) -> DataFrame:
    """One select: keep, rename and convert the mapped columns, stamp the load time.

    The sheet row number of the lineage becomes an integer again, so that
    rows order by it numerically.
    """
    curated = with_load_date(apply_mapping(staged, mapping, keep=LINEAGE), at)
    return curated.select(
        *[m.sink for m in mapping], "LoadDate", LINEAGE[0], F.col(LINEAGE[1]).cast(T.IntegerType()).alias(LINEAGE[1])
    )


def curate_to(
    spark: SparkSession,
    staging_path: str,
    mapping: list[ColumnMapping],
    at,
    curated_path: str,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Read staging (an error if it is missing), curate, and replace the curated dataset.

    A caller that has just staged may pass the staged rows as read back.
    """
    if staged is None:
        staged = ParquetTable(spark, staging_path).read()
    log.info("read %s staged rows from %s", row_count(staged), staging_path)
    return write_curated(curate(staged, mapping, at), curated_path).read()


def flag_for_load(
    candidates: DataFrame,
    contract: TableContract,
    target: ParquetTable,
    parent: ParquetTable | None = None,
) -> DataFrame:
    """Reasons in order: not_null, too_long, foreign_key, in_target, repeated.

    Of rows repeating a key, the one from the greatest workbook path, then
    row, survives.
    """
    text_cols = [c for c in contract.column_names if c in candidates.columns]
    return flag_rejects(
        candidates,
        [KEY],
        [("not_null", null_in(contract.required)), ("too_long", too_long(contract, text_cols))],
        parent=parent.read() if parent is not None else None,
        existing=target.read(),
        order_by=list(LINEAGE),
        keep="last",
    )


def load_curated(
    spark: SparkSession,
    curated_path: str,
    contract: TableContract,
    target: ParquetTable,
    *,
    on_error: str,
    reject_log: str | None,
    run_id: str,
    step: str,
    parent: ParquetTable | None = None,
) -> LoadResult:
    """Load curated part files into a target table under its contract."""
    candidates = ParquetTable(spark, curated_path).read()
    flagged = flag_for_load(candidates, contract, target, parent)
    return load(
        flagged,
        target,
        table_name=contract.name,
        on_error=on_error,
        columns=contract.column_names,
        reject_log=reject_log,
        run_id=run_id,
        step=step,
        lineage=LINEAGE,
        staging_path=f"{curated_path}-load-{step}-{run_id}",
    )


@dataclass
class ChurnRun:
    """Where one churn run keeps its data."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging/telco_churn"

    @property
    def curated_analytics(self) -> str:
        return f"{self.root}/curated/telecom_analytics"

    @property
    def curated_customer_info(self) -> str:
        return f"{self.root}/curated/telecom_customer_info"

    @property
    def rejects(self) -> str:
        return f"{self.root}/logs/rejects"

    @property
    def customer_info_rejects(self) -> str:
        return f"{self.root}/logs/rejects_customer_info"

    def analytics_table(self, spark: SparkSession, seed: str | None) -> ParquetTable:
        return ParquetTable(spark, f"{self.root}/sql/telecom_analytics", seed=seed)

    def customer_info_table(self, spark: SparkSession, contract: TableContract) -> ParquetTable:
        return ParquetTable(spark, f"{self.root}/sql/telecom_customer_info").create(contract.schema)


def run_churn(
    spark: SparkSession,
    sheet_rows: DataFrame,
    inputs: ChurnInputs,
    run: ChurnRun,
    analytics: ParquetTable,
    customer_info: ParquetTable,
    at: dt.datetime | None = None,
    run_id: str | None = None,
) -> list[tuple[str, int, int, int, str]]:
    """The whole flow, each step only after the one before succeeded.

    Returns (table, rows before, rows added, rows rejected, status) for both
    tables.  The analytics load skips bad rows; the customer-info load is
    strict, so one bad row fails it and it adds nothing.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    run_id = run_id or uuid.uuid4().hex
    before_a = analytics.read().count()
    before_i = customer_info.read().count()
    staged = stage_raw(data_rows(sheet_rows), inputs.headers, run.staging)
    curate_to(spark, run.staging, inputs.analytics_mapping, at, run.curated_analytics, staged)
    a = load_curated(
        spark, run.curated_analytics, inputs.analytics, analytics,
        on_error="skip", reject_log=run.rejects, run_id=run_id, step="load_analytics",
    )
    out = [(ANALYTICS, before_a, a.rows_accepted, a.rows_rejected, "loaded")]
    curate_to(spark, run.staging, inputs.customer_info_mapping, at, run.curated_customer_info, staged)
    try:
        i = load_curated(
            spark, run.curated_customer_info, inputs.customer_info, customer_info,
            on_error="fail", reject_log=None, run_id=run_id, step="load_customer_info", parent=analytics,
        )
        out.append((CUSTOMER_INFO, before_i, i.rows_accepted, i.rows_rejected, "loaded"))
    except LoadRejected as e:
        out.append((CUSTOMER_INFO, before_i, 0, sum(e.counts.values()), "failed"))
    return out


# -- queries over the given tables --------------------------------------------


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_sheet")


def _staged(spark: SparkSession, data_dir: str, run: ChurnRun, inputs: ChurnInputs, folder: str | None = None) -> DataFrame:
    rows = data_rows(_sheet(spark, data_dir))
    if folder is not None:
        rows = rows.where(F.col("workbook").startswith(folder))
    return stage_raw(rows, inputs.headers, run.staging)


def churn_stage_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-sheet rows landed as all-text staging Parquet (lineage dropped)."""
    inputs = ChurnInputs.read(spark, data_dir)
    run = ChurnRun(run_folder(spark, "churn-stage"))
    staged = _staged(spark, data_dir, run, inputs)
    return staged.select(*staged_names(inputs.headers))


def churn_dated_folder_load(spark: SparkSession, data_dir: str, folder: str = "raw/2025/02/24/") -> DataFrame:
    """Staging for the workbooks of one dated raw folder only."""
    inputs = ChurnInputs.read(spark, data_dir)
    run = ChurnRun(run_folder(spark, "churn-dated"))
    prefix = folder if folder.endswith("/") else folder + "/"
    staged = _staged(spark, data_dir, run, inputs, folder=prefix)
    return staged.select(*staged_names(inputs.headers))


def _curated(spark, data_dir, which: str, at=DEFAULT_AT):
    inputs = ChurnInputs.read(spark, data_dir)
    run = ChurnRun(run_folder(spark, f"churn-curate-{which}"))
    staged = _staged(spark, data_dir, run, inputs)
    if which == "analytics":
        return curate_to(spark, run.staging, inputs.analytics_mapping, at, run.curated_analytics, staged), inputs, run
    return curate_to(spark, run.staging, inputs.customer_info_mapping, at, run.curated_customer_info, staged), inputs, run


def churn_curate_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows typed into the 22-column analytics dataset."""
    curated, inputs, _ = _curated(spark, data_dir, "analytics")
    return curated.select(*inputs.analytics.column_names)


def churn_curate_customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows typed into the 14-column customer-info dataset."""
    curated, inputs, _ = _curated(spark, data_dir, "customer_info")
    return curated.select(*inputs.customer_info.column_names)


def _analytics_loaded(spark, data_dir, at=DEFAULT_AT, runs=1):
    inputs = ChurnInputs.read(spark, data_dir)
    run = ChurnRun(run_folder(spark, "churn-load"))
    _staged(spark, data_dir, run, inputs)
    curate_to(spark, run.staging, inputs.analytics_mapping, at, run.curated_analytics)
    target = run.analytics_table(spark, seed=f"{data_dir.rstrip('/')}/analytics_loaded.parquet")
    results = []
    for i in range(runs):
        if i:
            curate_to(spark, run.staging, inputs.analytics_mapping, at + dt.timedelta(hours=i), run.curated_analytics)
        results.append(
            load_curated(
                spark, run.curated_analytics, inputs.analytics, target,
                on_error="skip", reject_log=run.rejects, run_id=f"run-{i + 1}", step="load_analytics",
            )
        )
    return target, inputs, run, results


def churn_load_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics table after a lenient load of the curated rows."""
    target, inputs, _, _ = _analytics_loaded(spark, data_dir)
    return target.read().select(*inputs.analytics.column_names)


def churn_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics table after the same load ran twice; the second adds nothing."""
    target, inputs, _, results = _analytics_loaded(spark, data_dir, runs=2)
    if results[1].rows_accepted:
        raise AssertionError(f"second run appended {results[1].rows_accepted} rows")
    return target.read().select(*inputs.analytics.column_names)


def churn_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the lenient analytics load skipped, traced to their sheet rows."""
    _, _, run, _ = _analytics_loaded(spark, data_dir)
    log_rows = read_rejects(spark, run.rejects, "_workbook string, _row_num int")
    return log_rows.select(
        F.col("_workbook").alias("workbook"),
        F.col("_row_num").alias("row_num"),
        F.get_json_object("record", f"$.{KEY}").alias(KEY),
        F.col("reason"),
    )


def _customer_info_load(spark, data_dir, on_error: str, at=DEFAULT_AT):
    parent, inputs, run, _ = _analytics_loaded(spark, data_dir, at)
    curate_to(spark, run.staging, inputs.customer_info_mapping, at, run.curated_customer_info)
    target = run.customer_info_table(spark, inputs.customer_info)
    result = load_curated(
        spark, run.curated_customer_info, inputs.customer_info, target,
        on_error=on_error, reject_log=run.customer_info_rejects, run_id="run-1",
        step="load_customer_info", parent=parent,
    )
    result.reject_log = run.customer_info_rejects
    return parent, target, inputs, result


def churn_load_customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict customer-info load: counts per reason of the rows that failed it.

    No rows means the load passed and every candidate was written.
    """
    schema = "reason string, rows bigint"
    try:
        _customer_info_load(spark, data_dir, "fail")
    except LoadRejected as e:
        return spark.createDataFrame(sorted(e.counts.items()), schema)
    return spark.createDataFrame([], schema)


def churn_load_customer_info_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-info table after a load that skips incompatible rows."""
    _, target, inputs, _ = _customer_info_load(spark, data_dir, "skip")
    return target.read().select(*inputs.customer_info.column_names)


def customer_info_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated customer-info rows a skipping load set aside, traced to their sheet rows."""
    _, _, _, result = _customer_info_load(spark, data_dir, "skip")
    log_rows = read_rejects(spark, result.reject_log, "_workbook string, _row_num int")
    return log_rows.select(
        F.col("_workbook").alias("workbook"),
        F.col("_row_num").alias("row_num"),
        F.get_json_object("record", f"$.{KEY}").alias(KEY),
        F.col("reason"),
    )


def churn_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per table of the whole flow from workbook rows to both tables."""
    inputs = ChurnInputs.read(spark, data_dir)
    run = ChurnRun(run_folder(spark, "churn-full"))
    analytics = run.analytics_table(spark, seed=f"{data_dir.rstrip('/')}/analytics_loaded.parquet")
    customer_info = run.customer_info_table(spark, inputs.customer_info)
    rows = run_churn(spark, _sheet(spark, data_dir), inputs, run, analytics, customer_info, at=DEFAULT_AT)
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_added bigint, rows_rejected bigint, status string"
    )


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per subscriber loaded into both tables."""
    analytics, info, _, _ = _customer_info_load(spark, data_dir, "skip")
    a = analytics.read().select(KEY, "Contract", "Tenure", "MonthlyCharges", "Churn")
    i = info.read().select(KEY, "Country", "State", "City", "ChurnScore", "CLTV", "ChurnReason")
    return a.join(i, KEY, "inner")


def sink_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four lookup-ordered copies of the loaded tables and verify each."""
    analytics, inputs, run, _ = _analytics_loaded(spark, data_dir)
    curate_to(spark, run.staging, inputs.customer_info_mapping, DEFAULT_AT, run.curated_customer_info)
    a = analytics.read().select(*inputs.analytics.column_names)
    i = ParquetTable(spark, run.curated_customer_info).read().select(*inputs.customer_info.column_names)
    copies = [
        (a, ["CustomerID"], []),
        (a, ["Churn"], ["Churn"]),
        (i, ["ChurnScore", "ChurnValue"], []),
        (i, ["Country", "State", "City"], []),
    ]
    out = []
    for n, (df, by, folders) in enumerate(copies):
        path = f"{run.root}/clustered/copy{n}"
        order = [c for c in by if c not in folders] or [KEY]
        write_clustered(df.withColumns({c: folder_name(c) for c in folders}), path, order, partition_by=folders)
        back = spark.read.schema(df.schema).parquet(path)
        if not same_rows(df, back.withColumns({c: from_folder_name(c) for c in folders})):
            raise AssertionError(f"copy {path} does not read back equal to its input")
        rows, ordered = layout_report(spark, path, by, df.schema)
        out.append((",".join(by), rows, ordered))
    return spark.createDataFrame(out, "layout string, rows bigint, ordered boolean")


# -- reference SQL (DuckDB) over the same tables --------------------------------



_STAGED = (
    "CustomerID, Count, Country, State, City, Zip_Code, Lat_Long, Latitude, Longitude, Gender, Senior_Citizen, "
    "Partner, Dependents, Tenure_Months, Phone_Service, Multiple_Lines, Internet_Service, Online_Security, "
    "Online_Backup, Device_Protection, Tech_Support, Streaming_TV, Streaming_Movies, Contract, Paperless_Billing, "
    "Payment_Method, Monthly_Charges, Total_Charges, Churn_Label, Churn_Value, Churn_Score, CLTV, Churn_Reason"
)
_AT = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
_ANALYTICS_SELECT = f"""CustomerID, Gender, {_r.boolean('Senior_Citizen')} AS SeniorCitizen, Partner, Dependents,
  {_r.integer('Tenure_Months')} AS Tenure, Phone_Service AS PhoneService, Multiple_Lines AS MultipleLines,
  Internet_Service AS InternetService, Online_Security AS OnlineSecurity, Online_Backup AS OnlineBackup,
  Device_Protection AS DeviceProtection, Tech_Support AS TechSupport, Streaming_TV AS StreamingTV,
  Streaming_Movies AS StreamingMovies, Contract, Paperless_Billing AS PaperlessBilling,
  Payment_Method AS PaymentMethod, {_r.decimal('Monthly_Charges', 10, 2)} AS MonthlyCharges,
  {_r.decimal('Total_Charges', 10, 2)} AS TotalCharges, Churn_Label AS Churn, {_AT} AS LoadDate"""
_INFO_SELECT = f"""CustomerID, {_r.integer('Count')} AS Count, Country, State, City, Zip_Code AS ZipCode,
  Lat_Long AS LatLong, {_r.decimal('Latitude', 10, 6)} AS Latitude, {_r.decimal('Longitude', 10, 6)} AS Longitude,
  {_r.integer('Churn_Value')} AS ChurnValue, {_r.decimal('Churn_Score', 5, 2)} AS ChurnScore,
  {_r.decimal('CLTV', 10, 2)} AS CLTV, Churn_Reason AS ChurnReason, {_AT} AS LoadDate"""
_ANALYTICS_TEXT = (
    "CustomerID", "Gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod", "Churn",
)
_INFO_TEXT = ("CustomerID", "Country", "State", "City", "ZipCode", "LatLong", "ChurnReason")


def _too_long(table: str, cols) -> str:
    return " OR ".join(
        f"length({c}) > (SELECT max_length FROM target_columns WHERE table_name = '{table}' AND column_name = '{c}')"
        for c in cols
    )


CHURN_STAGE_RAW_SQL = f"SELECT {_STAGED} FROM churn_sheet WHERE sheet = 'Telco_Churn'"

CHURN_CURATE_ANALYTICS_SQL = f"SELECT {_ANALYTICS_SELECT} FROM churn_sheet WHERE sheet = 'Telco_Churn'"

CHURN_CURATE_CUSTOMER_INFO_SQL = f"SELECT {_INFO_SELECT} FROM churn_sheet WHERE sheet = 'Telco_Churn'"

_ANALYTICS_FLAGGED = f"""
cand AS (SELECT workbook, row_num, {_ANALYTICS_SELECT} FROM churn_sheet WHERE sheet = 'Telco_Churn'),
first AS (
  SELECT *, CASE WHEN CustomerID IS NULL THEN 'not_null'
                 WHEN {_too_long('dbo.telecom_analytics', _ANALYTICS_TEXT)} THEN 'too_long'
                 WHEN CustomerID IN (SELECT CustomerID FROM analytics_loaded) THEN 'in_target' END AS reason
  FROM cand),
flagged AS (
  SELECT *, coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY CustomerID, reason IS NULL
                                  ORDER BY workbook DESC, row_num DESC) > 1 THEN 'repeated' END) AS final_reason
  FROM first)
"""

CHURN_LOAD_ANALYTICS_SQL = f"""
WITH {_ANALYTICS_FLAGGED}
SELECT * FROM analytics_loaded
UNION ALL
SELECT * EXCLUDE (workbook, row_num, reason, final_reason) FROM flagged WHERE final_reason IS NULL
"""

CHURN_REJECT_LOG_SQL = f"""
WITH {_ANALYTICS_FLAGGED}
SELECT workbook, row_num, CustomerID, final_reason AS reason FROM flagged WHERE final_reason IS NOT NULL
"""

CHURN_LOAD_CUSTOMER_INFO_SQL = f"""
WITH {_ANALYTICS_FLAGGED},
parent AS (SELECT CustomerID FROM analytics_loaded UNION ALL SELECT CustomerID FROM flagged WHERE final_reason IS NULL),
cand_i AS (SELECT workbook, row_num, {_INFO_SELECT} FROM churn_sheet WHERE sheet = 'Telco_Churn'),
first_i AS (
  SELECT *, CASE WHEN CustomerID IS NULL THEN 'not_null'
                 WHEN {_too_long('dbo.telecom_customer_info', _INFO_TEXT)} THEN 'too_long'
                 WHEN CustomerID NOT IN (SELECT CustomerID FROM parent) THEN 'foreign_key' END AS reason
  FROM cand_i),
flagged_i AS (
  SELECT coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY CustomerID, reason IS NULL
                               ORDER BY workbook DESC, row_num DESC) > 1 THEN 'repeated' END) AS reason
  FROM first_i)
SELECT reason, count(*) AS rows FROM flagged_i WHERE reason IS NOT NULL GROUP BY reason
"""

CHURN_DATED_FOLDER_LOAD_SQL = (
    f"SELECT {_STAGED} FROM churn_sheet WHERE sheet = 'Telco_Churn' AND starts_with(workbook, 'raw/2025/02/24/')"
)

_INFO_SKIP_FLAGGED = f"""
WITH {_ANALYTICS_FLAGGED},
parent AS (SELECT CustomerID FROM analytics_loaded UNION ALL SELECT CustomerID FROM flagged WHERE final_reason IS NULL),
cand_i AS (SELECT workbook, row_num, {_INFO_SELECT} FROM churn_sheet WHERE sheet = 'Telco_Churn'),
first_i AS (
  SELECT *, CASE WHEN CustomerID IS NULL THEN 'not_null'
                 WHEN {_too_long('dbo.telecom_customer_info', _INFO_TEXT)} THEN 'too_long'
                 WHEN CustomerID NOT IN (SELECT CustomerID FROM parent) THEN 'foreign_key' END AS reason
  FROM cand_i),
flagged_i AS (
  SELECT *, coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY CustomerID, reason IS NULL
                               ORDER BY workbook DESC, row_num DESC) > 1 THEN 'repeated' END) AS final_i
  FROM first_i)
"""

CHURN_LOAD_CUSTOMER_INFO_SKIP_SQL = _INFO_SKIP_FLAGGED + """
SELECT * EXCLUDE (workbook, row_num, reason, final_i) FROM flagged_i WHERE final_i IS NULL
"""

SUBSCRIBER_PROFILE_SQL = _INFO_SKIP_FLAGGED + """,
a AS (SELECT CustomerID, Contract, Tenure, MonthlyCharges, Churn FROM analytics_loaded
      UNION ALL SELECT CustomerID, Contract, Tenure, MonthlyCharges, Churn FROM flagged WHERE final_reason IS NULL)
SELECT a.CustomerID, a.Contract, a.Tenure, a.MonthlyCharges, a.Churn, i.Country, i.State, i.City, i.ChurnScore,
       i.CLTV, i.ChurnReason
FROM a JOIN (SELECT * FROM flagged_i WHERE final_i IS NULL) i USING (CustomerID)
"""

CHURN_FULL_RUN_SQL = _INFO_SKIP_FLAGGED + """
SELECT 'dbo.telecom_analytics' AS table_name, (SELECT count(*) FROM analytics_loaded) AS rows_before,
       count(*) FILTER (WHERE final_reason IS NULL) AS rows_added,
       count(*) FILTER (WHERE final_reason IS NOT NULL) AS rows_rejected, 'loaded' AS status
FROM flagged
UNION ALL
SELECT 'dbo.telecom_customer_info', 0,
       CASE WHEN count(*) FILTER (WHERE final_i IS NOT NULL) = 0 THEN count(*) ELSE 0 END,
       count(*) FILTER (WHERE final_i IS NOT NULL),
       CASE WHEN count(*) FILTER (WHERE final_i IS NOT NULL) = 0 THEN 'loaded' ELSE 'failed' END
FROM flagged_i
"""

SINK_CLUSTERED_LAYOUT_SQL = f"""
WITH {_ANALYTICS_FLAGGED},
a AS (SELECT count(*) AS n FROM (SELECT CustomerID FROM analytics_loaded UNION ALL
                                 SELECT CustomerID FROM flagged WHERE final_reason IS NULL)),
i AS (SELECT count(*) AS n FROM churn_sheet WHERE sheet = 'Telco_Churn')
SELECT 'CustomerID' AS layout, (SELECT n FROM a) AS rows, true AS ordered
UNION ALL SELECT 'Churn', (SELECT n FROM a), true
UNION ALL SELECT 'ChurnScore,ChurnValue', (SELECT n FROM i), true
UNION ALL SELECT 'Country,State,City', (SELECT n FROM i), true
"""

CUSTOMER_INFO_REJECT_LOG_SQL = _INFO_SKIP_FLAGGED + """
SELECT workbook, row_num, CustomerID, final_i AS reason FROM flagged_i WHERE final_i IS NOT NULL
"""
