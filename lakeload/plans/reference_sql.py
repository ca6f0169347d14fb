"""DuckDB spellings of the conversion rules, for the reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL over the same
tables; tests run it in DuckDB and compare.  These helpers spell the
conversions of :mod:`lakeload.functions.casts` the same way.
"""

from __future__ import annotations

NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_WITH_FRACTION = r"^[+-]?(\d+\.?\d*|\.\d+)$"
WHOLE_NUMBER = r"^[+-]?\d+$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def boolean(x: str) -> str:
    t = f"lower(trim({x}))"
    return f"(CASE WHEN {t} IN ('yes','y','true','t','1') THEN true WHEN {t} IN ('no','n','false','f','0') THEN false END)"


def integer(x: str, sql_type: str = "INTEGER") -> str:
    t = f"trim({x})"
    digits = f"regexp_extract({t}, '^[+-]?(\\d*)', 1)"
    sign = f"regexp_extract({t}, '^([+-]?)', 1)"
    whole = f"(CASE WHEN {digits} = '' THEN '0' ELSE {sign} || {digits} END)"
    return f"(CASE WHEN regexp_full_match({t}, '{INTEGER_WITH_FRACTION}') THEN TRY_CAST({whole} AS {sql_type}) END)"


def bigint(x: str) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '{WHOLE_NUMBER}') THEN TRY_CAST({t} AS BIGINT) END)"


def decimal(x: str, p: int, s: int) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMERAL}') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END)"


def double(x: str) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMERAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def iso_date(x: str) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '{ISO_DATE_TIME}') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)"


# The latest sheet row per CustomerID, converted: the subscriber base of the churn reports.
SUBSCRIBERS_CTE = f"""
data AS (SELECT * FROM churn_sheet WHERE sheet = 'Telco_Churn'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY workbook DESC, row_num DESC) AS rn
    FROM data WHERE CustomerID IS NOT NULL) WHERE rn = 1),
base AS (
  SELECT CustomerID, Contract, Internet_Service, Payment_Method, Country, State, City, Churn_Reason,
         Phone_Service, Multiple_Lines, Online_Security, Online_Backup, Device_Protection, Tech_Support,
         Streaming_TV, Streaming_Movies, Churn_Label,
         {integer('Tenure_Months')} AS tenure,
         {decimal('Monthly_Charges', 10, 2)} AS monthly,
         {decimal('Total_Charges', 10, 2)} AS total_charges,
         {decimal('Churn_Score', 5, 2)} AS score,
         {integer('Churn_Value')} AS churn_value,
         {decimal('CLTV', 10, 2)} AS cltv,
         coalesce(lower(trim(Churn_Label)) = 'yes', false) AS churned
  FROM latest)
"""
