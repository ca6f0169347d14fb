"""Events into a table with whole milliseconds and 32-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.casts import truncate_to_int, truncate_to_millis
from lakeload.operators.narrowing import EXACT, OUTCOME, load_narrowed, narrowed, set_aside_rows
from lakeload.session import read_table, run_folder
from lakeload.sinks.files import read_rejects
from lakeload.sinks.tables import ParquetTable

CONVERSIONS = {"ts": truncate_to_millis, "user_id": truncate_to_int, "value": truncate_to_int}


def events_narrowing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as the narrower table holds it, with what the conversion did to it.

    Two loads run, each into a table of its own: one that accepts truncated
    values and one that refuses them.  The rows come from the second one: those it loaded,
    which are exact, and those it set aside.
    """
    events = read_table(spark, data_dir, "events").select("event_id", "ts", "user_id", "value")
    rows = narrowed(events, CONVERSIONS)
    schema = T.StructType([f for f in rows.schema if f.name != OUTCOME])
    root = run_folder(spark, "events-narrowing")
    loads = {}
    for name, allow in (("allowed", True), ("refused", False)):
        table = ParquetTable(spark, f"{root}/{name}").create(schema)
        loads[name] = load_narrowed(rows, table, name, allow_truncation=allow, set_aside=f"{root}/{name}-aside")
    if loads["allowed"].rows_accepted != loads["refused"].rows_accepted + loads["refused"].reasons.get("truncated", 0):
        raise AssertionError("the two loads differ in more than the truncated rows")
    exact = table.read().withColumn(OUTCOME, F.lit(EXACT))
    return exact.unionByName(set_aside_rows(read_rejects(spark, f"{root}/refused-aside"), schema))


EVENTS_NARROWING_LOAD_SQL = """
WITH converted AS (
  SELECT event_id, ts, user_id, value,
         make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 1000) + 1000) % 1000) AS new_ts,
         CASE WHEN user_id BETWEEN -2147483648 AND 2147483647 THEN CAST(user_id AS INTEGER) END AS new_user_id,
         CASE WHEN isfinite(value) AND trunc(value) BETWEEN -2147483648 AND 2147483647
              THEN CAST(trunc(value) AS INTEGER) END AS new_value
  FROM events)
SELECT event_id, new_ts AS ts, new_user_id AS user_id, new_value AS value,
       CASE WHEN (user_id IS NOT NULL AND new_user_id IS NULL) OR (value IS NOT NULL AND new_value IS NULL) THEN 'misfit'
            WHEN new_ts <> ts OR new_value <> value THEN 'truncated' ELSE 'exact' END AS outcome
FROM converted
"""
