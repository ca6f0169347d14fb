"""Load typed rows into a table whose types hold fewer digits.

Every value is converted and sorted: it is ``exact`` if nothing was lost,
``truncated`` if digits were cut off, and a ``misfit`` if the target type
cannot hold it at all (out of range, infinite or not a number), which leaves NULL.  A row counts as its
worst value.  A load then either accepts truncated rows or refuses them; misfits
are always set aside.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.mapping import quoted
from lakeload.operators.quality import REASON, LoadResult, load
from lakeload.sinks.tables import ParquetTable

OUTCOME = "outcome"
EXACT, TRUNCATED, MISFIT = "exact", "truncated", "misfit"


def narrowed(df: DataFrame, conversions: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """``df`` with the columns named in ``conversions`` converted, and the ``outcome`` of each row.

    A conversion gives NULL for a value that does not fit, and otherwise a value
    that equals the original one, in the original type, unless digits were lost.
    """
    misfit = truncated = F.lit(False)
    for name, conversion in conversions.items():
        value, result = quoted(name), conversion(quoted(name))
        misfit |= value.isNotNull() & result.isNull()
        truncated |= F.coalesce(result.cast(df.schema[name].dataType) != value, F.lit(False))
    outcome = F.when(misfit, MISFIT).when(truncated, TRUNCATED).otherwise(EXACT)
    columns = [conversions[c](quoted(c)).alias(c) if c in conversions else quoted(c) for c in df.columns if c != OUTCOME]
    return df.select(*columns, outcome.alias(OUTCOME))


def load_narrowed(
    rows: DataFrame, target: ParquetTable, table_name: str, *, allow_truncation: bool, set_aside: str, run_id: str = ""
) -> LoadResult:
    """Append the rows of :func:`narrowed` that ``target`` may hold, and log the others below ``set_aside``.

    The reason in the log is the row's outcome; :func:`set_aside_rows` reads it.
    """
    refused = F.col(OUTCOME) == MISFIT if allow_truncation else F.col(OUTCOME) != EXACT
    flagged = rows.withColumn(REASON, F.when(refused, F.col(OUTCOME))).drop(OUTCOME)
    return load(
        flagged, target, table_name=table_name, on_error="skip", reject_log=set_aside, run_id=run_id,
        step="narrowing", staging_path=f"{set_aside.rstrip('/')}-staging",
    )


def set_aside_rows(log: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of a log that :func:`load_narrowed` wrote, with their converted values and outcome."""
    return log.select(F.from_json("record", schema).alias("row"), F.col(REASON).alias(OUTCOME)).select("row.*", OUTCOME)
