"""High-water-mark incremental loading.

The mark is the greatest value of a column in the target, looked up once per
run and fixed before anything is written (a lazy plan over the target would
see the rows it appends).  New rows are those strictly greater than the mark,
so ties with the mark and NULLs are never loaded; a target without a mark
(empty, or only NULLs) takes every source row.  The filter is a typed
literal comparison that Spark pushes into the Parquet or JDBC scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.mapping import align_to, quoted
from lakeload.sinks.tables import ParquetTable


def high_water_mark(df: DataFrame, column: str, name: str = "most_recent_ord_date") -> DataFrame:
    """One row: the greatest non-NULL ``column`` (NULL when there is none)."""
    return df.agg(F.max(quoted(column)).alias(name))


def mark_text(df: DataFrame, column: str) -> str | None:
    """The mark as text, exact to the column's precision and free of time-zone shifts."""
    return df.agg(F.max(quoted(column)).cast(T.StringType())).first()[0]


def mark_literal(text: str, data_type: T.DataType) -> Column:
    """A literal of the column's own type for the mark's text."""
    return F.lit(text).cast(data_type)


def newer_than(df: DataFrame, column: str, mark: str | None) -> DataFrame:
    """Rows with ``column`` strictly greater than the mark; every row when there is no mark."""
    if mark is None:
        return df
    return df.where(quoted(column) > mark_literal(mark, df.schema[column].dataType))


@dataclass
class IncrementalResult:
    mark: Any
    rows_added: int
    new_mark: Any = None


def incremental_load(
    source: DataFrame,
    target: ParquetTable,
    column: str,
    columns: Sequence[str] | None = None,
    mark: str | None | object = ...,
) -> IncrementalResult:
    """Append the source rows newer than the target's mark.

    ``columns`` are the source columns copied (all shared columns by
    default); the rest of the target's columns are NULL.  The mark is
    looked up in the target unless the caller, as the only writer, passes
    the mark it already knows.  Returns the mark used, the number of rows
    appended and the mark after the append.  Both are observed on the very rows
    that the one write takes, so they hold even if the source grows meanwhile.
    """
    if mark is ...:
        mark = mark_text(target.read(), column)
    new = newer_than(source, column, mark)
    if columns is not None:
        new = new.select(*[quoted(c) for c in columns])
    aligned = align_to(new, target.schema)
    written = Observation()
    target.append(
        aligned.observe(written, F.count(F.lit(1)).alias("rows"), F.max(quoted(column)).cast(T.StringType()).alias("top"))
    )
    stats = written.get
    top = stats["top"]
    after = mark if top is None else (top if mark is None else max_text(mark, top, source.schema[column].dataType))
    return IncrementalResult(mark, int(stats["rows"]), after)


def _value(text: str, data_type: T.DataType):
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return dt.datetime.fromisoformat(text)
    if isinstance(data_type, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(data_type, (T.DecimalType, T.FloatType, T.DoubleType)):
        return Decimal(text)
    return text


def max_text(a: str, b: str, data_type: T.DataType) -> str:
    """The greater of two mark texts, compared as values of ``data_type``."""
    return a if _value(a, data_type) >= _value(b, data_type) else b
