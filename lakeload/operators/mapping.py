"""Column mapping: projection, renaming, header normalisation and typed mappings.

A mapping is an ordered list of (source column, sink column, sink type).
Applying it is a single ``select`` of converted, aliased columns, so Catalyst
collapses it with neighbouring projections and prunes the unused source
columns at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import TableContract
from lakeload.functions.casts import convert

# Type names a mapping table may use for its sink columns.
SINK_TYPE_NAMES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "double": T.DoubleType(),
    "datetime": T.TimestampType(),
    "date": T.DateType(),
}


class HeaderCollision(ValueError):
    """Two headers normalise to the same column name."""


class MissingColumn(KeyError):
    """A mapped source column is not in the input."""


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep an ordered subset of columns."""
    require_columns(df, columns)
    return df.select(*[quoted(c) for c in columns])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not in ``mapping`` stay."""
    return df.withColumnsRenamed(dict(mapping))


def staged_name(header: str) -> str:
    """A header text as a column name: every space becomes an underscore."""
    return header.replace(" ", "_")


def staged_names(headers: Iterable[str]) -> list[str]:
    """Normalised names of ``headers``; fails when two of them become equal."""
    names = [staged_name(h) for h in headers]
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise HeaderCollision(f"headers {list(headers)[seen[n]]!r} and {list(headers)[i]!r} both become {n!r}")
        seen[n] = i
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, values unchanged."""
    return df.toDF(*staged_names(df.columns))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise MissingColumn(f"column {c!r} is not in the input (columns: {df.columns})")


@dataclass(frozen=True)
class ColumnMapping:
    source: str
    sink: str
    data_type: T.DataType


def mappings_from_table(
    mappings: DataFrame | Sequence, flow: str, contract: TableContract | None = None
) -> list[ColumnMapping]:
    """Read one flow's ordered column list from a mapping table (a DataFrame, or
    its rows already collected, since the table is small and fixed).

    With a contract, the sink type is the declared type of the sink column,
    which is the authority on widths and precision; otherwise the mapping's
    own type name is used.
    """
    all_rows = mappings.collect() if isinstance(mappings, DataFrame) else mappings
    rows = sorted((r for r in all_rows if r["flow"] == flow), key=lambda r: r["position"])
    if not rows:
        raise KeyError(f"no column mapping for flow {flow!r}")
    out = []
    for r in rows:
        if contract is not None and r["sink_column"] in contract.column_names:
            dtype = contract.column(r["sink_column"]).spark_type
        else:
            dtype = SINK_TYPE_NAMES[r["sink_type"].lower()]
        out.append(ColumnMapping(r["source_column"], r["sink_column"], dtype))
    return out


def apply_mapping(df: DataFrame, mappings: Sequence[ColumnMapping], keep: Sequence[str] = ()) -> DataFrame:
    """Select, rename and convert by an explicit list; unlisted columns are dropped.

    ``keep`` names extra columns (such as lineage) carried through unchanged.
    """
    require_columns(df, [m.source for m in mappings])
    return df.select(
        *[convert(quoted(m.source), m.data_type).alias(m.sink) for m in mappings],
        *[quoted(c) for c in keep],
    )


def conversion_failed(mappings: Sequence[ColumnMapping]) -> Column:
    """True when some mapped source value is present but does not convert."""
    failed = F.lit(False)
    for m in mappings:
        if isinstance(m.data_type, T.StringType):
            continue
        src = quoted(m.source)
        failed = failed | (src.isNotNull() & convert(src, m.data_type).isNull())
    return failed


def align_to(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Match columns to a target by name, in the target's order.

    Target columns the input lacks get their default, else NULL; matched
    columns are converted to the target's type where it differs.
    """
    defaults = defaults or {}
    present = {c: c for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = quoted(f.name)
            cols.append((c if df.schema[f.name].dataType == f.dataType else c.try_cast(f.dataType)).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
