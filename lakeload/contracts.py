"""Table contracts: declared columns, widths, keys and defaults of target tables.

A contract comes from a declaration table with one row per column
(``table_name, position, column_name, data_type, max_length,
numeric_precision, numeric_scale, nullable, primary_key, references_table,
references_column, default_value``).  The declaration is metadata of fixed
size, so it is read to the driver once.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The default_value text that means "the current time".
CURRENT_TIME = "current time"
# Precision of a decimal declared without one (Spark's default decimal precision),
# and of a number declared without one (the widest integer number).
DEFAULT_DECIMAL_PRECISION = 10
DEFAULT_NUMBER_PRECISION = 38


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    max_length: int | None = None
    precision: int | None = None
    scale: int | None = None
    nullable: bool = True
    primary_key: bool = False
    references_table: str | None = None
    references_column: str | None = None
    default_value: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        t = self.data_type.lower()
        if t in ("varchar", "nvarchar", "char", "text", "string"):
            return T.StringType()
        if t == "bit":
            return T.BooleanType()
        if t == "int":
            return T.IntegerType()
        if t == "bigint":
            return T.LongType()
        if t == "decimal":
            return T.DecimalType(self.precision or DEFAULT_DECIMAL_PRECISION, self.scale or 0)
        if t == "number":
            p, s = self.precision or DEFAULT_NUMBER_PRECISION, self.scale or 0
            if s == 0 and p > 18:
                return T.LongType()
            return T.DecimalType(p, s)
        if t in ("float", "double", "real"):
            return T.DoubleType()
        if t == "date":
            return T.DateType()
        if t == "datetime":
            if self.default_value == CURRENT_TIME:
                return T.TimestampType()
            return T.TimestampNTZType()
        raise ValueError(f"unknown declared type {self.data_type!r} of column {self.name}")

    @property
    def is_text(self) -> bool:
        return isinstance(self.spark_type, T.StringType)


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def namespace(self) -> str | None:
        return self.name.split(".", 1)[0] if "." in self.name else None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, c.nullable) for c in self.columns])

    @property
    def key(self) -> list[str]:
        return [c.name for c in self.columns if c.primary_key]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def foreign_keys(self) -> list[tuple[str, str, str]]:
        """(column, parent table, parent column) for each declared reference."""
        return [(c.name, c.references_table, c.references_column) for c in self.columns if c.references_table]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def load_contracts(declarations: DataFrame) -> dict[str, TableContract]:
    """Read every table contract from a declaration table."""
    rows = sorted(declarations.collect(), key=lambda r: (r["table_name"], r["position"]))
    tables: dict[str, list[ColumnSpec]] = {}
    for r in rows:
        tables.setdefault(r["table_name"], []).append(
            ColumnSpec(
                name=r["column_name"],
                data_type=r["data_type"],
                max_length=r["max_length"],
                precision=r["numeric_precision"],
                scale=r["numeric_scale"],
                nullable=bool(r["nullable"]),
                primary_key=bool(r["primary_key"]),
                references_table=r["references_table"],
                references_column=r["references_column"],
                default_value=r["default_value"],
            )
        )
    return {name: TableContract(name, tuple(cols)) for name, cols in tables.items()}


def apply_defaults(df: DataFrame, contract: TableContract, at: _dt.datetime | None = None) -> DataFrame:
    """Give each contract column the input lacks its declared default, else NULL.

    Columns the input carries keep their values, NULLs included: a default
    only fills a column that the insert omits.  The result has the
    contract's columns in declared order.
    """
    present = set(df.columns)
    cols = []
    for c in contract.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.spark_type).alias(c.name))
        elif c.default_value == CURRENT_TIME:
            value = F.lit(at) if at is not None else F.current_timestamp()
            cols.append(value.cast(c.spark_type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return df.select(*cols)


def create_table(spark: SparkSession, contract: TableContract, location: str) -> None:
    """Create the contract's namespace if missing and an empty typed table.

    The table is an external Parquet table at ``location``.  Creating a table
    that already exists changes nothing.
    """
    if contract.namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{contract.namespace}`")
    if spark.catalog.tableExists(contract.name):
        return
    spark.catalog.createTable(contract.name, path=location, source="parquet", schema=contract.schema)


def describe_contract(contract: TableContract) -> list[tuple[str, int, str, str, bool]]:
    """(table, position, column, Spark type, nullable) for each declared column; only keys are sure to have a value."""
    return [
        (contract.name, i + 1, c.name, c.spark_type.simpleString(), not c.primary_key)
        for i, c in enumerate(contract.columns)
    ]
