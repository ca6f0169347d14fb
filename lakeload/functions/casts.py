"""Conversions from landed text to typed values.

Every conversion here gives NULL for text it cannot read, whatever the
session's ANSI setting: the pattern of acceptable text is checked first and
only then is the text cast with ``try_cast``.  All of them are built-in
column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words read as boolean true and false, compared after trimming and lower-casing.
TRUE_WORDS = ("yes", "y", "true", "t", "1")
FALSE_WORDS = ("no", "n", "false", "f", "0")

# A plain or exponent numeral such as 12, -1.5, .5, 12. or 1e3.
NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# An optional sign, digits, and an optional fraction: read as its integer part.
INTEGER_WITH_FRACTION = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# An optional sign and digits only.
WHOLE_NUMBER = r"^[+-]?\d+\z"
# An ISO date, optionally followed by a time of day.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column) -> Column:
    """Text without the white space around it: spaces, tabs and line breaks."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def to_boolean(c: Column | str) -> Column:
    """Yes/y/true/t/1 and no/n/false/f/0 in any case, surrounding white space ignored."""
    t = F.lower(trimmed(_col(c)))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast(T.BooleanType()))
    )


def to_int(c: Column | str, data_type: str = "int") -> Column:
    """Integer part of a trimmed numeral without exponent: '12.7' is 12, '.5' is 0."""
    t = trimmed(_col(c))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    whole = F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, digits))
    return F.when(t.rlike(INTEGER_WITH_FRACTION), whole.try_cast(data_type))


def to_long(c: Column | str) -> Column:
    """A trimmed optional sign and digits within 64 bits; anything else is NULL."""
    t = trimmed(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(T.LongType()))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """A trimmed numeral rounded half away from zero to ``scale`` places.

    NULL when the text is not a numeral or the value needs more than
    ``precision - scale`` integer digits.
    """
    t = trimmed(_col(c))
    return F.when(t.rlike(NUMERAL), t.try_cast(T.DecimalType(precision, scale)))


def to_double(c: Column | str) -> Column:
    """A trimmed plain or exponent numeral; no thousands separators or currency signs."""
    t = trimmed(_col(c))
    return F.when(t.rlike(NUMERAL), t.try_cast(T.DoubleType()))


def to_date(c: Column | str, fmt: str | None = None) -> Column:
    """An ISO ``yyyy-MM-dd`` date, optionally followed by a time, as a date.

    Impossible dates such as 2024-02-30 give NULL.  With ``fmt`` the text is
    parsed with that pattern instead.
    """
    t = trimmed(_col(c))
    if fmt is not None:
        return F.try_to_timestamp(t, F.lit(fmt)).cast(T.DateType())
    return F.when(t.rlike(ISO_DATE_TIME), F.substring(t, 1, 10).try_cast(T.DateType()))


def truncate_to_millis(c: Column | str) -> Column:
    """A timestamp back to its whole millisecond, with or without a time zone as before."""
    beyond = F.extract(F.lit("SECOND"), _col(c)) * 1000 % 1 / 1000
    return _col(c) - F.make_dt_interval(secs=beyond.cast(T.DecimalType(18, 6)))


def truncate_to_int(c: Column | str) -> Column:
    """The integer part of a number as a 32-bit integer; NULL if it is out of range, infinite or not a number."""
    return _col(c).try_cast(T.IntegerType())


def convert(c: Column | str, data_type: T.DataType) -> Column:
    """Convert text to ``data_type`` with the rules above; other values use ``try_cast``."""
    col = _col(c)
    if isinstance(data_type, T.StringType):
        return col.cast(T.StringType())
    if isinstance(data_type, T.BooleanType):
        return to_boolean(col)
    if isinstance(data_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return to_int(col, data_type.simpleString())
    if isinstance(data_type, T.LongType):
        return to_long(col)
    if isinstance(data_type, T.DecimalType):
        if data_type.scale == 0:
            return F.when(trimmed(col).rlike(WHOLE_NUMBER), trimmed(col).try_cast(data_type))
        return to_decimal(col, data_type.precision, data_type.scale)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return to_double(col).cast(data_type)
    if isinstance(data_type, T.DateType):
        return to_date(col)
    return col.try_cast(data_type)


def with_load_date(df: DataFrame, at: _dt.datetime | None = None, name: str = "LoadDate") -> DataFrame:
    """Append one load timestamp for every row of a write.

    A given ``at`` is used as it is; otherwise the query's current time, which
    Spark fixes once per query.
    """
    value = F.lit(at).cast(T.TimestampType()) if at is not None else F.current_timestamp()
    return df.withColumn(name, value)
