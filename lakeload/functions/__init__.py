"""Column functions: conversions from landed text to typed values."""

from lakeload.functions.casts import (
    convert,
    to_boolean,
    to_date,
    to_decimal,
    to_double,
    to_int,
    to_long,
    truncate_to_millis,
    with_load_date,
)

__all__ = [
    "convert",
    "to_boolean",
    "to_date",
    "to_decimal",
    "to_double",
    "to_int",
    "to_long",
    "truncate_to_millis",
    "with_load_date",
]
