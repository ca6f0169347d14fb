"""Text conversions give the same answer with ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeload.functions.casts import to_boolean, to_date, to_decimal, to_double, to_int, to_long

CASES = [
    (to_boolean, ["Yes", "Y", "1", "true", " yes "], True),
    (to_boolean, ["No", "n", "0", "F"], False),
    (to_boolean, ["2", "on", "", "unknown", None], None),
    (lambda c: to_int(c), ["12", " 12 ", "12.0", "12."], 12),
    (lambda c: to_int(c), ["12.7"], 12),
    (lambda c: to_int(c), ["-12.7"], -12),
    (lambda c: to_int(c), [".5", "-.5", "0"], 0),
    (lambda c: to_int(c), ["1e2", "", " ", "1,000", "2147483648", "n/a", "."], None),
    (lambda c: to_decimal(c, 10, 2), ["1.005"], Decimal("1.01")),
    (lambda c: to_decimal(c, 10, 2), ["-1.005"], Decimal("-1.01")),
    (lambda c: to_decimal(c, 10, 2), ["1e2", " 100 "], Decimal("100.00")),
    (lambda c: to_decimal(c, 10, 2), ["", " ", "$5", "99999999.995", "1,234.50"], None),
    (lambda c: to_decimal(c, 5, 2), ["1000"], None),
    (lambda c: to_decimal(c, 10, 6), ["-118.2727835"], Decimal("-118.272784")),
    (to_date, ["2025-03-04 10:00:00", "2025-03-04", "2025-03-04T10:00"], dt.date(2025, 3, 4)),
    (to_date, ["3/4/2025", "2025-02-30", "", "2025-03-04x"], None),
    (to_double, ["1e3"], 1000.0),
    (to_double, ["1,5", "NaN", "Infinity", "1d"], None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("fn,inputs,expected", CASES)
def test_conversion(spark, ansi, fn, inputs, expected):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v,) for v in inputs], "s string")
        got = [r[0] for r in df.select(fn(F.col("s"))).collect()]
        assert got == [expected] * len(inputs), list(zip(inputs, got))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_long_ids(spark):
    df = spark.createDataFrame([(" 12 ",), ("-7",), ("1.5",), ("ORD-1",), ("9223372036854775808",)], "s string")
    assert [r[0] for r in df.select(to_long("s")).collect()] == [12, -7, None, None, None]
