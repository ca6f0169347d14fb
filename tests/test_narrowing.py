"""Conversions to narrower types: exact, truncated and misfit values, and a text beside white space or without characters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.functions.casts import truncate_to_int, truncate_to_millis
from lakeload.operators.narrowing import load_narrowed, narrowed, set_aside_rows
from lakeload.plans.churn_checks import decimal_overflows
from lakeload.sinks.files import folder_name, from_folder_name, read_rejects, same_rows, write_clustered
from lakeload.sinks.tables import ParquetTable


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


NUMBERS = {
    None: (None, "exact"), 3.0: (3, "exact"), -0.0: (0, "exact"), 3.9: (3, "truncated"), -3.9: (-3, "truncated"),
    2147483647.5: (2147483647, "truncated"), -2147483648.5: (-2147483648, "truncated"), 2147483648.0: (None, "misfit"),
    float("inf"): (None, "misfit"), float("nan"): (None, "misfit"),
}


def test_numbers(spark, ansi):
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(NUMBERS)], "i int, v double, outcome string")
    found = narrowed(rows, {"v": truncate_to_int}).orderBy("i").collect()
    assert [(r.v, r.outcome) for r in found] == list(NUMBERS.values())


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_times_go_back_to_their_millisecond(spark, ansi, kind):
    cases = {"2025-03-30 02:30:00.123456": ".123", "1960-01-01 00:00:00.000999": "", "2025-01-01 00:00:59.999": ".999"}
    rows = spark.createDataFrame([(t, t.split(".")[0] + end) for t, end in cases.items()], "t string, want string")
    found = narrowed(rows.select(F.col("t").cast(kind), F.col("want").cast(kind)), {"t": truncate_to_millis})
    assert dict(found.dtypes)["t"] == kind and found.where("t = want").count() == 3
    assert sorted(r.outcome for r in found.collect()) == ["exact", "truncated", "truncated"]


def test_loads_with_truncation_allowed_and_refused(spark, tmp_path):
    at = dt.datetime(2025, 1, 1, 0, 0, 0, 1500)
    rows = narrowed(spark.createDataFrame([(1, at, 1.0), (2, at, 9e99), (3, None, 7.0)], "i long, t timestamp_ntz, v double"), {"t": truncate_to_millis, "v": truncate_to_int})
    for allow, loaded in ((True, {1, 3}), (False, {3})):
        target = ParquetTable(spark, f"{tmp_path}/{allow}").create(rows.drop("outcome").schema)
        load_narrowed(rows, target, "t", allow_truncation=allow, set_aside=f"{tmp_path}/{allow}-aside")
        assert {r.i for r in target.read().collect()} == loaded
    aside = set_aside_rows(read_rejects(spark, f"{tmp_path}/False-aside"), target.schema)
    assert sorted(map(tuple, aside.collect())) == [(1, at.replace(microsecond=1000), 1, "truncated"), (2, at.replace(microsecond=1000), None, "misfit")]


def test_wide_numbers_beside_white_space(spark):
    texts = spark.createDataFrame([("\t1000\n",), (" 999 ",), ("1000 x",)], "t string")
    assert [r[0] for r in texts.where(decimal_overflows(F.col("t"), 5, 2)).collect()] == ["\t1000\n"]


def test_folders_tell_empty_text_from_none(spark, tmp_path):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "Yes"), (4, "a/b=c")], "i int, kind string")
    write_clustered(rows.withColumn("kind", folder_name("kind")), str(tmp_path / "t"), ["i"], partition_by=["kind"])
    back = spark.read.schema(rows.schema).parquet(str(tmp_path / "t"))
    assert same_rows(rows, back.withColumn("kind", from_folder_name("kind")))
