"""Files delivered again, loads of a schedule and histories, on small deliveries that the tests make up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import ColumnSpec, TableContract
from lakeload.operators.mapping import ColumnMapping
from lakeload.operators.quality import REASON
from lakeload.plans import landed_files
from lakeload.plans.multi_source import customers_upsert

CONTRACT = TableContract("wh.items", (ColumnSpec("ID", "bigint", nullable=False, primary_key=True), ColumnSpec("NAME", "varchar")))
MAPPINGS = [ColumnMapping("id", "ID", T.LongType()), ColumnMapping("name", "NAME", T.StringType())]
START = dt.datetime(2025, 3, 5, 23, 55)


def landed(spark, *deliveries):
    """Lines of deliveries: file, minutes after the start, then (id, name) of each line."""
    rows = [(f, START + dt.timedelta(minutes=at), n, *line) for f, at, *lines in deliveries for n, line in enumerate(lines, 2)]
    return spark.createDataFrame(rows, "src_file string, landed_at timestamp_ntz, line_no int, id string, name string")


@pytest.fixture()
def table(spark, tmp_path):
    return landed_files.lines_in_force(spark, str(tmp_path / "items"), CONTRACT, buckets=8)


def loaded(table):
    return {r.ID: r.NAME for r in table.read().where(F.col(REASON).isNull()).collect()}


def test_a_new_delivery_replaces_what_the_file_loaded(spark, table):
    first = landed(spark, ("a", 0, ("1", "a1"), ("2", "a2"), ("x", "bad"), (None, "none")), ("b", 5, ("2", "b2"), ("3", "b3")))
    landed_files.replace_files(table, first, MAPPINGS, CONTRACT)
    assert loaded(table) == {1: "a1", 2: "a2", 3: "b3"}
    # The corrected file drops 2, which then comes from the other file, and takes 3 back, since it landed first.
    landed_files.replace_files(table, landed(spark, ("a", 60, ("1", "new"), ("3", "a3"))), MAPPINGS, CONTRACT)
    assert loaded(table) == {1: "new", 2: "b2", 3: "a3"}
    rejects = table.read().where(F.col(REASON).isNotNull()).collect()
    assert [(r.src_file, r.ID, r[REASON]) for r in rejects] == [("b", 3, "repeated")]


def test_the_same_delivery_again_changes_nothing(spark, table):
    files = [("a", 0, ("1", "x"), ("1", "y"), ("z", None)), ("b", 0, ("1", "z"), ("5", "v"))]
    landed_files.replace_files(table, landed(spark, *files), MAPPINGS, CONTRACT)
    before = sorted(map(str, table.read().collect()))
    landed_files.replace_files(table, landed(spark, ("a", 90, *files[0][2:])), MAPPINGS, CONTRACT)
    assert sorted(map(str, table.read().collect())) == before
    # Of two deliveries that arrive together the later one counts.
    landed_files.replace_files(table, landed(spark, ("b", 95, ("6", "old")), ("b", 99, ("7", "new"))), MAPPINGS, CONTRACT)
    assert loaded(table) == {1: "x", 7: "new"}


def test_load_times_include_their_own_minute(spark):
    cases = {"05 23:55:00": "05 23:55:00", "05 23:55:00.000001": "06 00:10:00", "06 00:09:59.999999": "06 00:10:00", "06 12:26:01": "06 12:40:00"}
    rows = spark.createDataFrame([(f"2025-03-{a}", f"2025-03-{b}") for a, b in cases.items()], "landed string, due string")
    due = landed_files.load_time(F.col("landed").cast("timestamp_ntz"))
    assert rows.where(due != F.col("due").cast("timestamp_ntz")).count() == 0


def test_current_versions_are_the_latest_details(spark, sf001):
    history = landed_files.customers_history(spark, sf001)
    current = history.where("is_current").drop("valid_from", "valid_to", "is_current")
    upserted = customers_upsert(spark, sf001)
    assert current.exceptAll(upserted).isEmpty() and upserted.exceptAll(current).isEmpty()


def test_history_opens_and_closes_versions(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = landed_files.history_table(spark, str(tmp_path / "h"), schema, ["k"], buckets=4)
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    states = [[(1, "a", at(0)), (2, None, at(0))], [(1, "a", at(1))], [(1, "b", at(2)), (2, None, at(2))], [(1, "a", at(3)), (2, "x", at(3))]]
    for some in [*states, states[-1]]:
        landed_files.extend_history(table, spark.createDataFrame(some, "k long, v string, seen timestamp_ntz"), "seen")
    found = sorted(map(tuple, table.read().collect()), key=lambda r: (r[0], r[2]))
    assert found == [
        (1, "a", at(0), at(2), False), (1, "b", at(2), at(3), False), (1, "a", at(3), None, True),
        (2, None, at(0), at(3), False), (2, "x", at(3), None, True),
    ]
