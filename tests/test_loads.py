"""Load rules on small tables built by each test, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import ColumnSpec, TableContract, apply_defaults
from lakeload.operators.incremental import incremental_load, newer_than
from lakeload.operators.mapping import HeaderCollision, MissingColumn, apply_mapping, ColumnMapping, normalize_headers
from lakeload.operators.quality import LoadRejected, beyond, flag_rejects, load, null_in, too_long
from lakeload.sinks.files import read_rejects
from lakeload.sinks.tables import ParquetTable

ORDERS = "order_id bigint, customer_id bigint, product_id int, quantity int, order_date timestamp_ntz"
T0 = dt.datetime(2025, 1, 1, 12, 0, 0, 123000)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_empty_target_takes_every_row(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path / "t")).create(_orders(spark, []).schema)
    src = _orders(spark, [(1, 1, 1, 1, T0), (2, None, None, None, None), (2, None, None, None, None)])
    assert incremental_load(src, target, "order_date", ["order_id", "customer_id", "quantity", "order_date"]).rows_added == 3
    assert sorted(r["order_id"] for r in target.read().collect()) == [1, 2, 2]
    assert target.read().where(F.col("product_id").isNotNull()).count() == 0


def test_ties_earlier_and_null_dates_are_not_loaded_and_rerun_adds_nothing(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path / "t")).create(_orders(spark, []).schema)
    target.append(_orders(spark, [(1, 1, 1, 1, T0)]))
    later = T0 + dt.timedelta(microseconds=1000)
    src = _orders(spark, [(2, 1, 1, 1, T0), (3, 1, 1, 1, T0 - dt.timedelta(days=3)), (4, 1, 1, 1, None), (5, 1, 1, 1, later)])
    first = incremental_load(src, target, "order_date")
    assert first.rows_added == 1 and first.mark.startswith("2025-01-01 12:00:00.123")
    assert incremental_load(src, target, "order_date").rows_added == 0
    assert sorted(r["order_id"] for r in target.read().collect()) == [1, 5]


def test_mark_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "src")
    _orders(spark, [(1, 1, 1, 1, T0)]).write.parquet(path)
    plan = newer_than(spark.read.parquet(path), "order_date", "2025-01-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date," in plan


CONTRACT = TableContract(
    "t",
    (
        ColumnSpec("id", "varchar", max_length=5, nullable=False, primary_key=True),
        ColumnSpec("qty", "number", precision=5, scale=0),
        ColumnSpec("wb", "varchar", max_length=100),
        ColumnSpec("rn", "int"),
    ),
)


def _flag(spark, rows, existing=None):
    df = spark.createDataFrame(rows, "id string, qty long, wb string, rn int")
    checks = [("not_null", null_in(["id"])), ("too_long", too_long(CONTRACT, ["id"])), ("out_of_range", beyond("qty", 99999))]
    return flag_rejects(df, ["id"], checks, existing=existing, order_by=["wb", "rn"], keep="last")


def test_reasons_in_order(spark):
    existing = spark.createDataFrame([("old",)], "id string")
    rows = [
        (None, 1, "a", 1),        # no key
        ("abcde", 1, "a", 2),     # exactly the width
        ("abcdef", 1, "a", 3),    # one character over
        ("q", 99999, "a", 4),     # largest quantity that fits
        ("r", 100000, "a", 5),    # one over
        ("old", 1, "a", 6),       # already loaded
        ("dup", 1, "a", 7),       # repeated: the later row survives
        ("dup", 1, "b", 1),
        ("Dup ", 1, "a", 8),      # case and spaces count
    ]
    got = {(r["wb"], r["rn"]): r["reason"] for r in _flag(spark, rows, existing).collect()}
    assert got == {
        ("a", 1): "not_null", ("a", 2): None, ("a", 3): "too_long", ("a", 4): None, ("a", 5): "out_of_range",
        ("a", 6): "in_target", ("a", 7): "repeated", ("b", 1): None, ("a", 8): None,
    }


def test_survivor_does_not_depend_on_partitioning(spark):
    rows = [("k", 1, f"w{i % 7}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, qty long, wb string, rn int")
    for n in (1, 3, 11):
        flagged = flag_rejects(df.repartition(n), ["id"], order_by=["wb", "rn"], keep="last")
        assert [(r["wb"], r["rn"]) for r in flagged.where(F.col("reason").isNull()).collect()] == [("w6", 55)]


def test_strict_load_writes_nothing_and_counts_reasons(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path / "t")).create(T.StructType([T.StructField("id", T.StringType()), T.StructField("qty", T.LongType())]))
    flagged = _flag(spark, [("a", 1, "x", 1), ("abcdefg", 1, "x", 2), (None, 1, "x", 3)])
    with pytest.raises(LoadRejected) as err:
        load(flagged, target, table_name="t", on_error="fail", columns=["id", "qty"])
    assert err.value.counts == {"not_null": 1, "too_long": 1}
    assert target.read().count() == 0


def test_lenient_load_accepted_plus_rejected_is_input(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path / "t")).create(T.StructType([T.StructField("id", T.StringType()), T.StructField("qty", T.LongType())]))
    flagged = _flag(spark, [("a", 1, "x", 1), ("abcdefg", 1, "x", 2), ("a", 1, "y", 1)])
    result = load(flagged, target, table_name="t", on_error="skip", columns=["id", "qty"], reject_log=str(tmp_path / "rej"), run_id="r1", step="s", lineage=["wb", "rn"])
    assert (result.rows_accepted, result.rows_rejected, result.rows_read) == (1, 2, 3)
    assert target.read().count() == 1
    log = read_rejects(spark, str(tmp_path / "rej"), "wb string, rn int")
    assert sorted(r["reason"] for r in log.collect()) == ["repeated", "too_long"]
    assert set(log.columns) >= {"run_id", "step", "reason", "wb", "rn", "record"}


def test_defaults_fill_absent_columns_only(spark):
    contract = TableContract("t", (ColumnSpec("id", "varchar"), ColumnSpec("LoadDate", "datetime", default_value="current time")))
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    absent = apply_defaults(spark.createDataFrame([("a",)], "id string"), contract, at).collect()
    present = apply_defaults(spark.createDataFrame([("a", None)], "id string, LoadDate timestamp"), contract, at).collect()
    assert absent[0]["LoadDate"] is not None and present[0]["LoadDate"] is None


def test_header_rules(spark):
    with pytest.raises(HeaderCollision):
        normalize_headers(spark.createDataFrame([("x", "y")], "`a b` string, a_b string"))
    with pytest.raises(MissingColumn, match="total_amount_usd"):
        apply_mapping(spark.createDataFrame([("1",)], "order_id string"), [ColumnMapping("total_amount_usd", "T", T.DoubleType())])


def test_table_replace_is_a_new_version(spark, tmp_path):
    t = ParquetTable(spark, str(tmp_path / "t")).create(T.StructType([T.StructField("a", T.IntegerType())]))
    t.append(spark.createDataFrame([(1,)], "a int"))
    assert t.replace(spark.createDataFrame([(2,), (3,)], "a int")) == 1
    assert sorted(r["a"] for r in t.read().collect()) == [2, 3]
    t.append(spark.createDataFrame([(4,)], "a int"))
    assert sorted(r["a"] for r in t.read().collect()) == [2, 3, 4]


def test_typed_tables_are_created_once_and_take_appends(spark, tmp_path):
    from lakeload.contracts import create_table
    from lakeload.sinks.tables import append_to_catalog

    contract = TableContract(
        "ns_test.items",
        (ColumnSpec("id", "number", precision=38, scale=0, nullable=False, primary_key=True), ColumnSpec("qty", "number", precision=5, scale=0)),
    )
    create_table(spark, contract, str(tmp_path / "items"))
    create_table(spark, contract, str(tmp_path / "other"))
    assert [f.dataType.simpleString() for f in spark.table("ns_test.items").schema.fields] == ["bigint", "decimal(5,0)"]
    append_to_catalog(spark.createDataFrame([(3, 1)], "qty int, id long").selectExpr("CAST(qty AS DECIMAL(5,0)) AS qty", "id"), "ns_test.items")
    assert [tuple(r) for r in spark.table("ns_test.items").collect()] == [(1, 3)]


def test_ties_in_the_ordering_leave_one_survivor(spark):
    df = spark.createDataFrame([("k", "w", 1, "x"), ("k", "w", 1, "y"), ("k", None, None, "z")], "id string, wb string, rn int, v string")
    flagged = flag_rejects(df, ["id"], order_by=["wb", "rn"], keep="last").collect()
    assert sorted((r["v"], r["reason"]) for r in flagged) == [("x", "repeated"), ("y", None), ("z", "repeated")]


def test_compaction_keeps_rows_and_writes_fewer_files(spark, tmp_path):
    t = ParquetTable(spark, str(tmp_path / "t")).create(T.StructType([T.StructField("a", T.IntegerType())]))
    for i in range(4):
        t.append(spark.createDataFrame([(i,), (i + 10,)], "a int").repartition(2))
    before = sorted(r["a"] for r in t.read().collect())
    version = t.compact(1)
    assert sorted(r["a"] for r in t.read().collect()) == before
    assert len(list((tmp_path / "t" / f"v{version:05d}").glob("*/part-*.parquet"))) == 1
