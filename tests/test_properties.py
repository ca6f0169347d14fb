"""Properties of the load rules over generated small tables."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.contracts import ColumnSpec, TableContract
from lakeload.operators.incremental import incremental_load
from lakeload.operators.quality import flag_rejects, null_in, too_long
from lakeload.sinks.tables import ParquetTable

CONTRACT = TableContract("t", (ColumnSpec("id", "varchar", max_length=3, nullable=False, primary_key=True),))
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "ab", "abcd", "A ", "zz"]))
rows = st.lists(st.tuples(keys, st.sampled_from(["w1", "w2", "w3"])), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(rows=rows, existing=st.sets(st.sampled_from(["a", "zz", "q"]), max_size=3), parts=st.integers(1, 5))
def test_every_row_is_accepted_or_rejected_once(spark, rows, existing, parts):
    data = [(k, w, i) for i, (k, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, wb string, rn int").repartition(parts)
    target = spark.createDataFrame([(k,) for k in existing], "id string")
    checks = [("not_null", null_in(["id"])), ("too_long", too_long(CONTRACT, ["id"]))]
    flagged = flag_rejects(df, ["id"], checks, existing=target, order_by=["wb", "rn"], keep="last").collect()
    assert len(flagged) == len(data)
    accepted = [r["id"] for r in flagged if r["reason"] is None]
    assert len(accepted) == len(set(accepted))
    assert not set(accepted) & existing
    want = {k for k, _ in rows if k is not None and len(k) <= 3 and k not in existing}
    assert set(accepted) == want
    survivors = {r["id"]: (r["wb"], r["rn"]) for r in flagged if r["reason"] is None}
    for k, best in survivors.items():
        assert best == max((w, i) for kk, w, i in data if kk == k)


dates = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 1, 3)))


@settings(max_examples=8, deadline=None)
@given(seed=st.lists(dates, max_size=6), source=st.lists(dates, min_size=1, max_size=12))
def test_second_incremental_run_adds_nothing(spark, tmp_path_factory, seed, source):
    schema = "order_id bigint, order_date timestamp_ntz"
    target = ParquetTable(spark, str(tmp_path_factory.mktemp("t") / "t")).create(spark.createDataFrame([], schema).schema)
    if seed:
        target.append(spark.createDataFrame([(i, d) for i, d in enumerate(seed)], schema))
    src = spark.createDataFrame([(100 + i, d) for i, d in enumerate(source)], schema)
    mark = max((d for d in seed if d is not None), default=None)
    first = incremental_load(src, target, "order_date")
    expected = sum(1 for d in source if mark is None or (d is not None and d > mark))
    assert first.rows_added == expected
    assert target.read().where(F.col("order_id") >= 100).count() == expected
    second = incremental_load(src, target, "order_date")
    loaded = [d for d in source if mark is None or (d is not None and d > mark)]
    if any(d is not None for d in seed + loaded):
        assert second.rows_added == 0
