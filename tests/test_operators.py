"""Skew-safe operators agree with brute force on small rows built by the test."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeload.operators.dedupe import merge_latest, pick_per_key
from lakeload.operators.sequences import with_global_position, with_prior_max
from lakeload.operators.topk import dense_rank_desc, top_k_per_group


def _rows(n, seed=7):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows; ids repeat.
    return [(rnd.choice(["hot"] * 3 + ["a", "b", "c", None]), rnd.randint(0, 40), rnd.randint(0, 1000)) for _ in range(n)]


def test_global_position_matches_sorting(spark):
    rows = [(i, v) for i, v in enumerate(random.Random(1).sample(range(10000), 500))]
    df = spark.createDataFrame(rows, "i int, v int")
    got = {r["v"]: r["position"] for r in with_global_position(df, [F.col("v")], num_slices=7).collect()}
    assert got == {v: p for p, v in enumerate(sorted(v for _, v in rows), start=1)}


def test_prior_max_is_strictly_earlier(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, "k string, id int, v int")
    got = sorted((r["id"], r["v"], r["prior"]) for r in with_prior_max(df, "id", "v", "prior", num_slices=5).collect())
    want = sorted((i, v, max((w for _, j, w in rows if j < i), default=None)) for _, i, v in rows)
    assert got == want


def test_pick_per_key_keeps_greatest_ordering(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "k string, id int, v int")
    got = sorted((r["k"] or "", r["id"], r["v"]) for r in pick_per_key(df, ["k"], ["id", "v"]).collect())
    best = {}
    for k, i, v in rows:
        best[k] = max(best.get(k, (i, v)), (i, v))
    assert got == sorted((k or "", i, v) for k, (i, v) in best.items())


def test_merge_latest_is_idempotent(spark):
    cur = spark.createDataFrame([("a", 1, "old"), ("b", 1, "keep")], "k string, t int, val string")
    chg = spark.createDataFrame([("a", 2, "new"), ("c", 1, "ins")], "k string, t int, val string")
    once = merge_latest(cur, chg, ["k"], ["t"])
    twice = merge_latest(once, chg, ["k"], ["t"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("a", 2, "new"), ("b", 1, "keep"), ("c", 1, "ins")]


def test_top_k_matches_window(spark):
    rows = [(k or "none", i, v) for k, i, v in _rows(500)]
    df = spark.createDataFrame(rows, "k string, id int, v int").dropDuplicates(["k", "v", "id"])
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sorted(map(tuple, top_k_per_group(df, ["k"], order, 5, salt_buckets=4).select("k", "rank", "id", "v").collect()))
    brute = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order))).where("rank <= 5")
    assert got == sorted(map(tuple, brute.select("k", "rank", "id", "v").collect()))


def test_dense_rank_of_counts(spark):
    df = spark.createDataFrame([("x", 5), ("y", 3), ("z", 5), ("w", 1)], "r string, n long")
    got = {r["r"]: r["rank"] for r in dense_rank_desc(df, "n").collect()}
    assert got == {"x": 1, "z": 1, "y": 2, "w": 3}
