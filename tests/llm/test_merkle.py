"""The manifest against a tree built level by level in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lakeload.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf the digests before and after its node on every level."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    steps[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, below = [digest("".join(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 100, None: 1, "": 2, "é": 9, "b": 10}, {str(i): i % 4 + 1 for i in range(30)}])
def test_witnesses_equal_a_tree_in_memory(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    # A column named like one of the operator's own; the ids of each group begin with null.
    rows = [(g, None if i == 0 else i, digest(f"{g}{i}"), "x") for g, n in sizes.items() for i in range(n)]
    records = spark.createDataFrame(rows, "source string, id long, leaf string, place string").repartition(3)
    found = {(r.source, r.id): r for r in merkle.with_witnesses(records, "leaf", "source", "id").collect()}
    assert len(found) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([digest(f"{g}{i}") for i in range(sizes[g])]) for g in groups}
    root, last = tree([trees[g][0] for g in groups])
    for g, upper in zip(groups, last):
        for i, steps in enumerate(trees[g][1]):
            r = found[g, i or None]
            assert (r.group_root, r.root, r.place) == (trees[g][0], root, "x")
            assert [tuple(s) for s in r.witness] == steps + upper


def test_changed_records_do_not_lead_to_the_root(spark):
    texts = [None, "", "é\n", "same", "same", "x" * 100_000]
    table = spark.createDataFrame([("g", i, t) for i, t in enumerate(texts)] * 2, "source string, id long, text string")
    records = table.withColumn("leaf", merkle.record_digest("id", "text"))
    found = merkle.with_witnesses(records, "leaf", "source", "id")
    after = merkle.record_digest("id", F.replace("text", F.lit("\n"), F.lit("")))
    checked = found.withColumn("same", merkle.folded(after, F.col("witness")) == F.col("root")).collect()
    assert len(checked) == 12 and all(r.same == (r.text != "é\n") for r in checked)
    assert {r.leaf for r in checked if r.id == 2} == {digest("1:23:é\n")} and {r.leaf for r in checked if r.id == 0} == {digest("1:0-")}


def test_manifest_of_nothing(spark):
    records = spark.createDataFrame([], "source string, id long, leaf string")
    assert merkle.with_witnesses(records, "leaf", "source", "id").count() == 0
