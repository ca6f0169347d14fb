"""A Merkle manifest of a dataset: one root for all records, and a witness for each.

A record's witness holds what stands beside it on its way to the root, so that
anyone with the record, its witness and the root can tell whether it was changed.

Records are appended to their group's tree in order, and witnesses grow with
it: a subtree that waits for siblings keeps the unfinished witnesses of its
leaves, and each time its run is completed they are all extended by one step.
Trees are cut into aligned blocks, each appended to by one task.  The roots of
the blocks are appended to the next tier of blocks in the same way, and so on up
to the group's root; the roots of all groups are then the leaves of one last tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.session import run_folder, shared_root

#: Nodes that become one node of the next level.
RUN = 3
#: Levels of the tree that one block covers.
BLOCK_LEVELS = 7
BLOCK = RUN**BLOCK_LEVELS
_STEPS = "array<struct<before:string,after:string>>"


class OpenTree:
    """The subtrees that still wait for siblings, and the witness so far of every leaf appended."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.waiting: list[list[tuple[str, int]]] = [[]]  # for each level: digest, first leaf below

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append((digest, first))
        if len(self.waiting[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        digests, firsts = [d for d, _ in run], [first for _, first in run]
        for i, (start, end) in enumerate(zip(firsts, [*firsts[1:], len(self.witnesses)])):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in self.witnesses[start:end]:
                witness.append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), firsts[0])

    def close(self, levels: int) -> str:
        """Complete the runs that stay short, and return the root ``levels`` above the leaves."""
        for level in range(levels):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[levels][0][0]


def _levels(nodes: int) -> int:
    """Levels of a block in a tree of ``nodes`` nodes."""
    return next((k for k in range(BLOCK_LEVELS) if RUN**k >= nodes), BLOCK_LEVELS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows before every one whose ``first`` is true."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cuts = np.flatnonzero(batch["first"].to_numpy(zero_copy_only=False)).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start in cuts and held:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
    found: list[dict] = []
    for block in _blocks(batches):
        head, grown = block.slice(0, 1).to_pylist()[0], OpenTree()
        for digest in block["digest"].to_pylist():
            grown.append(digest)
        root = grown.close(_levels(head["size"]))
        found.append({"tree": head["tree"], "place": head["place"] // BLOCK, "size": -(-head["size"] // BLOCK), "digest": root})
        if len(found) == 1000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def _witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row of a block's own witness comes first, then its nodes; each node gets both witnesses."""
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    for block in _blocks(batches):
        above, nodes = block.slice(0, 1).to_pylist()[0], block.slice(1)
        grown = OpenTree()
        for digest in nodes["digest"].to_pylist():
            grown.append(digest)
        grown.close(_levels(nodes["size"][0].as_py()))
        rest = [(s["before"], s["after"]) for s in above["witness"]]
        steps = [[*own, *rest] for own in grown.witnesses]
        flat = [s for own in steps for s in own]
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], pa.string()) for i in (0, 1)], fields=list(step))
        ends = pa.array(np.cumsum([0, *map(len, steps)]), pa.int32())
        same = lambda value: pa.array([value] * len(steps), pa.string())
        columns = [nodes["node"], nodes["digest"], pa.ListArray.from_arrays(ends, pairs), same(above["group_root"]), same(above["root"])]
        yield from pa.table(columns, ["node", "digest", "witness", "group_root", "root"]).combine_chunks().to_batches()


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", F.desc("first"), "place")


def _placed(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and its ``size``.

    The order is cut into ranges, so a tree of any size is spread over tasks;
    one row for each range of a tree then tells what stands before it.
    """
    order = [F.col(c) for c in ("tree", *order_by)]
    ranged = nodes.drop("place", "size").repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumns({"slice": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    whole = Window.partitionBy("tree")
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        ranged.groupBy("tree", "slice")
        .agg(F.min("row").alias("from"), F.count("*").alias("n"))
        .select(
            F.col("tree").alias("of_tree"),
            F.col("slice").alias("of_slice"),
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("from")).alias("shift"),
            F.sum("n").over(whole).alias("size"),
        )
    )
    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("slice") == F.col("of_slice"))
    return ranged.join(spans, same).select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "digest", "node")


def with_witnesses(records: DataFrame, leaf_col: str, group_col: str, order_col: str) -> DataFrame:
    """``records`` with ``witness``, ``group_root`` and ``root``.

    ``leaf_col`` holds each record's digest in hexadecimal letters.  In every
    group the leaves stand in the order of ``order_col`` (null first, ties by
    digest); while a level has more than one node, each run of three, and the
    shorter one at its end, becomes the digest of their letters.  The roots of the
    groups, in the order of ``group_col`` as text (null is a group of its own and
    comes first), form the last tree in the same way.

    ``witness`` has a step for each level from the leaf to ``root``: the digests
    before and after the node in its run.  Repeated records are leaves of their
    own.  Columns with one of the new names are replaced; an empty table gives
    an empty one.
    """
    spark = records.sparkSession
    shared_root(spark)
    added = ["witness", "group_root", "root"]
    kept = [c for c in records.columns if c not in added]
    folder = run_folder(spark, "manifest")
    # Written once, so that digests are not computed again for every pass over them.
    nodes = records.select(
        F.col(group_col).cast("string").alias("tree"),
        F.col(order_col).alias("order"),
        F.col(leaf_col).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("node"),
    )
    nodes.write.parquet(folder)
    tiers = [_placed(spark.read.parquet(folder), ["order", "digest"]).checkpoint()]
    below_groups = True
    while True:
        blocks = tiers[-1].withColumns({"block": F.expr(f"place div {BLOCK}"), "first": F.expr(f"place % {BLOCK} = 0")})
        roots = _by_block(blocks.drop("node")).mapInArrow(_roots, "tree string, place long, size long, digest string")
        roots = roots.withColumn("node", F.struct("tree", "place")).checkpoint()
        if roots.where("size > 1").isEmpty():
            if not below_groups:
                break
            below_groups, group_tier = False, len(tiers)
            roots = _placed(roots.withColumn("tree", F.lit(None).cast("string")), ["node"]).checkpoint()
        tiers.append(roots)
    nothing = F.array().cast(_STEPS)
    above = roots.select("node", nothing.alias("witness"), F.lit(None).cast("string").alias("group_root"), F.col("digest").alias("root"))
    for number in reversed(range(len(tiers))):
        above = _with_own_steps(tiers[number], above)
        if number == group_tier:
            above = above.withColumn("group_root", F.col("digest"))
    return above.select(*[F.col(f"node.`{c}`").alias(c) for c in kept], *added)


def _with_own_steps(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Every node's witness: its steps in its block, then those that ``above`` gives for the block."""
    empty = lambda name: F.lit(None).cast(nodes.schema[name].dataType).alias(name)
    heads = above.select(
        F.col("node.tree").alias("tree"), F.lit(-1).cast("long").alias("place"), F.col("node.place").alias("block"),
        F.lit(True).alias("first"), empty("size"), empty("digest"), empty("node"), "witness", "group_root", "root",
    )
    rows = nodes.select(
        "tree", "place", F.expr(f"place div {BLOCK}").alias("block"), F.lit(False).alias("first"), "size", "digest", "node",
        F.lit(None).cast(_STEPS).alias("witness"), *[F.lit(None).cast("string").alias(c) for c in ("group_root", "root")],
    )
    text = T.StringType()
    found = T.StructType(
        [nodes.schema["node"], T.StructField("digest", text), T.StructField("witness", above.schema["witness"].dataType)]
        + [T.StructField(c, text) for c in ("group_root", "root")]
    )
    return _by_block(heads.union(rows)).mapInArrow(_witnesses, found)


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record: each column as its length in bytes, a colon and its text; a dash for null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a record's digest and its witness lead to."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests of a witness, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)

