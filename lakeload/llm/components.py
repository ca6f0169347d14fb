"""Connected components of a graph given as an edge table, without one task ever holding a component."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About so many links are joined by one task in each round.
LINKS_PER_TASK = 200_000


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every node of the task's own links to the smallest node they lead to."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.get(node, node)) != node:
            above[node] = node = above.get(parent, parent)
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(a), top(b)
            if a != b:
                above[max(a, b)] = min(a, b)
    nodes = sorted(above)
    for i in range(0, len(nodes), 100_000):
        some = nodes[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(map(top, some), pa.int64())], ["a", "b"])


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``: integers).

    ``component`` is the smallest node that can be reached.  In each round every task
    first joins the links it holds, a bounded number.  What is left between
    tasks is joined by pointing the neighbours of every node to the smallest one,
    first those above the node, then those below it, until each component is a
    star around its smallest node; the rounds needed grow with the logarithm of a
    component's size.  A graph that one task can hold is done after its first
    step.  Edges with a null end and loops are left out.
    """
    links = edges.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    seen = _digest(links)
    for _ in range(max_rounds):
        tasks = 1 + seen[0] // LINKS_PER_TASK
        links = links.coalesce(tasks).mapInArrow(_join_links, "a long, b long").checkpoint()
        if tasks > 1:
            both = links.union(links.select("b", "a"))
            least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
            above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            above = above.distinct()
            least = above.groupBy("a").agg(F.min("b").alias("m"))
            below = above.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            links = below.union(least.select("a", "m")).distinct().checkpoint()
        now = _digest(links) if tasks > 1 else seen
        if now == seen:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        seen = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _digest(links: DataFrame) -> tuple:
    """The number of links, and a sum that changes with them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
