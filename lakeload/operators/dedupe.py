"""One row per key, chosen by an ordering, without gathering a key's rows in one task.

The choice is an aggregate (``max``/``min`` of a struct that starts with the
ordering columns), so Spark reduces every key on the map side before the
shuffle: a key that holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.mapping import quoted


def pick_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str], keep: str = "last") -> DataFrame:
    """The row with the greatest (``keep='last'``) or least (``'first'``) ``order_by`` per key.

    Rows equal in ``order_by`` are told apart by their remaining columns, so
    the choice is deterministic.  A NULL key is a key like any other.
    """
    rest = [c for c in df.columns if c not in key and c not in order_by]
    payload = F.struct(*[quoted(c) for c in order_by], *[quoted(c) for c in rest])
    best = F.max(payload) if keep == "last" else F.min(payload)
    picked = df.groupBy(*[quoted(k) for k in key]).agg(best.alias("_picked"))
    return picked.select(*[F.col(f"`{c}`") if c in key else F.col(f"_picked.`{c}`").alias(c) for c in df.columns])


def survivor_order(key: Sequence[str], order_by: Sequence[str], keep: str = "last"):
    """The aggregate that gives each key its surviving ``order_by`` struct."""
    s = F.struct(*[quoted(c) for c in order_by])
    return (F.max(s) if keep == "last" else F.min(s)).alias("_survivor")


def merge_latest(current: DataFrame, changes: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Insert-or-replace by key: of all rows of a key in ``current`` and
    ``changes``, the one with the greatest ``order_by`` wins.

    Merging the same changes twice gives the same table, so a replayed
    batch is harmless.
    """
    both = current.unionByName(changes.select(*current.columns))
    return pick_per_key(both, key, order_by, keep="last")
