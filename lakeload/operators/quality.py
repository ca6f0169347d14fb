"""Table-contract checks and the two load policies built on them.

Parquet tables cannot enforce NOT NULL, widths or keys, so a load checks
them itself, set-wise, before it writes.  Each candidate row gets the
*first* failing reason in a fixed order:

1. row checks, in the order given (conversion, not_null, too_long, out_of_range);
2. ``foreign_key``: the key has no row in the parent table (a NULL key passes);
3. ``in_target``: the key is already in the target;
4. ``repeated``: another row with the same key survives; among the rows that
   passed every earlier check, the survivor is the one with the greatest
   (or least) ordering columns.

Key comparisons are exact.  The parent, target and survivor lookups are
joins on the key against one row per key, and the survivor is chosen by an
aggregate with map-side partial aggregation, so a hot key is reduced before
it is shuffled; adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.contracts import TableContract
from lakeload.operators.dedupe import survivor_order
from lakeload.operators.mapping import quoted
from lakeload.sinks.files import write_rejects
from lakeload.sinks.tables import ParquetTable

REASON = "reason"

log = logging.getLogger("lakeload.load")


def null_in(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | quoted(c).isNull()
    return cond


def too_long(contract: TableContract, columns: Sequence[str]) -> Column:
    """True when a text column is longer, in characters, than its declared width."""
    cond = F.lit(False)
    for c in columns:
        spec = contract.column(c)
        if spec.is_text and spec.max_length is not None:
            cond = cond | (F.length(quoted(c)) > F.lit(spec.max_length))
    return cond


def beyond(column: str, bound: int) -> Column:
    """True when a number is larger than ``bound`` in size."""
    return (quoted(column) > F.lit(bound)) | (quoted(column) < F.lit(-bound))


def first_failing(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first check that holds, else NULL."""
    reason = F.lit(None).cast(T.StringType())
    for name, cond in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


#: Rows without a key match nothing; this spreads them over the tasks of a join.
_SPREAD = "_spread"


def _flag_keys(df: DataFrame, keys: DataFrame, key: Sequence[str], flag: str) -> DataFrame:
    # Not a plain 0: Spark would drop a constant from the join's keys, then put all rows without a key together and shuffle again for the next join.
    spread = F.when(null_in(key), F.lit(1)).otherwise(F.lit(0))
    marks = keys.select(*[quoted(k) for k in key]).distinct().withColumns({flag: F.lit(True), _SPREAD: spread})
    return df.join(marks, on=[*key, _SPREAD], how="left")


def flag_rejects(
    df: DataFrame,
    key: Sequence[str],
    row_checks: Sequence[tuple[str, Column]] = (),
    *,
    parent: DataFrame | None = None,
    parent_key: Sequence[str] | None = None,
    existing: DataFrame | None = None,
    order_by: Sequence[str] = (),
    keep: str = "last",
) -> DataFrame:
    """Add a ``reason`` column: the first failing check of each row, NULL if it passes."""
    anywhere = F.pmod(F.hash(*[quoted(c) for c in df.columns]), F.lit(4096))
    flagged = df.withColumn(REASON, first_failing(row_checks))
    flagged = flagged.withColumn(_SPREAD, F.when(null_in(key), anywhere).otherwise(F.lit(0)))
    if parent is not None:
        pkey = list(parent_key or key)
        parents = parent.select(*[quoted(p).alias(k) for p, k in zip(pkey, key)])
        flagged = _flag_keys(flagged, parents, key, "_has_parent")
        orphan = ~null_in(key) & F.col("_has_parent").isNull()
        flagged = flagged.withColumn(REASON, F.coalesce(F.col(REASON), F.when(orphan, F.lit("foreign_key"))))
        flagged = flagged.drop("_has_parent")
    if existing is not None:
        flagged = _flag_keys(flagged, existing, key, "_in_target")
        flagged = flagged.withColumn(
            REASON, F.coalesce(F.col(REASON), F.when(F.col("_in_target"), F.lit("in_target")))
        ).drop("_in_target")
    if order_by:
        # Rows equal in the ordering are told apart by their other columns.
        ranking = [*order_by, *[c for c in df.columns if c not in key and c not in order_by]]
        contenders = flagged.where(F.col(REASON).isNull() & ~null_in(key))
        survivors = contenders.groupBy(*[quoted(k) for k in key], _SPREAD).agg(
            survivor_order(key, ranking, keep)
        )
        flagged = flagged.join(survivors, on=[*key, _SPREAD], how="left")
        mine = F.struct(*[quoted(c) for c in ranking])
        beaten = ~null_in(key) & F.col("_survivor").isNotNull() & ~mine.eqNullSafe(F.col("_survivor"))
        flagged = flagged.withColumn(
            REASON, F.coalesce(F.col(REASON), F.when(beaten, F.lit("repeated")))
        ).drop("_survivor")
    return flagged.select(*[quoted(c) for c in df.columns], F.col(REASON))


def check_foreign_key(child: DataFrame, parent: DataFrame, key: Sequence[str], parent_key: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    pkey = list(parent_key or key)
    parents = parent.select(*[quoted(p).alias(k) for p, k in zip(pkey, key)]).distinct()
    return child.where(~null_in(key)).join(parents, on=list(key), how="left_anti")


def check_primary_key(
    df: DataFrame, key: Sequence[str], existing: DataFrame | None, order_by: Sequence[str], keep: str = "last"
) -> DataFrame:
    """Rows whose non-NULL key is already in ``existing`` or repeats in the batch."""
    candidates = df.where(~null_in(key))
    flagged = flag_rejects(candidates, key, existing=existing, order_by=order_by, keep=keep)
    return flagged.where(F.col(REASON).isNotNull())


class LoadRejected(RuntimeError):
    """A strict load found rows that break the target's contract; nothing was written."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = dict(sorted(counts.items()))
        super().__init__(f"load into {table} rejected: {self.counts}")


@dataclass
class LoadResult:
    table: str
    status: str
    rows_read: int
    rows_accepted: int
    rows_rejected: int
    reasons: dict[str, int] = field(default_factory=dict)
    reject_log: str | None = None


def load(
    flagged: DataFrame,
    target: ParquetTable,
    *,
    table_name: str,
    on_error: str = "fail",
    columns: Sequence[str] | None = None,
    reject_log: str | None = None,
    run_id: str = "",
    step: str = "",
    lineage: Sequence[str] = (),
    staging_path: str | None = None,
) -> LoadResult:
    """Load rows flagged by :func:`flag_rejects` into ``target``.

    ``on_error='skip'`` appends the rows that pass and logs the others;
    ``on_error='fail'`` validates every row first and raises
    :class:`LoadRejected` with counts per reason, writing nothing to the
    target.  The flagged rows are fixed before anything is written, so a
    recomputation after the append cannot see the appended rows as already
    loaded: with ``staging_path`` they are staged there as Parquet (the
    per-run staging folder of a bulk load, read back for the one append),
    otherwise checkpointed.  Counts come from one small aggregate (one row
    per reason).
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    if staging_path is not None:
        flagged.write.mode("errorifexists").parquet(staging_path)
        fixed = flagged.sparkSession.read.schema(flagged.schema).parquet(staging_path)
    else:
        fixed = flagged.checkpoint(eager=True)
    counts = {r[REASON]: r["n"] for r in fixed.groupBy(REASON).agg(F.count(F.lit(1)).alias("n")).collect()}
    accepted_n = counts.pop(None, 0)
    rejected_n = sum(counts.values())
    read_n = accepted_n + rejected_n
    log.info("%s %s: read %d, accepted %d, rejected %d %s", step or "load", table_name, read_n, accepted_n, rejected_n, counts)
    if on_error == "fail" and rejected_n:
        raise LoadRejected(table_name, counts)
    data_cols = list(columns) if columns is not None else [c for c in fixed.columns if c != REASON and c not in lineage]
    target.append(fixed.where(F.col(REASON).isNull()).select(*[quoted(c) for c in data_cols]))
    if rejected_n and reject_log is not None:
        write_rejects(fixed.where(F.col(REASON).isNotNull()), reject_log, run_id, step, lineage=lineage)
    return LoadResult(table_name, "loaded", read_n, accepted_n, rejected_n, counts, reject_log)


def row_count(written: DataFrame) -> int:
    """Rows of a dataset just written as Parquet, for the run log.

    Counting a Parquet scan with no filter reads only the row counts in the
    file footers, so the log costs no second pass over the data.
    """
    return written.count()
