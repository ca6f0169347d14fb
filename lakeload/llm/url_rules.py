"""Allow and block rules for web addresses, found by a sorted sweep over nested intervals.

A rule names a host and a path prefix and holds for the host's subdomains too.
An address is looked up once under each of its parent hosts: with the host's
labels reversed, host and path make one key, and a rule covers exactly the keys
from its own to the last one that begins with it.  Such intervals nest or lie
apart.  Sorted by key, a running count of opened and closed intervals gives the
height of the stack of active rules, and the rule on top is the last one that
was opened at that height.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import read_table, shared_root

#: Host and path prefix in one string, and the verdict.
DEFAULT_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: The same verdicts by comparing every page with every one of the default rules.
PAGE_VERDICTS_SQL = r"""
WITH rules(rule, verdict) AS (VALUES ('org/', 'allow'), ('example.org/es/', 'block'),
  ('example.org/en/1', 'block'), ('com/fr/', 'allow'), ('com/de/', 'block')),
cut AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
  regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM cut),
fits AS (SELECT page_id, host, path, rule, verdict, row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST, verdict DESC) AS place
  FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
    AND starts_with(path, substr(rule, instr(rule, '/'))))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM fits WHERE place = 1
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _key(host: Column, path: Column) -> Column:
    """As bytes, so that 0xFF, which no text holds, can end an interval."""
    return F.concat(_reversed_host(host), path).cast("binary")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    ``rules`` has ``rule`` (host and path prefix, ``example.org/es/``) and
    ``verdict``.  Of the rules that fit an address the longest wins; among equally
    long ones ``block`` comes before ``allow``.  Where none fits,
    ``rule`` is null and ``verdict`` is ``default``.  A rule without a ``/``
    holds for all paths, also the empty one.  A null address has an empty host
    and path.  Input columns with the names of the four new ones are replaced.
    """
    spark = pages.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")

    rule_host = F.translate(F.regexp_extract("rule", r"^[^/]*", 0), _UPPER, _LOWER)
    rule_path = F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1)
    intervals = (
        rules.where("rule IS NOT NULL")
        .select(rule_host.alias("parent"), _key(rule_host, rule_path).alias("key"), F.struct(F.length("rule").alias("size"), "verdict", "rule").alias("found"))
        .groupBy("parent", "key")
        .agg(F.max("found").alias("found"))
    )

    # Each address once, under those of its parent hosts that have rules.
    addresses = kept.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lookups = addresses.select("host", "path", F.explode(parents).alias("parent"))
    lookups = lookups.join(intervals.select("parent").distinct(), "parent", "left_semi")
    # A host with many addresses is swept in several slices, each with all of the host's rules.
    share = F.lit(max(1, addresses.count() // parts))
    slices = lookups.groupBy("parent").agg(F.ceil(F.count("*") / share).alias("slices"))
    dealt = lookups.join(slices, "parent").withColumn("slice", F.pmod(F.xxhash64("host", "path"), "slices"))
    opened = intervals.join(slices, "parent").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    nothing = F.lit(None)
    events = (
        opened.select("parent", "slice", "key", F.lit(1).alias("step"), "found", nothing.cast("string").alias("host"), nothing.cast("string").alias("path"))
        .union(opened.select("parent", "slice", F.concat("key", F.lit(b"\xff")), F.lit(-1), nothing, nothing, nothing))
        .union(dealt.select("parent", "slice", _key(F.col("parent"), F.col("path")), F.lit(0), nothing, "host", "path"))
    )
    # At equal keys a rule opens before the address is looked up.
    order = ["key", F.desc("step")]
    height = F.sum("step").over(Window.partitionBy("parent", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    level = Window.partitionBy("parent", "slice", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    top = F.when(F.col("height") > 0, F.last("found", ignorenulls=True).over(level))
    swept = events.withColumn("height", height).withColumn("top", top).where("host IS NOT NULL AND top IS NOT NULL")
    winners = swept.groupBy("host", "path").agg(F.max("top").alias("_won"))
    return kept.join(winners, ["host", "path"], "left").select(
        *[c for c in kept.columns],
        F.col("_won.rule").alias("rule"),
        F.coalesce("_won.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules])
    table = spark.range(1).select(F.inline(rows))
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), table)
    return judged.select("page_id", "host", "path", "rule", "verdict")
