"""The simplest combinations of subscriber attributes that go with much churn.

Combinations are built level by level, one condition more each time.  A larger
one is tried only where it can still count: each part of it must be frequent, and
one that qualifies by itself is not extended.  Subscribers with equal attributes are
counted together first, so the work grows with the different ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.churn import ChurnInputs
from lakeload.plans.churn_reports import subscriber_base
from lakeload.plans.reference_sql import SUBSCRIBERS_CTE
from lakeload.session import read_table, shared_root

ATTRIBUTES = (
    "Contract", "Dependents", "Device_Protection", "Gender", "Internet_Service", "Multiple_Lines", "Online_Backup",
    "Online_Security", "Paperless_Billing", "Partner", "Payment_Method", "Phone_Service", "Senior_Citizen",
    "Streaming_Movies", "Streaming_TV", "Tech_Support",
)


def risk_groups(people: DataFrame, attributes: list[str], label: str, most_conditions: int = 4, least_share: int = 20, lift: int = 2) -> DataFrame:
    """Groups of at least one in ``least_share`` rows of which ``label`` holds ``lift`` times as often as of all.

    A group is given by the values of up to ``most_conditions`` attributes, never
    null; groups of which some conditions alone already qualify are left out.
    """
    shared_root(people.sparkSession)
    total, hits = people.agg(F.count("*"), F.count_if(F.col(label))).first()
    items = F.array_compact(F.array(*[F.when(F.col(a).isNotNull(), F.concat(F.lit(f"{a}="), F.col(a))) for a in sorted(attributes)]))
    alike = people.select(items.alias("items"), F.col(label).cast("int").alias("hit")).groupBy("items").agg(F.count("*").alias("n"), F.sum("hit").alias("hits"))
    # Each row holds a combination, and the items that may still be added to it.
    rows = alike.select(F.array().cast("array<string>").alias("group"), F.col("items").alias("rest"), "n", "hits").checkpoint()
    found = None
    for _ in range(most_conditions):
        longer = rows.select("group", F.posexplode("rest").alias("at", "item"), "rest", "n", "hits")
        longer = longer.select(F.array_append("group", F.col("item")).alias("group"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n", "hits").checkpoint()
        counts = longer.groupBy("group").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).where(F.col("n") * least_share >= total)
        counts = counts.withColumn("qualifies", (F.col("hits") > 0) & (F.col("hits").cast("decimal(38,0)") * total >= F.col("n").cast("decimal(38,0)") * lift * hits)).checkpoint()
        better = counts.where("qualifies").drop("qualifies")
        found = better if found is None else found.union(better)
        rows = longer.join(counts.where("NOT qualifies").select("group"), "group", "left_semi")
    # Every proper part of a group, to look up among the groups found.
    parts = F.expr(
        "filter(transform(sequence(1, int(pow(2, size(group))) - 2), bits -> filter(group, (item, i) -> shiftright(bits, i) & 1 = 1)), part -> size(part) > 0)"
    )
    larger = found.where("size(group) > 1").select("group", F.explode(parts).alias("part"))
    covered = larger.join(found.select(F.col("group").alias("part")), "part", "left_semi").select("group").distinct()
    rate = F.col("hits") / F.col("n")
    return found.join(covered, "group", "left_anti").select(
        F.array_join("group", "; ").alias("conditions"), F.col("n").alias("subscribers"), F.col("hits").alias("churned"),
        rate.alias("churn_rate"), (rate / (hits / max(1, total))).alias("lift"),
    )


def churn_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simplest attribute combinations of a twentieth of all subscribers with at least twice the usual churn."""
    base = subscriber_base(read_table(spark, data_dir, "churn_sheet"), ChurnInputs.read(spark, data_dir))
    return risk_groups(base.select(*ATTRIBUTES, "churned"), list(ATTRIBUTES), "churned")


_CELLS = " UNION ALL ".join(f"SELECT CustomerID, churned, '{a}' AS a, '{a}=' || {a} AS item FROM people WHERE {a} IS NOT NULL" for a in ATTRIBUTES)

CHURN_RISK_GROUPS_SQL = f"""
WITH {SUBSCRIBERS_CTE},
people AS (SELECT l.*, b.churned FROM latest l JOIN base b USING (CustomerID)),
cells AS ({_CELLS}),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE churned) AS hits FROM people),
combined AS (
  SELECT [c.item] AS conds, c.churned FROM cells c
  UNION ALL SELECT [c.item, d.item], c.churned FROM cells c JOIN cells d ON d.CustomerID = c.CustomerID AND d.a > c.a
  UNION ALL SELECT [c.item, d.item, e.item], c.churned FROM cells c JOIN cells d ON d.CustomerID = c.CustomerID AND d.a > c.a
    JOIN cells e ON e.CustomerID = c.CustomerID AND e.a > d.a
  UNION ALL SELECT [c.item, d.item, e.item, f.item], c.churned FROM cells c JOIN cells d ON d.CustomerID = c.CustomerID AND d.a > c.a
    JOIN cells e ON e.CustomerID = c.CustomerID AND e.a > d.a JOIN cells f ON f.CustomerID = c.CustomerID AND f.a > e.a),
groups AS (SELECT conds, count(*) AS n, count(*) FILTER (WHERE churned) AS hits FROM combined GROUP BY conds),
found AS (SELECT g.*, t.n AS all_n, t.hits AS all_hits FROM groups g, total t
          WHERE g.n * 20 >= t.n AND g.hits > 0 AND g.hits * t.n >= 2 * g.n * t.hits)
SELECT array_to_string(conds, '; ') AS conditions, n AS subscribers, hits AS churned, hits / n AS churn_rate,
       (hits / n) / (all_hits / all_n) AS lift
FROM found f
WHERE NOT EXISTS (SELECT 1 FROM found p WHERE len(p.conds) < len(f.conds) AND list_has_all(f.conds, p.conds))
"""
