"""Headline figures, chart rows and the one-row dashboard document.

The figures that need a per-key view (repeated keys) and those that need
the whole table (row and rule counts, mean cycle) come out of one pipeline:
rows are first reduced per key, then rolled up, so the table is scanned once
and no one-row results have to be joined together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import micros_between
from orderflow.functions.rounding import mean_days, sum_micros
from orderflow.functions.rules import default_rules, rule_hits
from orderflow.operators.process import cycle_time_by_region, timeline_ok
from orderflow.operators.revenue import revenue_by_category
from orderflow.schema import STEP_LABELS, STEPS

# Chart labels of the four issue counts, in display order.
ISSUE_LABELS = [
    ("Missing region", "missing_region"),
    ("Bad amount", "bad_amount"),
    ("Bad dates", "bad_dates"),
    ("Duplicate rows", "duplicate_orders"),
]


def _headline(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row: rows, rule hits, repeated keys and the valid-timeline means of the cycle and its steps."""
    rules = default_rules()
    spans = [("avg_cycle_days", "order_date", "invoice_date"), *STEPS]
    timed = {name: F.when(timeline_ok(), micros_between(a, b)) for name, a, b in spans}
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *rule_hits(rules),
        *[sum_micros(us).alias(f"_us_{name}") for name, us in timed.items()],
        *[F.count(us).alias(f"_n_{name}") for name, us in timed.items()])
    out = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_orders"),
        *[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r in rules],
        F.count_if(F.col("_rows") > 1).alias("duplicate_orders"),
        *[mean_days(F.sum(f"_us_{name}"), F.coalesce(F.sum(f"_n_{name}"), F.lit(0))).alias(name) for name in timed])
    issues = sum((F.col(r) for r in rules), F.lit(0).cast("long"))
    return out.withColumn("data_quality_issues", issues.cast("long"))


def kpi_summary(df: DataFrame) -> DataFrame:
    """Rows, rule hits, repeated keys and mean cycle days in one row."""
    return _headline(df).select("total_orders", "data_quality_issues", "duplicate_orders", "avg_cycle_days")


def quality_breakdown(df: DataFrame) -> DataFrame:
    """Four labelled issue counts in display order; ``Duplicate rows`` counts repeated keys."""
    h = _headline(df)
    pairs = ", ".join(f"{i}, '{label}', `{col}`" for i, (label, col) in enumerate(ISSUE_LABELS))
    return (h.selectExpr(f"stack({len(ISSUE_LABELS)}, {pairs}) as (ordinal, issue, count)")
            .orderBy("ordinal").select("issue", F.col("count").cast("long").alias("count")))


def dashboard_document(df: DataFrame) -> DataFrame:
    """The headline figures and four sorted result lists as one row.

    Each part is a small aggregate (bounded by the number of steps, issue
    labels, regions and categories), tagged and unioned, then nested by a
    single final aggregation; arrays are sorted inside the row, so array
    order is part of the result whatever the partitioning.
    """
    def listed(*rows: tuple[str, str], name: str, value: str):
        return F.array(*[F.struct(F.lit(label).alias(name), F.col(col).alias(value)) for label, col in rows])

    headline = _headline(df).select(F.struct(
        F.struct("total_orders", "data_quality_issues", "duplicate_orders", "avg_cycle_days").alias("kpis"),
        listed(*[(STEP_LABELS[name], name) for name, _, _ in STEPS], name="step", value="days").alias("steps"),
        listed(*ISSUE_LABELS, name="issue", value="count").alias("issues")).alias("headline"))

    regions = cycle_time_by_region(df).select(F.struct(
        F.struct(F.col("avg_cycle_days").isNull().alias("a"), F.coalesce(-F.col("avg_cycle_days"), F.lit(0.0)).alias("b"),
                 F.col("region").isNotNull().alias("c"), F.coalesce(F.col("region"), F.lit("")).alias("d")).alias("k"),
        F.struct("region", "orders", "avg_cycle_days").alias("v")).alias("region"))
    revenue = revenue_by_category(df).select(F.struct(
        F.struct((-F.col("total_revenue")).alias("a"), F.col("category").isNotNull().alias("c"),
                 F.coalesce(F.col("category"), F.lit("")).alias("d")).alias("k"),
        F.struct("category", "orders", "total_revenue").alias("v")).alias("revenue"))

    parts = (headline
             .unionByName(regions, allowMissingColumns=True)
             .unionByName(revenue, allowMissingColumns=True))

    def nested(col: str):
        return F.transform(F.array_sort(F.collect_list(col)), lambda x: x["v"])

    doc = parts.agg(F.first("headline", ignorenulls=True).alias("h"), nested("region").alias("cycle_by_region"),
                    nested("revenue").alias("revenue_by_category"))
    return doc.select("h.kpis", F.col("h.steps").alias("step_durations"), "cycle_by_region", "revenue_by_category",
                      F.col("h.issues").alias("quality_breakdown"))
