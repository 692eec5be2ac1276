"""Root causes: kinds of orders with more errors or slow cycles than their share."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import MICROS_PER_DAY
from orderflow.functions.rules import default_rules
from orderflow.operators.process import cycle_micros, timeline_ok


ATTRIBUTES = ("category", "region", "source_system", "order_month")


def order_attributes() -> dict[str, Column]:
    """What may set a kind of orders apart, by name."""
    month = F.substring(F.col("order_date").cast("date").cast("string"), 1, 7)
    return dict(zip(ATTRIBUTES, (F.lower("category"), F.col("region"), F.col("source_system"), month)))


def order_issues(limit_days: float = 10) -> dict[str, tuple[Column, Column]]:
    """For each issue, which rows it is judged on and which of them have it."""
    judged = timeline_ok() & F.col("invoice_date").isNotNull()
    slow = judged & (cycle_micros() > F.lit(int(limit_days * MICROS_PER_DAY)))
    return {name: (F.lit(True), rule) for name, rule in default_rules().items()} | {"slow_cycle": (judged, slow)}


def excess_hits(df: DataFrame, attributes: dict[str, Column] | None = None, issues: dict[str, tuple[Column, Column]] | None = None,
                left_out: frozenset[tuple[str, str]] = frozenset({("missing_region", "region")})) -> DataFrame:
    """For each issue and each value of one or two attributes: rows, hits and hits beyond the share of these rows.

    ``left_out`` names pairs of issue and attribute that would only restate the issue. Orders are
    first counted for each combination of all attributes; the single attributes and pairs add up
    these counts, so the table is read and its rows are shuffled once.
    """
    attributes, issues = attributes or order_attributes(), issues or order_issues()
    cells = df.select(*[c.alias(f"by_{name}") for name, c in attributes.items()],
                      *[c.alias(f"{kind}_{name}") for name, pair in issues.items() for kind, c in zip(("rows", "hits"), pair)]) \
        .groupBy(*[f"by_{name}" for name in attributes]) \
        .agg(*[F.count_if(f"{kind}_{name}").alias(f"{kind}_{name}") for name in issues for kind in ("rows", "hits")])
    sums = [F.sum(f"{kind}_{name}").alias(f"{kind}_{name}") for name in issues for kind in ("rows", "hits")]
    per_issue = F.explode(F.array(*[F.struct(F.lit(name).alias("issue"), F.col(f"rows_{name}").alias("rows"),
                                             F.col(f"hits_{name}").alias("hits")) for name in issues])).alias("i")

    none = F.lit(None).cast("string")
    groups = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute_1"), F.col(f"by_{a}").alias("value_1"),
                 (F.lit(b) if b else none).alias("attribute_2"), (F.col(f"by_{b}") if b else none).alias("value_2"))
        for a, b in [*((a, None) for a in attributes), *combinations(attributes, 2)]])).alias("g")
    keys = ["attribute_1", "value_1", "attribute_2", "value_2"]
    found = cells.select(groups, *[c for c in cells.columns if not c.startswith("by_")]).select("g.*", *[
        f"{kind}_{name}" for name in issues for kind in ("rows", "hits")]).groupBy(*keys).agg(*sums).select(*keys, per_issue) \
        .select("i.issue", *keys, "i.rows", "i.hits").where("rows > 0")
    for issue, attribute in left_out:
        found = found.where((F.col("issue") != issue) | ((F.col("attribute_1") != attribute)
                                                         & ~F.col("attribute_2").eqNullSafe(F.lit(attribute))))
    totals = cells.agg(*sums).select(per_issue).select("i.issue", F.col("i.rows").alias("all_rows"), F.col("i.hits").alias("all_hits"))

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    excess = (product("hits", "all_rows") - product("rows", "all_hits")).cast("double") / F.col("all_rows")
    return found.join(F.broadcast(totals), "issue").select("issue", *keys, "rows", "hits", excess.alias("excess_hits"))  # a row for each issue
