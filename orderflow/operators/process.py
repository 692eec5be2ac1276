"""Process timing: step durations, cycle times and their distribution.

Durations are exact microsecond differences of milestone timestamps. Means
are the exact microsecond sum over a count, rounded once (see
:mod:`orderflow.functions.rounding`), so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import MICROS_PER_DAY, micros_between, month_start
from orderflow.functions.rounding import mean_days_of, round_ratio
from orderflow.schema import STEP_LABELS, STEPS


def timeline_ok(earlier: str = "order_date", later: str = "ship_date") -> Column:
    """True when ``later`` is at or after ``earlier``; NULL when either is NULL."""
    return F.col(later) >= F.col(earlier)


def valid_timeline(df: DataFrame, earlier: str = "order_date", later: str = "ship_date") -> DataFrame:
    """Rows shipped at or after ordering; a NULL in either date drops the row."""
    return df.where(timeline_ok(earlier, later))


def cycle_micros(start: str = "order_date", end: str = "invoice_date") -> Column:
    return micros_between(start, end)


def step_measures(steps=STEPS, total: tuple[str, str] | None = ("order_date", "invoice_date"),
                  total_name: str = "avg_total_cycle_days") -> list[Column]:
    """One rounded-mean aggregate per step, plus the whole cycle if ``total`` is given."""
    out = [mean_days_of(micros_between(a, b)).alias(name) for name, a, b in steps]
    if total:
        out.append(mean_days_of(micros_between(*total)).alias(total_name))
    return out


#: The two milestones that a valid timeline has in order, by default ordering and shipping.
TIMELINE = ("order_date", "ship_date")


def step_durations(df: DataFrame, steps=STEPS, total=("order_date", "invoice_date"), timeline=TIMELINE) -> DataFrame:
    """Mean days of each step and of the whole cycle over rows with a valid timeline."""
    return valid_timeline(df, *timeline).agg(*step_measures(steps, total))


def step_durations_long(df: DataFrame, steps=STEPS, labels: dict[str, str] = STEP_LABELS,
                        timeline=TIMELINE) -> DataFrame:
    """The step means as labelled rows in process order, for charting; a step without a label shows its name."""
    wide = valid_timeline(df, *timeline).agg(*step_measures(steps, None))
    pairs = ", ".join(f"'{labels.get(name, name)}', `{name}`" for name, _, _ in steps)
    return wide.selectExpr(f"stack({len(steps)}, {pairs}) as (step, days)")


def bottleneck_step(df: DataFrame, steps=STEPS, timeline=TIMELINE) -> DataFrame:
    """The slowest step by rounded mean; the earliest step wins a tie; no row if all NULL."""
    wide = valid_timeline(df, *timeline).agg(*step_measures(steps, None))
    pairs = ", ".join(f"{i}, '{name}', `{name}`" for i, (name, _, _) in enumerate(steps))
    long = wide.selectExpr(f"stack({len(steps)}, {pairs}) as (ordinal, step, days)").where("days is not null")
    best = long.agg(F.max_by(F.struct("step", "days"), F.struct(F.col("days"), -F.col("ordinal"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.step", "b.days")


def avg_cycle_time(df: DataFrame, start: str = "order_date", end: str = "invoice_date",
                   timeline=TIMELINE) -> DataFrame:
    """Mean order-to-invoice days over all rows with a valid timeline."""
    return valid_timeline(df, *timeline).agg(mean_days_of(micros_between(start, end)).alias("avg_cycle_days"))


def cycle_time_by(df: DataFrame, dims: list[Column | str], start: str = "order_date",
                  end: str = "invoice_date", timeline=TIMELINE) -> DataFrame:
    """Row count and rounded mean cycle days per group over valid-timeline rows."""
    return (valid_timeline(df, *timeline).groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("orders"),
                 mean_days_of(micros_between(start, end)).alias("avg_cycle_days")))


def cycle_time_by_region(df: DataFrame, region: str = "region") -> DataFrame:
    """Per region (NULL excluded, empty kept), slowest first, then region."""
    return (cycle_time_by(df.where(F.col(region).isNotNull()), [region])
            .orderBy(F.col("avg_cycle_days").desc_nulls_last(), F.col(region).asc_nulls_first()))


def cycle_time_by_region_category(df: DataFrame) -> DataFrame:
    """Per raw region and lower-cased category, over valid-timeline rows with a region."""
    return cycle_time_by(df.where(F.col("region").isNotNull()),
                         ["region", F.lower("category").alias("category")])


def monthly_cycle_time(df: DataFrame) -> DataFrame:
    """Row count, step means and cycle mean per calendar month of ordering."""
    return (valid_timeline(df).groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), *step_measures(STEPS, ("order_date", "invoice_date"),
                                                                   "avg_cycle_days")))


def step_durations_by(df: DataFrame, dim: str = "source_system") -> DataFrame:
    """Row count and step means per group, to see where one group slows the process."""
    return (valid_timeline(df).groupBy(dim)
            .agg(F.count(F.lit(1)).alias("orders"), *step_measures()))


def slow_cycle_share_by(df: DataFrame, dim: str = "region", limit_days: float = 10) -> DataFrame:
    """Per group: rows with an invoice, those slower than ``limit_days``, and their percent."""
    us = micros_between("order_date", "invoice_date")
    base = valid_timeline(df).where(F.col(dim).isNotNull() & F.col("invoice_date").isNotNull())
    out = base.groupBy(dim).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(us > F.lit(int(limit_days * MICROS_PER_DAY))).alias("slow_orders"))
    return out.withColumn("slow_pct", round_ratio(F.col("slow_orders"), F.col("orders"), 100.0))


def approx_cycle_time_quantiles(df: DataFrame, dim: str = "region",
                                probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate cycle-day quantiles per group from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and task, so a
    hot group costs no more memory than a small one; with ``accuracy``
    10,000 a value's rank is within 0.01% of the exact rank.
    """
    days = micros_between("order_date", "invoice_date") / F.lit(float(MICROS_PER_DAY))
    base = valid_timeline(df).where(F.col(dim).isNotNull() & F.col("invoice_date").isNotNull())
    q = F.percentile_approx(days, list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}_days" for p in probabilities]
    out = base.groupBy(dim).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select(dim, "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def cycle_time_percentiles_by(df: DataFrame, dim: str = "region", probabilities=(0.5, 0.9),
                              names=("p50_days", "p90_days")) -> DataFrame:
    """Exact interpolated percentiles of cycle days per group, over rows with an invoice."""
    from orderflow.operators.ranks import exact_percentiles
    base = (valid_timeline(df).where(F.col(dim).isNotNull() & F.col("invoice_date").isNotNull())
            .select(dim, micros_between("order_date", "invoice_date").alias("_us")))
    return exact_percentiles(base, dim, "_us", probabilities, list(names), float(MICROS_PER_DAY))


def optimization_potential(df: DataFrame, dim: str = "region", steps=STEPS, timeline=TIMELINE) -> DataFrame:
    """Days spent beyond the typical duration, per group and process step.

    ``typical_days`` is the median of a step over all groups. ``slow_orders`` took longer, and
    ``excess_days`` is the median of how much longer. ``potential_days``, their product, ranks
    where speeding up saves most; a few wrong dates don't decide it. Rows without a group or
    without both milestones of a step are left out.
    """
    from orderflow.operators.ranks import exact_percentiles
    per_step = F.explode(F.array(*[F.struct(F.lit(name).alias("step"), micros_between(a, b).alias("us")) for name, a, b in steps]))
    base = valid_timeline(df, *timeline).where(F.col(dim).isNotNull()).select(F.col(dim).alias("dim"), per_step.alias("s")) \
        .where("s.us is not null").select(F.struct("dim", "s.step").alias("cell"), "s.step", "s.us")
    # Twice the median is a whole number of microseconds, so all comparisons are exact.
    typical = exact_percentiles(base.select("step", "us"), "step", "us", [0.5], ["half"], 0.5) \
        .select("step", F.col("half").cast("long").alias("twice_typical"))
    measured = base.join(F.broadcast(typical), "step")  # one row for each step
    counts = measured.groupBy("cell").agg(F.count(F.lit(1)).alias("orders"), F.max("twice_typical").alias("twice_typical"))
    excess = measured.select("cell", (2 * F.col("us") - F.col("twice_typical")).alias("twice_excess")).where("twice_excess > 0")
    slow = exact_percentiles(excess, "cell", "twice_excess", [0.5], ["excess_days"], 2.0 * MICROS_PER_DAY) \
        .withColumnRenamed("orders", "slow_orders")
    return counts.join(slow, "cell", "left").na.fill(0, ["slow_orders", "excess_days"]).select(
        F.col("cell.dim").alias(dim), "cell.step", "orders",
        (F.col("twice_typical") / F.lit(2.0 * MICROS_PER_DAY)).alias("typical_days"), "slow_orders", "excess_days",
        (F.col("slow_orders") * F.col("excess_days")).alias("potential_days"))
