"""Exact order statistics without gathering a group into one task.

``percentile`` keeps every distinct value of a group in one task's memory,
which fails when one group holds a third of a very large table. Here the
value at a given rank is found by narrowing: values are counted per day, the
day holding the rank is kept, then its values are counted per second, then per
microsecond. Every window sees only the populated buckets of one level (at most
the day range, 86,400 or 1,000,000 of them), never the rows of a group, and every
count is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import MICROS_PER_DAY

# Bucket widths in microseconds, coarse to exact.
LEVELS = [MICROS_PER_DAY, 1_000_000, 1]


def _bucket(value: str, width: int) -> Column:
    return F.floor(F.col(value) / F.lit(width)).cast("long") if width > 1 else F.col(value)


def exact_percentiles(base: DataFrame, group: str, value: str, probabilities, names,
                      scale: float = 1.0) -> DataFrame:
    """Per group: row count and linearly interpolated percentiles of ``value`` divided by ``scale``.

    ``base`` holds ``group`` and ``value``, a non-NULL long in microseconds. For ``n`` values and
    fraction ``p`` the position is ``p * (n - 1)``; the result interpolates between the values at
    its floor and ceiling ranks.
    """
    places = [F.lit(float(p)) * (F.col("orders") - 1) for p in probabilities]
    ranks = F.array_distinct(F.array(*[f(p).cast("long") for p in places for f in (F.floor, F.ceil)]))
    days = base.groupBy(group, _bucket(value, LEVELS[0]).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    counts = days.withColumn("orders", F.sum("n").over(Window.partitionBy(group))) \
        .withColumn("rank", F.explode(ranks)).withColumn("place", F.col("rank"))
    for coarse, fine in zip(LEVELS, [*LEVELS[1:], None]):
        earlier = Window.partitionBy(group, "rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        held = counts.withColumn("place", F.col("place") - F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
            .where("place >= 0 and place < n").select(group, "orders", "rank", "place", F.col("bucket").alias("within"))
        if fine:
            rows = base.select(group, _bucket(value, coarse).alias("within"), _bucket(value, fine).alias("bucket"))
            counts = rows.join(held, [group, "within"]).groupBy(group, "orders", "rank", "place", "bucket") \
                .agg(F.count(F.lit(1)).alias("n"))
    found = held.groupBy(group, "orders").agg(  # two ranks at most for each percentile
        F.map_from_entries(F.collect_list(F.struct("rank", F.col("within") / F.lit(scale)))).alias("at"))

    def between(place: Column) -> Column:
        low, high = (F.element_at("at", f(place).cast("long")) for f in (F.floor, F.ceil))
        return low + (high - low) * (place - F.floor(place))

    return found.select(group, "orders", *[between(p).alias(n) for p, n in zip(places, names)])
