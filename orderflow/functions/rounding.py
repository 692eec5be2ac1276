"""Rounding of means and ratios, halves away from zero.

A mean of durations is summed as exact integer microseconds, so it does not
depend on how rows are split over partitions, and rounded from one double
division: rounding the scaled quotient to an integer avoids the
decimal-versus-binary disagreement that ``round(x, 2)`` has on values like 1.005.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.dates import MICROS_PER_DAY


def sum_micros(us: Column) -> Column:
    """Exact sum of microsecond values; decimal so a large table cannot overflow."""
    return F.sum(us.cast("decimal(38,0)"))


def mean_days(total_us: Column, n: Column, decimals: int = 2) -> Column:
    """Mean days from a microsecond total and a count, rounded; NULL when ``n`` is 0."""
    scale = float(10 ** decimals)
    per_unit = MICROS_PER_DAY / scale
    value = F.round(total_us.cast("double") / (n.cast("double") * F.lit(per_unit)), 0) / F.lit(scale)
    return F.when(n > 0, value)


def mean_days_of(us: Column, decimals: int = 2) -> Column:
    """Aggregate: rounded mean days of a microsecond column, skipping NULLs."""
    return mean_days(sum_micros(us), F.count(us), decimals)


def round_ratio(num: Column, den: Column, scale: float = 1.0, decimals: int = 2) -> Column:
    """``scale * num / den`` rounded to ``decimals``; NULL when ``den`` is 0."""
    factor = float(10 ** decimals)
    value = F.round(num.cast("double") * F.lit(scale * factor) / den.cast("double"), 0) / F.lit(factor)
    return F.when(den > 0, value)
