"""Date and duration expressions on ``TIMESTAMP_NTZ`` columns.

Durations come from interval subtraction, which on ``TIMESTAMP_NTZ`` is pure
arithmetic: unlike ``timestampdiff`` it never consults the session time zone,
so a result cannot shift by an hour around a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Signed microseconds from ``earlier`` to ``later``; NULL if either is NULL."""
    interval = _col(later) - _col(earlier)
    seconds = interval.cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def days_between(earlier: Column | str, later: Column | str) -> Column:
    """Signed fractional days from ``earlier`` to ``later``, as a double."""
    return micros_between(earlier, later) / F.lit(float(MICROS_PER_DAY))


def day_floor(ts: Column | str) -> Column:
    """Midnight of the day of ``ts``, still a ``TIMESTAMP_NTZ``."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def hour_floor(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, computed without any time zone."""
    c = _col(ts)
    return day_floor(c) + F.make_dt_interval(F.lit(0), F.hour(c))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a DATE."""
    return F.trunc(_col(ts).cast("date"), "month")


def add_days(ts: Column | str, days: Column | float) -> Column:
    """Shift ``ts`` by a possibly fractional number of days, to the microsecond."""
    d = days if isinstance(days, Column) else F.lit(days)
    secs = (d * F.lit(86_400)).cast("decimal(18,6)")
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
