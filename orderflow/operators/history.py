"""The past states of changed orders, and what was known of an order at any moment.

A state is carried forward from the changes before it. One order may have very many
changes, so each order's rows are worked through day by day: a summary of each day tells the
next days what they start from, and no task has to hold more than one day of an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What is known of an order, in the order of the result's columns.
STATE_COLUMNS = ["category", "region", "status", "quantity", "unit_price", "amount",
                 "approval_date", "ship_date", "invoice_date"]


def carry_forward(rows: DataFrame, key: str, time: str, ties: list[str], values: list[str],
                  before: bool = False, following: str | None = None) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its last non-NULL value up to the row.

    The rows of each ``key`` are ordered by ``time`` (NULL first), then by ``ties``. With
    ``before``, a row's own value doesn't count. ``following`` names a new column with the
    ``time`` of the next row. NULL is a key like any other.
    """
    day = F.coalesce(F.col(time).cast("date"), F.lit("0001-01-01").cast("date"))
    rows = rows.withColumn("_day", day)
    place = F.struct(time, *ties)
    days = rows.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(
        F.min(time).alias("_first"), *[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(f"_{v}") for v in values])
    by_day = Window.partitionBy("_key").orderBy("_on")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    start = days.select("_key", "_on", F.lead("_first").over(by_day).alias("_next"),
                        *[F.last(f"_{v}", ignorenulls=True).over(earlier).alias(f"_{v}") for v in values])
    within = Window.partitionBy(key, "_day").orderBy(time, *ties)
    until = within.rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    out = {c: F.col(c) for c in rows.columns if c != "_day"}
    out |= {v: F.coalesce(F.last(v, ignorenulls=True).over(until), F.col(f"_{v}")) for v in values}
    if following:
        out[following] = F.coalesce(F.lead(time).over(within), F.col("_next"))
    return rows.join(start, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_on"))) \
        .select(*[c.alias(name) for name, c in out.items()])


def _moments(changes: DataFrame) -> DataFrame:
    """One row for each order and moment of change, those that end in a delete included.

    A delete makes all columns known to be empty, which is not the same as unknown: within,
    a value is a structure, NULL if the change says nothing.
    """
    deleted = F.col("op") == "D"
    said = changes.select("order_id", F.col("changed_at").alias("valid_from"), "change_id", deleted.alias("deleted"), *[
        F.when(deleted | F.col(c).isNotNull(), F.struct(F.when(~deleted, F.col(c)).alias("value"))).alias(c)
        for c in STATE_COLUMNS])
    last = said.groupBy("order_id", "valid_from").agg(
        F.max_by("deleted", "change_id").alias("deleted"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("change_id"))).alias(c) for c in STATE_COLUMNS])
    return carry_forward(last, "order_id", "valid_from", [], STATE_COLUMNS, following="valid_to") \
        .select("order_id", "valid_from", "valid_to", "deleted", *[F.col(f"{c}.value").alias(c) for c in STATE_COLUMNS])


def change_history(changes: DataFrame) -> DataFrame:
    """Each state of each changed order with the time from ``valid_from`` until before ``valid_to``.

    A state begins with every moment of change unless the order is deleted at that moment. A
    column holds the last value given since the order's last delete. The latest state has no
    ``valid_to``. Redelivered changes alter nothing.
    """
    return _moments(changes).where(~F.col("deleted")).drop("deleted")


def state_at(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Each event with what the changes up to its ``event_time`` say about its order.

    ``known_since`` is when that state began. It and the state are NULL before the order's first
    change, after a delete, for orders without changes and for events without a time.
    """
    moments = _moments(changes)
    known = F.struct(F.when(~F.col("deleted"), F.col("valid_from")).alias("known_since"),
                     *[F.when(~F.col("deleted"), F.col(c)).alias(c) for c in STATE_COLUMNS])
    names = ["event_id", "order_id", "milestone", "event_time"]
    states = moments.select(F.lit(None).cast("long").alias("event_id"), "order_id", F.lit(None).cast("string").alias("milestone"),
                            F.col("valid_from").alias("event_time"), F.lit(0).alias("is_event"), known.alias("state"))
    asked = events.dropDuplicates(["event_id"]).select(*names, F.lit(1).alias("is_event"), F.lit(None).cast(states.schema["state"].dataType)
                                                       .alias("state"))
    return carry_forward(states.unionByName(asked), "order_id", "event_time", ["is_event"], ["state"]) \
        .where("is_event = 1").select(*names, "state.*")
