"""Milestone event streams: de-duplication, timelines and their analyses.

Events arrive out of order, are sometimes delivered twice (same
``event_id``) and sometimes re-reported with another time. The latest report
of a milestone wins: greatest ``ingest_time``, then greatest ``event_id``.
Picking it with ``max_by`` is insensitive to redelivered copies, so the
timeline needs no separate de-duplication shuffle; counts that must see each
event once de-duplicate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, days_between, hour_floor, micros_between
from orderflow.functions.rounding import mean_days, mean_days_of, round_ratio, sum_micros
from orderflow.functions.rules import normalise_label
from orderflow.operators.history import carry_forward
from orderflow.schema import EVENT_MILESTONES, EVENT_TO_COLUMN

TIMELINE_COLUMNS = {"created": "created_at", "approved": "approved_at",
                    "shipped": "shipped_at", "invoiced": "invoiced_at"}


def dedup_events(events: DataFrame) -> DataFrame:
    """Each ``event_id`` once; copies of an event are identical, so any copy serves."""
    return events.dropDuplicates(["event_id"])


def known_events(events: DataFrame) -> DataFrame:
    """Events with a known label and an event time, with the label normalised as ``step``."""
    step = normalise_label("milestone")
    return (events.withColumn("step", step)
            .where(F.col("step").isin(EVENT_MILESTONES) & F.col("event_time").isNotNull()))


def _latest(step: str) -> Column:
    """Aggregate: event time of the latest report of ``step``."""
    order = F.when(F.col("step") == F.lit(step), F.struct("ingest_time", "event_id"))
    return F.max_by("event_time", order)


def order_timelines(events: DataFrame) -> DataFrame:
    """One wide row per order: the latest reported time of each milestone and the event count."""
    known = known_events(events)
    return known.groupBy("order_id").agg(
        *[_latest(s).alias(TIMELINE_COLUMNS[s]) for s in EVENT_MILESTONES],
        F.count_distinct("event_id").alias("events"))


def latest_reports(events: DataFrame) -> DataFrame:
    """One row per order and milestone with its latest reported time."""
    known = known_events(events)
    return (known.groupBy("order_id", "step")
            .agg(F.max_by("event_time", F.struct("ingest_time", "event_id")).alias("reported_at")))


def event_step_durations(events: DataFrame) -> DataFrame:
    """Mean step days from the event timelines, over orders shipped at or after creation."""
    t = order_timelines(events).where(F.col("shipped_at") >= F.col("created_at"))
    pairs = [("created_to_approved", "created_at", "approved_at"),
             ("approved_to_shipped", "approved_at", "shipped_at"),
             ("shipped_to_invoiced", "shipped_at", "invoiced_at"),
             ("created_to_invoiced", "created_at", "invoiced_at")]
    return t.agg(*[mean_days_of(micros_between(a, b)).alias(n) for n, a, b in pairs])


def process_variants(events: DataFrame) -> DataFrame:
    """Orders per variant: reported milestones sorted by time, ties in process order.

    Each order has at most four milestones, so the per-order array is bounded;
    the share divides by a total over variants, of which there are at most a
    few dozen.
    """
    t = order_timelines(events)
    items = F.array(*[F.struct(F.col(TIMELINE_COLUMNS[s]).alias("t"), F.lit(i).alias("o"), F.lit(s).alias("s"))
                      for i, s in enumerate(EVENT_MILESTONES)])
    reported = F.filter(items, lambda x: x["t"].isNotNull())
    variant = F.array_join(F.transform(F.array_sort(reported), lambda x: x["s"]), ">")
    per_order = t.select(variant.alias("variant"), F.size(reported).alias("steps")).where(F.col("steps") > 0)
    counts = per_order.groupBy("variant", "steps").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("variant", F.col("steps").cast("int").alias("steps"), "orders",
                         round_ratio(F.col("orders"), total, 1.0, 4).alias("share"))


def late_event_counts(events: DataFrame, late_hours: float = 24) -> DataFrame:
    """Per normalised label: distinct events, those ingested over ``late_hours`` late, and the worst delay."""
    d = dedup_events(events).withColumn("_delay", micros_between("event_time", "ingest_time"))
    return d.groupBy(normalise_label("milestone").alias("milestone")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_delay") > F.lit(int(late_hours * MICROS_PER_HOUR))).alias("late_events"),
        (F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))


def hourly_milestone_counts(events: DataFrame) -> DataFrame:
    """Distinct events and orders per hour of event time and milestone."""
    d = known_events(dedup_events(events))
    return d.groupBy(hour_floor("event_time").alias("window_start"), F.col("step").alias("milestone")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("order_id").alias("orders"))


def milestone_label_profile(events: DataFrame) -> DataFrame:
    """Every raw label with its distinct events, normalised form and whether it is known."""
    d = dedup_events(events)
    out = d.groupBy("milestone").agg(F.count(F.lit(1)).alias("events"))
    norm = normalise_label("milestone")
    return out.select("milestone", "events", norm.alias("normalised"),
                      F.coalesce(norm.isin(EVENT_MILESTONES), F.lit(False)).alias("known"))


def milestone_rereports(events: DataFrame) -> DataFrame:
    """Per milestone: orders, those reported more than once, those with conflicting times, widest spread."""
    d = known_events(dedup_events(events))
    per_order = d.groupBy("step", "order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        micros_between(F.min("event_time"), F.max("event_time")).alias("_spread"))
    out = per_order.groupBy("step").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_n") >= 2).alias("rereported"),
        F.count_if(F.col("_spread") > 0).alias("conflicting"),
        F.max("_spread").alias("_max"))
    spread_days = F.round(F.col("_max").cast("double") / F.lit(MICROS_PER_DAY / 100.0), 0) / F.lit(100.0)
    return out.select(F.col("step").alias("milestone"), "orders", "rereported", "conflicting",
                      F.coalesce(spread_days, F.lit(0.0)).alias("max_spread_days"))


def unmatched_orders(events: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Event-stream orders the order table does not know, with distinct events and first arrival.

    Both sides are reduced to one row per key before the anti-join, and both
    reductions hash-partition on the key, so the join reuses that layout.
    """
    per_order = events.groupBy(key).agg(F.count_distinct("event_id").alias("events"),
                                        F.min("ingest_time").alias("first_ingest_time"))
    known = orders.where(F.col(key).isNotNull()).select(key).distinct()
    return per_order.join(known, key, "left_anti")


def reconcile_with_orders(events: DataFrame, orders: DataFrame, tolerance_days: float = 1.0) -> DataFrame:
    """Per milestone: order keys compared with the order table, agreeing and disagreeing.

    The order table is unpivoted to (key, milestone, value) and reduced to
    distinct values, so copies collapse before the join; the event side has
    one row per key and milestone, so the join emits at most one row per
    distinct order-table value and never pairs rows within a group.
    """
    reported = latest_reports(events)
    stacked = orders.where(F.col("order_id").isNotNull()).select("order_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("step"), F.col(c).alias("value")) for s, c in EVENT_TO_COLUMN.items()
    ])).alias("m")).select("order_id", "m.step", "m.value").where(F.col("value").isNotNull()).distinct()
    limit = int(tolerance_days * MICROS_PER_DAY)
    joined = reported.join(stacked, ["order_id", "step"])
    within = F.abs(micros_between("reported_at", "value")) <= F.lit(limit)
    per_key = joined.groupBy("step", "order_id").agg(F.max(within).alias("_ok"))
    out = per_key.groupBy("step").agg(F.count(F.lit(1)).alias("compared"), F.count_if("_ok").alias("agreeing"))
    return out.select(F.col("step").alias("milestone"), "compared", "agreeing",
                      (F.col("compared") - F.col("agreeing")).alias("disagreeing"))


def transition_graph(events: DataFrame) -> DataFrame:
    """Which milestone directly follows which, how often, for how many orders and after how many days.

    An order's path is all its events by time, repeats and unknown labels included; events
    without a time are left out. A path begins with a transition from NULL and ends with one to NULL.
    """
    label = normalise_label("milestone")
    path = dedup_events(events).where(F.col("event_time").isNotNull()).select(
        "order_id", "event_time", "event_id", label.alias("label"), F.struct(label.alias("label"), "event_time").alias("last"))
    steps = carry_forward(path, "order_id", "event_time", ["event_id"], ["last"], before=True).select(
        "order_id", F.col("last.label").alias("from_milestone"), F.col("label").alias("to_milestone"),
        micros_between("last.event_time", "event_time").alias("us"))
    ends = path.groupBy("order_id").agg(F.max_by("label", F.struct("event_time", "event_id")).alias("from_milestone")) \
        .select("order_id", "from_milestone", F.lit(None).cast("string").alias("to_milestone"), F.lit(None).cast("long").alias("us"))
    pair = ["from_milestone", "to_milestone"]
    # By order first: distinct orders are then counted without gathering them.
    per_order = steps.unionByName(ends).groupBy(*pair, "order_id").agg(F.count(F.lit(1)).alias("n"), sum_micros(F.col("us")).alias("us"))
    return per_order.groupBy(*pair).agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("orders"),
                                        F.sum("us").alias("us")) \
        .select(*pair, "transitions", "orders", mean_days(F.col("us"), F.col("transitions")).alias("avg_days"))


def open_orders(events: DataFrame) -> DataFrame:
    """Orders not yet invoiced: the furthest milestone they have reached and the days since then.

    Waiting is measured up to the newest arrival in the whole stream, whatever event that was.
    """
    stages = [F.when(F.col(TIMELINE_COLUMNS[s]).isNotNull(), F.struct(F.lit(s).alias("milestone"), F.col(TIMELINE_COLUMNS[s]).alias("since")))
              for s in reversed(EVENT_MILESTONES)]
    now = events.agg(F.max("ingest_time")).scalar()
    return order_timelines(events).where(F.col(TIMELINE_COLUMNS[EVENT_MILESTONES[-1]]).isNull()) \
        .select("order_id", F.coalesce(*stages).alias("at")) \
        .select("order_id", F.col("at.milestone").alias("last_milestone"), "at.since", days_between("at.since", now).alias("waiting_days"))


#: What the orders that stand at each milestone wait for.
STAGES = {"created": "awaiting_approval", "approved": "awaiting_shipping", "shipped": "awaiting_invoice", "invoiced": "invoiced"}


def work_in_progress(events: DataFrame) -> DataFrame:
    """How many orders stand at each stage at the end of every day, days without any news included.

    An order stands at the furthest milestone dated that day or earlier. It enters a stage on the
    milestone's day and leaves when a further one is reached, so daily counts are running
    sums of arrivals less departures. Only these sums, one row for each day, meet in one task.
    """
    days = [F.col(TIMELINE_COLUMNS[s]).cast("date") for s in EVENT_MILESTONES]
    moves = []
    for i, day in enumerate(days):
        left = F.array_min(F.array(*days[i + 1:])) if days[i + 1:] else F.lit(None).cast("date")
        stands = day.isNotNull() & (left.isNull() | (left > day))
        for when, change in ((day, F.when(stands, 1).otherwise(0)), (left, F.when(stands, -1).otherwise(0))):
            moves.append(F.struct(when.alias("day"), F.lit(EVENT_MILESTONES[i]).alias("step"), change.alias("change")))
    by_day = order_timelines(events).select(F.explode(F.array(*moves)).alias("m")).where("m.day is not null").groupBy("m.day") \
        .agg(*[F.sum(F.when(F.col("m.step") == s, F.col("m.change")).otherwise(0)).alias(name) for s, name in STAGES.items()])
    in_order = Window.partitionBy(F.lit(0)).orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("day"))
    return by_day.select("day", until.alias("until"), *[F.sum(name).over(in_order).alias(name) for name in STAGES.values()]) \
        .select(F.explode(F.sequence("day", "until")).alias("day"), *STAGES.values())
