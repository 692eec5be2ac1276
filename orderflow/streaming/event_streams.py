"""Structured Streaming jobs over the milestone event stream.

Each job reads the events as a file stream, keeps its state in the
streaming checkpoint and can be stopped and restarted at any point: a
restart resumes from the checkpoint without losing or repeating events.
The ``*_stream`` functions take a streaming DataFrame and output folders so
callers can run them continuously; the jobs of ``(spark, tables_dir)`` run
them to the end of the available input (``availableNow``) and return the
resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.dates import MICROS_PER_DAY, micros_between
from orderflow.functions.rounding import mean_days
from orderflow.operators.events import TIMELINE_COLUMNS, _latest, known_events
from orderflow.schema import EVENT_MILESTONES, EVENT_SCHEMA
from orderflow.sources.tables import job_dir, stream_table
from orderflow.streaming.batches import (
    append_batch, compact, finish, newest_rows, read_batches, read_keyed, state_on_disk,
)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "milestone_events", EVENT_SCHEMA)


def _start(changed: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hand the groups that each micro-batch changed to ``sink``."""
    with state_on_disk(changed.sparkSession):
        return (changed.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --- de-duplicated copy of the stream -----------------------------------------

def dedup_stream(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append each ``event_id`` once to the Parquet table ``out``.

    ``dropDuplicates`` keeps every seen id in the state store, so an event
    redelivered days later or after a restart is still dropped; the file
    sink's log makes the appends exactly-once.
    """
    with state_on_disk(events.sparkSession):
        return (events.dropDuplicates(["event_id"]).writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start())


def milestone_events_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Redelivered milestone events dropped, each event kept once."""
    run = out_dir or job_dir(spark, "milestone_events_dedup")
    finish(dedup_stream(_events(spark, tables_dir), f"{run}/events", f"{run}/_checkpoint"))
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{run}/events")


# --- per-order timelines -----------------------------------------------------

TIMELINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    *[T.StructField(TIMELINE_COLUMNS[s], T.TimestampNTZType()) for s in EVENT_MILESTONES],
    T.StructField("events", T.LongType()),
])


def timeline_stream(events: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep one timeline row per order in ``table``, updated as events arrive.

    The per-order aggregate lives in the state store; each micro-batch emits
    the orders it changed, and those rows are appended as a new batch of the
    table, so an order's newest batch holds its current timeline.
    """
    known = known_events(events.dropDuplicates(["event_id"]))
    timelines = known.groupBy("order_id").agg(
        *[_latest(s).alias(TIMELINE_COLUMNS[s]) for s in EVENT_MILESTONES],
        F.count(F.lit(1)).alias("events"))
    return _start(timelines, lambda batch, i: append_batch(batch, table, i), checkpoint)


def current_timelines(spark: SparkSession, table: str) -> DataFrame:
    """The newest timeline row of every order in a table kept by :func:`timeline_stream`."""
    return newest_rows(read_keyed(spark, table, TIMELINE_SCHEMA), ["order_id"]).drop("batch_id")


def compact_timelines(spark: SparkSession, table: str) -> str | None:
    """Snapshot the newest timeline row of every order in ``table``; see :func:`compact`."""
    return compact(spark, table, TIMELINE_SCHEMA, lambda rows: newest_rows(rows, ["order_id"]))


def event_order_timelines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One timeline row per order, folded from the event stream."""
    run = out_dir or job_dir(spark, "event_order_timelines")
    finish(timeline_stream(_events(spark, tables_dir), f"{run}/timelines", f"{run}/_checkpoint"))
    return current_timelines(spark, f"{run}/timelines")


# --- hourly counts -------------------------------------------------------------

HOURLY_KEYS = ["window_start", "milestone", "order_id"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("milestone", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("events", T.LongType()),
])


def hourly_stream(events: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Count events per hour window, milestone and order, updating windows as late events arrive.

    No watermark is set, so no event is dropped for lateness; the per-order
    grain makes distinct orders a plain count when the table is read.
    """
    known = known_events(events.dropDuplicates(["event_id"]))
    counts = (known.groupBy(F.window("event_time", "1 hour").start.alias("window_start"),
                            F.col("step").alias("milestone"), "order_id")
              .agg(F.count(F.lit(1)).alias("events")))
    return _start(counts, lambda batch, i: append_batch(batch, table, i), checkpoint)


def current_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Distinct events and orders per hour window and milestone from :func:`hourly_stream`'s table."""
    newest = newest_rows(read_keyed(spark, table, HOURLY_SCHEMA), HOURLY_KEYS)
    return newest.groupBy("window_start", "milestone").agg(
        F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("orders"))


def compact_hourly_counts(spark: SparkSession, table: str) -> str | None:
    """Snapshot the newest count of every hour, milestone and order in ``table``."""
    return compact(spark, table, HOURLY_SCHEMA, lambda rows: newest_rows(rows, HOURLY_KEYS))


def hourly_milestone_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events and orders per event-time hour and milestone, late events included."""
    run = out_dir or job_dir(spark, "hourly_milestone_counts")
    finish(hourly_stream(_events(spark, tables_dir), f"{run}/hourly", f"{run}/_checkpoint"))
    return current_hourly_counts(spark, f"{run}/hourly")


# --- watermarked daily cycle time ------------------------------------------------

#: Times are microseconds since 1970-01-01 00:00, without a time zone.
CYCLE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("invoiced", T.LongType()),
    T.StructField("newest", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("avg_cycle_days", T.DoubleType()),
])


def _day(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(MICROS_PER_DAY))


def daily_cycle_stream(events: DataFrame, root: str, checkpoint: str, delay_days: int = 3) -> StreamingQuery:
    """Mean created-to-invoiced days per day of invoicing, each day emitted once final.

    A day is final when an event ``delay_days`` later than its end has been seen. Events that
    arrive after their day is final are dropped. Each order's first reports of being created
    and invoiced are folded into ``<root>/orders``, however far apart they are; the final
    days are appended to ``<root>/days``, for which that table is read once a day of event time.
    """
    # Watermarks need TIMESTAMP; the wall-clock times are taken as UTC instants
    # by microsecond arithmetic, so the session time zone plays no part.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    instants = events.withColumn("event_time", F.timestamp_micros(micros_between(epoch, "event_time")))
    timely = known_events(instants).withWatermark("event_time", f"{delay_days} days") \
        .dropDuplicates(["event_id", "event_time"]).withColumn("micros", F.unix_micros("event_time"))

    def first(step: str) -> Column:
        return F.min_by("micros", F.when(F.col("step") == step, F.struct("ingest_time", "event_id")))

    folded = timely.groupBy("order_id").agg(
        first("created").alias("created"), first("invoiced").alias("invoiced"), F.max("micros").alias("newest"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(batch, f"{root}/orders", batch_id)
        rows = read_keyed(spark, f"{root}/orders", CYCLE_SCHEMA).where(F.col("batch_id") <= batch_id)
        final = F.floor(F.col("newest") / F.lit(MICROS_PER_DAY)) - delay_days
        since, until = rows.agg(F.max(F.when(F.col("batch_id") < batch_id, final)), F.max(final)).first()
        if until is None or until == since:
            return
        done = newest_rows(rows, ["order_id"]).where("invoiced >= created").withColumn("day", _day("invoiced")) \
            .where((F.col("day") < until) & (F.lit(since is None) | (F.col("day") >= F.lit(since))))
        append_batch(done.groupBy("day").agg(
            F.count(F.lit(1)).alias("orders"), F.sum((F.col("invoiced") - F.col("created")).cast("decimal(38,0)"))
            .alias("micros")).select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "orders",
                                     mean_days(F.col("micros"), F.col("orders")).alias("avg_cycle_days")),
            f"{root}/days", batch_id)

    return _start(folded, sink, checkpoint)


def watermarked_daily_cycle_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily mean cycle days from the event stream, final days only, too-late events dropped."""
    run = out_dir or job_dir(spark, "watermarked_daily_cycle_time")
    finish(daily_cycle_stream(_events(spark, tables_dir), run, f"{run}/_checkpoint"))
    return read_batches(spark, f"{run}/days", DAILY_SCHEMA).drop("batch_id")
