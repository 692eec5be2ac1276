"""Alerts for orders without news: a timer for each open order in a stream's state.

News of an order sets its timer anew. If the timer runs out, or the next news turns out to have
come too late, the order is reported, once. Time is the arrival time of events, so a replay of old
events gives the same alerts as watching them live.

Each micro-batch updates the timers of all its orders together, by grouping and sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.dates import MICROS_PER_DAY, micros_between
from orderflow.functions.rules import WHITE_SPACE, normalise_label
from orderflow.schema import EVENT_MILESTONES, EVENT_SCHEMA
from orderflow.sources.tables import job_dir, stream_table, sub_folders
from orderflow.streaming.batches import append_batch, finish, is_committed, newest_rows, read_batches

ALERT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("last_milestone", T.StringType()),
    T.StructField("waiting_since", T.TimestampNTZType()), T.StructField("alert_at", T.TimestampNTZType())])

#: An order's first and last arrival without a wait beyond the limit between them, in microseconds
#: since 1970, its furthest stage, whether no alert can come any more, and whether this row raised one.
TIMER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    T.StructField("stage", T.IntegerType()), T.StructField("done", T.BooleanType()),
    T.StructField("alert", T.BooleanType())])
CLOCK_SCHEMA = T.StructType([T.StructField("newest", T.LongType())])

_FINAL = len(EVENT_MILESTONES) - 1
_EPOCH = "1970-01-01 00:00:00"


def _wall_time(micros: Column) -> Column:
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _judged_timers(news: DataFrame, timers: DataFrame, newest: int | None, limit: int) -> DataFrame:
    """New rows of TIMER_SCHEMA for the orders that have news or whose timer runs out.

    A timer stops where the first wait beyond the limit begins. No such wait fits within a period of
    the limit's length, so the first and last arrivals of each period are enough to find it, and an
    order with very many events comes down to few rows.
    """
    span = ["order_id", "first", "last", "stage", "done"]
    periods = news.groupBy("order_id", (F.col("at") - F.pmod("at", F.lit(limit))).alias("period")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("stage").alias("stage")).withColumn("done", F.lit(False))
    rows = periods.select(*span, F.lit(True).alias("new")).unionByName(timers.select(*span, F.lit(False).alias("new")))
    arrivals = Window.partitionBy("order_id").orderBy("first", "last")
    rows = rows.withColumn("before", F.max("last").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("late", F.max(F.coalesce(F.col("first") - F.col("before") > F.lit(limit), F.lit(False))).over(
            arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = rows.groupBy("order_id").agg(
        F.min("first").alias("first"), *[F.max(F.when(~F.col("late"), F.col(c))).alias(c) for c in ("last", "stage")],
        *[F.max(c).alias(c) for c in ("done", "new", "late")]).where("not done")
    out_of_time = F.col("late") | F.coalesce(F.col("last") + F.lit(limit) <= F.lit(newest).cast("long"), F.lit(False))
    return joined.withColumn("alert", (F.col("stage") < _FINAL) & out_of_time).where("new or alert") \
        .withColumn("done", F.col("alert") | (F.col("stage") == _FINAL)).select(*TIMER_SCHEMA.names)


def stuck_order_stream(events: DataFrame, out: str, checkpoint: str, limit_days: float = 10) -> StreamingQuery:
    """Append to the Parquet table ``out`` each order that had no news for ``limit_days`` before it was invoiced.

    Events are taken in order of arrival, in any order within a micro-batch. Redelivered copies
    carry their first arrival time and change nothing. The timers are kept beside ``out``, in
    ``<out>_timers``, and the newest arrival of each micro-batch in ``<out>_clock``. The latter is
    written last, so a micro-batch that stopped halfway is finished when it comes again.
    """
    limit = int(limit_days * MICROS_PER_DAY)
    at = micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), "ingest_time")
    stage = F.when(F.col("event_time").isNotNull(), F.array_position(F.lit(EVENT_MILESTONES), normalise_label("milestone")) - 1)
    # Events that don't count are kept: they still show how late it is.
    news = events.select("order_id", at.alias("at"), F.coalesce(stage, F.lit(-1)).cast("int").alias("stage"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, timers, clock = batch.sparkSession, f"{out}_timers", f"{out}_clock"
        if is_committed(spark, clock, batch_id):
            return
        resumed = is_committed(spark, timers, batch_id)
        times = batch.select(F.col("at").alias("newest")).unionByName(read_batches(spark, clock, CLOCK_SCHEMA).drop("batch_id"))
        newest = times.agg(F.max("newest")).first()[0]
        if not resumed:
            running = newest_rows(read_batches(spark, timers, TIMER_SCHEMA), ["order_id"])
            append_batch(_judged_timers(batch.where("stage >= 0"), running, newest, limit), timers, batch_id)
        alerts = read_batches(spark, timers, TIMER_SCHEMA, after=batch_id - 1).where("alert").select(
            "order_id", F.get(F.lit(EVENT_MILESTONES), "stage").alias("last_milestone"),
            _wall_time(F.col("last")).alias("waiting_since"), _wall_time(F.col("last") + F.lit(limit)).alias("alert_at"))
        if resumed and sub_folders(spark, out, "part-", files=True):  # some may have been written before the stop
            alerts = alerts.join(spark.read.schema(ALERT_SCHEMA).parquet(out).select("order_id"), "order_id", "left_anti")
        alerts.write.mode("append").parquet(out)
        append_batch(spark.createDataFrame([(newest,)], CLOCK_SCHEMA), clock, batch_id)

    return (news.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stuck_order_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders that had no news for more than ten days before they were invoiced, each reported once."""
    run = out_dir or job_dir(spark, "stuck_order_alerts")
    finish(stuck_order_stream(stream_table(spark, tables_dir, "milestone_events", EVENT_SCHEMA), f"{run}/alerts", f"{run}/_checkpoint"))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/alerts")


STUCK_ORDER_ALERTS_SQL = f"""
WITH k AS (SELECT DISTINCT order_id, event_id, ingest_time,
        list_position(['created', 'approved', 'shipped', 'invoiced'], lower(trim(milestone, '{WHITE_SPACE}'))) AS stage
    FROM milestone_events WHERE event_time IS NOT NULL AND stage > 0),
w AS (SELECT order_id, ingest_time, max(stage) OVER (PARTITION BY order_id ORDER BY ingest_time) AS reached,
        lead(ingest_time) OVER (PARTITION BY order_id ORDER BY ingest_time) AS next FROM k)
SELECT order_id, ['created', 'approved', 'shipped', 'invoiced'][reached] AS last_milestone, ingest_time AS waiting_since,
       ingest_time + INTERVAL 10 DAY AS alert_at
FROM w WHERE reached < 4 AND (next IS NULL OR next > ingest_time + INTERVAL 10 DAY)
    AND ingest_time + INTERVAL 10 DAY <= (SELECT max(ingest_time) FROM milestone_events)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_time) = 1
"""
