"""Incremental ingest of the raw CSV feed by whole files, surviving stops.

Files are taken in order of arrival, some at a time. Which files a batch has is written down
before their lines are parsed, and committing the parsed lines finishes them all at once.
After a stop, the list of an unfinished batch is taken up again, so a file is processed
completely or not at all, and never twice. The record grows by one row for each file.

Headline figures are kept beside the lines: one row for each file, with the totals up to it.
A batch adds its own rows to them and needs only the last totals and how often each key has
been seen, not earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.dates import micros_between
from orderflow.functions.rounding import mean_days
from orderflow.functions.rules import default_rules
from orderflow.operators.process import timeline_ok
from orderflow.schema import FEED_SCHEMA
from orderflow.sources.feed import LINE_SCHEMA, order_rows, parse_lines
from orderflow.sources.tables import job_dir, read_table
from orderflow.streaming.batches import append_batch, committed_batches, is_committed, read_batches

#: Files of a batch, so that none has to hold a whole backlog.
FILES_PER_BATCH = 1000

FILE_SCHEMA = T.StructType([FEED_SCHEMA["feed_file"], FEED_SCHEMA["received_at"], T.StructField("place", T.LongType())])
KEY_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("seen", T.LongType())])
_TOTALS = ["total_orders", "data_quality_issues", "duplicate_orders", "measured", "cycle_us"]
FIGURE_SCHEMA = T.StructType([*FILE_SCHEMA, T.StructField("new_orders", T.LongType()), *[
    T.StructField(c, T.DecimalType(38, 0) if c == "cycle_us" else T.LongType()) for c in _TOTALS]])


def _batch(spark: SparkSession, table: str, schema: T.StructType, batch: int) -> DataFrame:
    return read_batches(spark, table, schema, after=batch - 1).where(F.col("batch_id") == batch).drop("batch_id")


def _next_files(feed: DataFrame, root: str, limit: int) -> int | None:
    """Write down the next files to take and return the number of their batch; None if there are none."""
    spark = feed.sparkSession
    batch = max(committed_batches(spark, f"{root}/files"), default=-1)
    if batch >= 0 and not is_committed(spark, f"{root}/lines", batch):
        return batch
    known = read_batches(spark, f"{root}/files", FILE_SCHEMA).select("feed_file")
    files = feed.groupBy("feed_file").agg(F.max("received_at").alias("received_at")) \
        .join(known, "feed_file", "left_anti").orderBy("received_at", "feed_file").limit(limit).collect()
    if not files:
        return None
    rows = [(r.feed_file, r.received_at, i) for i, r in enumerate(files)]
    append_batch(spark.createDataFrame(rows, FILE_SCHEMA).coalesce(1), f"{root}/files", batch + 1)
    return batch + 1


def ingest_files(feed: DataFrame, root: str, files_per_batch: int = FILES_PER_BATCH, batches: int | None = None) -> None:
    """Parse the files of ``feed`` that the tables under ``root`` don't have yet, by default all of them.

    One run at a time may write to ``root``. Lines of a finished file that come again are ignored.
    """
    spark = feed.sparkSession
    while batches is None or batches > 0:
        batch = _next_files(feed, root, files_per_batch)
        if batch is None:
            return
        names = [r.feed_file for r in _batch(spark, f"{root}/files", FILE_SCHEMA, batch).collect()]
        lines = feed.where(F.col("feed_file").isin(names))
        append_batch(parse_lines(lines), f"{root}/lines", batch, partition_by=("kind",))
        batches = batches and batches - 1


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all parsable lines so far."""
    return order_rows(read_batches(spark, f"{root}/lines", LINE_SCHEMA))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines so far that cannot become order rows, with the reason."""
    return read_batches(spark, f"{root}/lines", LINE_SCHEMA).where("kind = 'rejected'") \
        .select("feed_file", "line_no", "reason", "fields", "line")


def _repeated_keys(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """For each file, how many order keys came a second time with it; NULL is a key like any other."""
    in_files = rows.groupBy("order_id", "place").agg(F.count(F.lit(1)).alias("n"))
    known = seen.groupBy(F.col("order_id").alias("known")).agg(F.sum("seen").alias("seen"))
    upto = F.sum("n").over(Window.partitionBy("order_id").orderBy("place")) + F.coalesce("seen", F.lit(0))
    return in_files.join(known, F.col("order_id").eqNullSafe(F.col("known")), "left").withColumn("upto", upto) \
        .where("upto > 1 and upto - n <= 1").groupBy("place").agg(F.count(F.lit(1)).alias("duplicate_orders"))


def update_figures(spark: SparkSession, root: str) -> None:
    """Add the files ingested since the last call to the running figures under ``root``."""
    for batch in sorted(committed_batches(spark, f"{root}/lines")):
        if is_committed(spark, f"{root}/figures", batch):
            continue
        files = _batch(spark, f"{root}/files", FILE_SCHEMA, batch)
        rows = order_rows(_batch(spark, f"{root}/lines", LINE_SCHEMA, batch)).join(F.broadcast(files), "feed_file")
        append_batch(rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("seen")), f"{root}/keys", batch)
        cycle = F.when(timeline_ok(), micros_between("order_date", "invoice_date"))
        issues = sum((F.count_if(rule) for rule in default_rules().values()), F.lit(0))
        own = rows.groupBy("place").agg(F.count(F.lit(1)).alias("total_orders"), issues.alias("data_quality_issues"),
                                        F.count(cycle).alias("measured"), F.sum(cycle.cast("decimal(38,0)")).alias("cycle_us"))
        seen = read_batches(spark, f"{root}/keys", KEY_SCHEMA).where(F.col("batch_id") < batch)
        before = _batch(spark, f"{root}/figures", FIGURE_SCHEMA, batch - 1).orderBy(F.desc("place")).first() if batch else None
        # One row for each file of the batch.
        upto = Window.partitionBy(F.lit(0)).orderBy("place")
        figures = files.join(own, "place", "left").join(_repeated_keys(rows, seen), "place", "left").select(
            *FILE_SCHEMA.names, F.coalesce("total_orders", F.lit(0)).alias("new_orders"),
            *[(F.coalesce(F.sum(c).over(upto), F.lit(0)) + F.lit(before[c] if before else 0)).cast(FIGURE_SCHEMA[c].dataType).alias(c)
              for c in _TOTALS])
        append_batch(figures, f"{root}/figures", batch)


def running_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row for each file with its new orders and the headline figures of all orders up to it."""
    return read_batches(spark, f"{root}/figures", FIGURE_SCHEMA).select(
        "feed_file", "received_at", "new_orders", *_TOTALS[:3], mean_days(F.col("cycle_us"), F.col("measured")).alias("avg_cycle_days"))


def order_feed_incremental_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All parsable feed lines, ingested file by file in order of arrival."""
    run = out_dir or job_dir(spark, "order_feed_incremental_ingest")
    ingest_files(read_table(spark, tables_dir, "order_feed"), run)
    return ingested_rows(spark, run)


def order_feed_running_kpis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The headline figures after each feed file, kept up to date as files arrive."""
    run = out_dir or job_dir(spark, "order_feed_running_kpis")
    ingest_files(read_table(spark, tables_dir, "order_feed"), run)
    update_figures(spark, run)
    return running_figures(spark, run)
