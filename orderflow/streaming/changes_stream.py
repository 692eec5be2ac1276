"""Applying change records as a stream onto the order table.

Each micro-batch sums up its changes as one row for each key it touches (see
:mod:`orderflow.operators.changes`) and appends those rows to a table of histories.
Neither the order table nor earlier changes are read for that. The current order table
is the base table with the combined histories applied; it equals the batch merge of all
changes, however the stream was split, stopped or restarted, and in whatever order the
changes arrived. :func:`compact_histories` keeps the number of rows for each key low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.changes import HISTORY_SCHEMA, apply_histories, combine_histories, key_histories
from orderflow.schema import CHANGE_SCHEMA
from orderflow.sources.tables import job_dir, read_table, stream_table
from orderflow.streaming.batches import append_batch, compact, finish, read_keyed


def merge_stream(changes: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Start keeping the histories of all changed keys in ``table``."""
    return (changes.writeStream.foreachBatch(lambda batch, i: append_batch(key_histories(batch), table, i))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_orders(spark: SparkSession, base: DataFrame, table: str) -> DataFrame:
    """The order table now: ``base`` with all changes applied that ``table`` knows of."""
    return apply_histories(base, combine_histories(read_keyed(spark, table, HISTORY_SCHEMA)))


def compact_histories(spark: SparkSession, table: str) -> str | None:
    """Snapshot one row for each changed key; see :func:`orderflow.streaming.batches.compact`."""
    return compact(spark, table, HISTORY_SCHEMA, lambda rows: combine_histories(rows).join(
        rows.groupBy("order_id").agg(F.max("batch_id").alias("batch_id")), "order_id"))


def order_changes_stream_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order table after streaming all change records onto it."""
    run = out_dir or job_dir(spark, "order_changes_stream_merge")
    changes = stream_table(spark, tables_dir, "order_changes", CHANGE_SCHEMA)
    finish(merge_stream(changes, f"{run}/histories", f"{run}/_checkpoint"))
    return current_orders(spark, read_table(spark, tables_dir, "erp_orders"), f"{run}/histories")
