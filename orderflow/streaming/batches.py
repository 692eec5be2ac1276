"""Idempotent micro-batch tables for ``foreachBatch`` sinks.

A streaming query may replay its last micro-batch after a restart. Each attempt
at a batch writes into a folder of its own, ``<table>/batch_id=<n>/attempt=<tag>``,
and commits by writing ``_SUCCESS`` last (Spark's job commit). A replayed batch that
has committed is skipped, and readers only see committed attempts, so every change is
applied exactly once, whatever an attempt that died has left behind.

Keyed tables (:func:`read_keyed`) hold many rows for a key, of which the one of the
highest ``batch_id`` is current. :func:`compact` writes such a table as a snapshot
that readers start from.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.sources.tables import sub_folders

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)


def finish(query: StreamingQuery) -> None:
    """Wait until ``query`` has taken all available input; raise what made it fail."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _committed(spark: SparkSession, table: str, prefix: str) -> list[str]:
    """Complete folders ``<prefix>...`` directly below ``table``."""
    return [x for x in sub_folders(spark, table, prefix) if sub_folders(spark, x, "_SUCCESS", files=True)]


def committed_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Each committed batch of ``table`` with the folder of its first complete attempt."""
    done = {}
    for batch in sub_folders(spark, table, "batch_id="):
        if attempts := _committed(spark, batch, "attempt="):
            done[int(batch.rsplit("=", 1)[1])] = min(attempts)
    return done


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    return bool(_committed(spark, f"{table}/batch_id={batch_id}", "attempt="))


def append_batch(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, unless that batch is already committed."""
    if not is_committed(df.sparkSession, table, batch_id):
        path = f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def read_batches(spark: SparkSession, table: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """The committed batches of ``table`` later than ``after``, with their ``batch_id``; empty if none yet."""
    schema = _with_batch(schema)
    paths = [path for batch, path in committed_batches(spark, table).items() if batch > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.names)


def _snapshot(spark: SparkSession, table: str) -> tuple[str | None, int]:
    """The newest complete snapshot of ``table`` and the last batch that it covers."""
    found = {int(x.rsplit("upto=", 1)[1].split("-")[0]): x for x in _committed(spark, f"{table}_snapshot", "upto=")}
    return (found[max(found)], max(found)) if found else (None, -1)


def read_keyed(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of a keyed table with their ``batch_id``: the newest snapshot and the batches after it."""
    path, upto = _snapshot(spark, table)
    rows = read_batches(spark, table, schema, after=upto)
    return rows if path is None else spark.read.schema(_with_batch(schema)).parquet(path).unionByName(rows)


def compact(spark: SparkSession, table: str, schema: T.StructType,
            reduce: Callable[[DataFrame], DataFrame]) -> str | None:
    """Write the committed batches of ``table``, reduced to one row for each key, as a snapshot.

    ``reduce`` gets the rows with their ``batch_id`` and keeps that column. Nothing is
    deleted. Returns the snapshot's path, or None while no batch has committed. Batches
    committed meanwhile are read on top of the snapshot.
    """
    upto = max(committed_batches(spark, table), default=None)
    path, covered = _snapshot(spark, table)
    if upto is None or covered >= upto:
        return path
    rows = read_keyed(spark, table, schema).where(F.col("batch_id") <= upto)
    path = f"{table}_snapshot/upto={upto}-{uuid.uuid4().hex}"
    reduce(rows).select(*_with_batch(schema).names).write.mode("errorifexists").parquet(path)
    return path


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key, ``batch_id`` included."""
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row")).select(*keys, "row.*")
