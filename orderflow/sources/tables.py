"""Reading the input tables and choosing where outputs go."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``<tables_dir>/<name>.parquet``, oldest first.

    The table may be one file or a folder of part files. A stream only takes folders and
    patterns, so the last letter is written as a pattern that matches itself.
    """
    return stream_files(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema, files_per_batch)


def stream_files(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``, a folder or a pattern, as they arrive."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs, stream checkpoints and lineage cuts all live under it, so every
    executor and a restarted driver can reach them.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


def new_run_id() -> str:
    """A unique, time-sortable id for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_root(spark: SparkSession, job: str, base: str | None = None) -> str:
    """The folder that holds all runs of ``job``: ``<base>/<job>``.

    ``base`` defaults to ``<spark.checkpoint.dir>/orderflow``.
    """
    return f"{(base or f'{shared_dir(spark)}/orderflow').rstrip('/')}/{job}"


def job_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``<base>/<job>/<run id>``.

    A run never writes into a folder an earlier run made, so nothing needs deleting.
    """
    return f"{job_root(spark, job, base)}/{new_run_id()}"


def sub_folders(spark: SparkSession, path: str, prefix: str = "", files: bool = False) -> list[str]:
    """Paths of the folders (or files) directly below ``path`` whose names begin with ``prefix``.

    Works on whatever file system ``path`` names; empty if ``path`` does not exist.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [f"{path}/{x.getPath().getName()}" for x in fs.listStatus(root)
            if x.isDirectory() != files and x.getPath().getName().startswith(prefix)]
