"""Writing result tables and reading them back.

Every write goes to a folder that does not exist yet (``errorifexists``), so
a job never deletes anything: a rerun writes a new run folder beside the old
one, and readers take the newest complete run (see :func:`latest_run`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderflow.sources.tables import sub_folders

FORMATS = ("parquet", "csv", "json")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder ``path`` in ``fmt`` (Parquet, CSV with a header, or JSON lines)."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False,
                                timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    if fmt == "json":
        writer = writer.options(ignoreNullFields=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.save(path)
    return path


def read_table_at(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: T.StructType | None = None) -> DataFrame:
    """Read a folder written by :func:`write_table`."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False,
                                timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    if fmt == "json":
        reader = reader.options(timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return reader.load(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return what was written, read back with the same schema."""
    write_table(df, path, fmt)
    return read_table_at(df.sparkSession, path, fmt, df.schema if fmt != "parquet" else None)


def latest_run(spark: SparkSession, job_root: str) -> str | None:
    """The newest run folder under ``job_root`` that was marked complete by :func:`mark_done`.

    Run folders have names that sort by time, so this is how a rerun replaces earlier outputs.
    """
    runs = [x for x in sub_folders(spark, job_root) if sub_folders(spark, x, "_DONE", files=True)]
    return max(runs, default=None)


def mark_done(spark: SparkSession, run_dir: str) -> None:
    """Mark a run folder complete, after all of its datasets are written."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{run_dir}/_DONE")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, False).close()
