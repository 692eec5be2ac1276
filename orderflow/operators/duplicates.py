"""Repeated keys and repeated rows.

Grouping on nearly unique keys is the one shuffle here that grows with the
table, so each operator projects only the columns it compares before
grouping, and never collects a group's rows: a hot key (even one holding a
third of the table) is reduced to one partial count per task on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys seen on more than one row with ``times_seen``, most frequent first.

    Keys compare exactly; all NULL keys form one key. Other columns are not
    compared, so exact copies and conflicting rows count alike.
    """
    keys = keys or ["order_id"]
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("times_seen"))
            .where(F.col("times_seen") > 1)
            .orderBy(F.col("times_seen").desc(), *[F.col(k).asc_nulls_first() for k in keys]))


def duplicate_key_count(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Number of keys seen more than once: a key seen three times adds 1."""
    keys = keys or ["order_id"]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("duplicate_orders"))


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring two or more times, all columns compared, with ``copies``."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows sharing a key but differing anywhere are all kept."""
    return df.dropDuplicates()


def conflicting_duplicates(df: DataFrame, key: str = "order_id", system: str = "source_system") -> DataFrame:
    """Non-NULL keys whose rows hold two or more distinct versions.

    Rows are first reduced to distinct versions with their row counts, so
    the per-key step sees versions, not copies; the systems list is a
    ``collect_set`` over a low-cardinality column.
    """
    versions = (df.where(F.col(key).isNotNull())
                .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy(key).agg(
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("versions"),
                F.array_sort(F.collect_set(system)).alias("systems"))
            .where(F.col("versions") > 1))
