"""Headed CSV export of the order table and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schema import ORDER_COLUMNS
from orderflow.sources.feed import NULL_TOKENS, typed

_LAYOUT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_orders_csv(df: DataFrame, path: str, rows_per_file: int = 0) -> str:
    """Write the order columns as headed CSV files into the new folder ``path``.

    Fields holding a comma or quote are quoted with doubled inner quotes;
    spaces are kept; timestamps keep microseconds. NULL and the empty string
    are both written as an empty cell. ``rows_per_file`` cuts the files that
    Spark's tasks write; 0 leaves them whole.
    """
    (df.select(*ORDER_COLUMNS).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .options(**_LAYOUT, emptyValue="", nullValue="", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    return path


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order rows from a folder of headed CSV files that all have the same columns, in any order.

    Cells are typed as those of the feed; one that is not a valid value, or is NA, N/A or null, is NULL.
    """
    cells = spark.read.options(**_LAYOUT).csv(path)
    return cells.select(*[typed(c, F.when(~F.col(c).isin(NULL_TOKENS), F.col(c))).alias(c) for c in ORDER_COLUMNS])
