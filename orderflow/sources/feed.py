"""Parsing raw CSV export lines into typed order rows.

The feed arrives as one row per physical line: ``(feed_file, line_no,
received_at, line)``. Line 1 of each file is its header, and files may order
their columns differently, so columns are bound by name per file. Lines are
split with RFC 4180 quoting entirely in built-in expressions
(``regexp_extract_all`` and higher-order functions), so parsing runs in the
JVM on every executor with no Python in the hot path.

Each data line either becomes an order row or lands in quarantine with a
reason, never both. Where a file has no header, nothing tells what its cells
mean: its well-formed lines are rows with all order columns NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.rules import trimmed
from orderflow.schema import ORDER_COLUMNS, ORDER_SCHEMA

# One CSV field: a double-quoted text with doubled inner quotes, or bare text.
# The quantifiers are possessive: inside quotes a character either is or is
# not a quote, so giving back characters never finds another match, and the
# possessive form keeps the Java regex engine from backtracking on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A line whose quoting is well formed from start to end.
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field together with the comma before it; quoted fields may hold commas,
# and a quote that never closes takes the rest of the line as one field.
_TOKEN = r',("(?:[^"]++|"")*+(?:"|$)|[^,]*+)'
# Unquoted cells that stand for a missing value (case-sensitive).
NULL_TOKENS = ["", "NA", "N/A", "null"]
# Accepted date layouts: a bare date, or date and time separated by a space or 'T'.
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"
_BOM = "﻿"

#: What becomes of a line. ``kind`` is ``header``, ``order``, ``rejected`` (with ``reason`` and
#: ``fields``) or ``headless`` (well formed, in a file without a header); ``line`` is NULL for orders.
LINE_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.LongType()), *ORDER_SCHEMA.fields,
    T.StructField("reason", T.StringType()), T.StructField("fields", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("kind", T.StringType()),
])


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, quotes still on: ``array<string>``.

    A line without any quote is split on its commas directly. Otherwise a
    comma is put in front of the line so every field, the first included, is
    matched together with the comma before it; no match is ever empty.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_TOKEN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def well_formed(line: Column) -> Column:
    """True when every quote in the line opens and closes a field."""
    return ~line.contains('"') | line.rlike(_WELL_FORMED)


def cell_value(raw: Column) -> Column:
    """The value of one raw field: quotes removed and unescaped, or NULL for a null token."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (F.when(quoted, inner)
            .when(raw.isin(NULL_TOKENS), F.lit(None).cast("string"))
            .otherwise(raw))


def typed(col: str, text: Column) -> Column:
    """Convert a cell's text to the order schema's type; invalid text becomes NULL."""
    dtype = ORDER_SCHEMA[col].dataType.simpleString()
    if dtype == "string":
        return text
    if dtype == "timestamp_ntz":
        return F.when(text.rlike(_DATE_TEXT), text.try_cast("timestamp_ntz"))
    return text.try_cast(dtype)


def _classify(lines: DataFrame) -> DataFrame:
    """Lines with their cell values, field count and a reject reason (NULL if parsable)."""
    blank = trimmed("line") == ""
    fields = split_fields(F.col("line"))
    n = F.when(blank, F.lit(0)).otherwise(F.size(fields)).cast("long")
    reason = (F.when(blank, F.lit("empty"))
              .when(~well_formed(F.col("line")) | (n != F.lit(len(ORDER_COLUMNS))), F.lit("field_count")))
    return lines.select("feed_file", "line_no", "line", F.transform(fields, cell_value).alias("cells"),
                        n.alias("fields"), reason.alias("reason"))


def _placed_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its ``kind``, its cells and where each order column is among them.

    Each line is split once, then joined to the one row of its file that says where each column
    is; Spark broadcasts that side if it is small, and splits a hot file's partition if not.
    """
    headers = lines.where("line_no = 1") if headers is None else headers
    names = F.transform(split_fields(F.regexp_replace("line", f"^{_BOM}", "")), cell_value)
    places = headers.groupBy("feed_file").agg(F.min("line").alias("line")).select(
        "feed_file", F.array(*[F.array_position(names, F.lit(c)).cast("int") for c in ORDER_COLUMNS]).alias("places"))
    kind = (F.when(F.col("line_no") == 1, "header").when(F.col("reason").isNotNull(), "rejected")
            .when(F.col("places").isNull(), "headless").otherwise("order"))
    return _classify(lines).join(places, "feed_file", "left").withColumn("kind", kind)


def _cell(column: str) -> Column:
    """The text of an order column in a line of :func:`_placed_lines`; NULL where the file lacks the column."""
    return F.get("cells", F.get("places", F.lit(ORDER_COLUMNS.index(column))) - 1)


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line as a row of LINE_SCHEMA, typed where it is an order.

    ``headers`` has the ``feed_file`` and ``line`` of first lines, by default those in ``lines``.
    """
    is_order = F.col("kind") == "order"
    cells = [F.when(is_order, typed(c, _cell(c))).alias(c) for c in ORDER_COLUMNS]
    return _placed_lines(lines, headers).select("feed_file", "line_no", *cells, "reason", "fields",
                                                F.when(~is_order, F.col("line")).alias("line"), "kind")


def cell_errors(lines: DataFrame) -> DataFrame:
    """Cells of order rows whose text is no valid value of their column, which makes them NULL there.

    A cell that is empty or holds a null token, quoted or not, is missing and no error.
    """
    columns = [f.name for f in ORDER_SCHEMA if f.dataType != T.StringType()]
    wrong = [F.when(~_cell(c).isin(NULL_TOKENS) & typed(c, _cell(c)).isNull(),
                    F.struct(F.lit(c).alias("column_name"), _cell(c).alias("value"))) for c in columns]
    return _placed_lines(lines).where("kind = 'order'") \
        .select("feed_file", "line_no", F.explode(F.array_compact(F.array(*wrong))).alias("cell")) \
        .select("feed_file", "line_no", "cell.*")


def order_rows(lines: DataFrame) -> DataFrame:
    """The order rows of a table of parsed lines, keyed by ``(feed_file, line_no)``."""
    return lines.where("kind in ('order', 'headless')").select("feed_file", "line_no", *ORDER_COLUMNS)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed order rows, one per parsable data line, keyed by ``(feed_file, line_no)``."""
    return order_rows(parse_lines(feed))


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """Data lines that cannot become order rows, with ``reason`` and the raw ``line``."""
    return _classify(feed.where("line_no > 1")).where("reason is not null") \
        .select("feed_file", "line_no", "reason", "fields", "line")
