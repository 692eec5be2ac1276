"""Feed parsing checked against a plain Python reading of the same lines,
and the CSV export checked by an exact round trip."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from comparing import normalise, rows_of, tables_root
from edge_rows import edge_orders
from orderflow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderflow.sources import csv_io
from orderflow.sources.feed import cell_errors, parse_feed, quarantine_feed
from orderflow.sources.tables import read_table

NULL_TOKENS = {"", "NA", "N/A", "null"}
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$")


def split_line(line: str):
    """RFC 4180 fields as (text, quoted) pairs, and whether every quote closed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            closed = False
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    closed = True
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append(("".join(buf), True))
            if not closed:
                return fields, False
            if i < n and line[i] != ",":
                return fields, False
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            text = line[i:j]
            if '"' in text:
                return fields + [(text, False)], False
            fields.append((text, False))
            i = j
        if i >= n:
            return fields, True
        i += 1  # skip the comma


def typed(col: str, text):
    if text is None:
        return None
    kind = ORDER_SCHEMA[col].dataType.simpleString()
    if kind == "string":
        return text
    if kind == "bigint":
        return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text) else None
    if kind.startswith("decimal"):
        try:
            return Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
    if not DATE.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def reference(rows):
    """Parsed rows and quarantined lines of ``(feed_file, line_no, line)`` tuples."""
    headers = {}
    for f, n, line in rows:
        if n == 1:
            names = [t for t, _ in split_line(line.lstrip("﻿"))[0]]
            headers[f] = {c: names.index(c) if c in names else None for c in ORDER_COLUMNS}
    parsed, rejected = [], []
    for f, n, line in rows:
        if n == 1:
            continue
        if line.strip() == "":
            rejected.append((f, n, "empty", 0, line))
            continue
        fields, ok = split_line(line)
        if not ok or len(fields) != 13:
            rejected.append((f, n, "field_count", len(fields), line))
            continue
        values = []
        for c in ORDER_COLUMNS:
            pos = headers[f][c]
            text, quoted = fields[pos] if pos is not None else (None, False)
            if text is not None and not quoted and text in NULL_TOKENS:
                text = None
            values.append(typed(c, text))
        parsed.append((f, n, *values))
    return parsed, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_matches_plain_python(spark, scale):
    feed = read_table(spark, os.path.join(tables_root(), scale), "order_feed")
    raw = [tuple(r) for r in feed.select("feed_file", "line_no", "line").collect()]
    want_rows, want_rejects = reference(raw)
    got_rows = sorted((tuple(normalise(v) for v in r) for r in parse_feed(feed).collect()), key=repr)
    assert got_rows == sorted((tuple(normalise(v) for v in r) for r in want_rows), key=repr)
    got_rejects = sorted(tuple(r) for r in quarantine_feed(feed).collect())
    assert got_rejects == sorted(want_rejects)
    assert len(got_rows) + len(got_rejects) == sum(1 for r in raw if r[1] > 1)


def test_odd_lines(spark):
    # Made-up lines: a reordered header with a byte-order mark, quoting, null tokens and bad cells.
    header = "﻿" + ",".join(reversed(ORDER_COLUMNS))
    lines = [
        header,
        'NA,"N/A",2025-01-03T10:00:00,2025-01-02 08:30:00,2025-01-01,2025-01-01,"1.5",3,WEB,'
        '" R ","Pantry ""Value"", big",C1,K1',
        "1.00,Invoiced,bad,2025-02-30,31/12/2025,2025-01-01,x,2.5,SRC,Reg,Cat,C2,K2",
        "   ",
        "a,b,c",
        'a,b,"never closed,c,d',
    ]
    feed = spark.createDataFrame([("f.csv", i + 1, dt.datetime(2025, 1, 1), l) for i, l in enumerate(lines)],
                                 "feed_file string, line_no bigint, received_at timestamp_ntz, line string")
    got = {r.line_no: r for r in parse_feed(feed).collect()}
    assert set(got) == {2, 3}
    first = got[2]
    assert first.order_id == "K1" and first.category == 'Pantry "Value", big' and first.region == " R "
    assert first.unit_price == Decimal("1.50") and first.amount is None and first.status == "N/A"
    assert first.invoice_date == dt.datetime(2025, 1, 3, 10) and first.ship_date == dt.datetime(2025, 1, 2, 8, 30)
    assert first.quantity == 3 and first.customer_id == "C1"
    second = got[3]
    assert second.quantity is None and second.unit_price is None
    assert second.order_date == dt.datetime(2025, 1, 1)
    assert second.approval_date is None and second.ship_date is None and second.invoice_date is None
    rejected = {r.line_no: (r.reason, r.fields) for r in quarantine_feed(feed).collect()}
    assert rejected == {4: ("empty", 0), 5: ("field_count", 3), 6: ("field_count", 3)}
    wrong = {(r.line_no, r.column_name, r.value) for r in cell_errors(feed).collect()}
    assert wrong == {(3, "invoice_date", "bad"), (3, "ship_date", "2025-02-30"), (3, "approval_date", "31/12/2025"),
                     (3, "unit_price", "x"), (3, "quantity", "2.5")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wrong_cells_match_plain_python(spark, scale):
    feed = read_table(spark, os.path.join(tables_root(), scale), "order_feed")
    raw = {(r.feed_file, r.line_no): r.line for r in feed.collect()}
    want = set()
    for f, n, *values in reference([(f, n, line) for (f, n), line in raw.items()])[0]:
        names = [t for t, _ in split_line(raw[f, 1].lstrip("\ufeff"))[0]]
        cells = dict(zip(names, (t for t, _ in split_line(raw[f, n])[0])))
        want |= {(f, n, c, cells[c]) for c, v in zip(ORDER_COLUMNS, values)
                 if v is None and cells.get(c, "") not in NULL_TOKENS and ORDER_SCHEMA[c].dataType.simpleString() != "string"}
    assert {tuple(r) for r in cell_errors(feed).collect()} == want and want


def test_csv_round_trip(spark):
    # Edge rows plus made-up text cells that need quoting or keep their spaces.
    df = edge_orders(spark)
    extra = df.limit(1).withColumn("category", F_lit('He said "hi", twice ')).withColumn("region", F_lit(" Café"))
    df = df.unionByName(extra).unionByName(df.limit(1).withColumn("region", F_lit("NA")))
    out = tempfile.mkdtemp(prefix="orderflow-csv-") + "/orders"
    csv_io.write_orders_csv(df, out, rows_per_file=5)
    back = sorted((tuple(normalise(v) for v in r) for r in csv_io.read_orders_csv(spark, out).collect()), key=repr)
    expected = []
    for r in df.collect():
        expected.append(tuple(normalise(None if (isinstance(v, str) and v in NULL_TOKENS) else v) for v in r))
    assert back == sorted(expected, key=repr)


def F_lit(value):
    from pyspark.sql import functions as F
    return F.lit(value)


def test_large_csv_file_is_read_in_splits(spark):
    df = edge_orders(spark).crossJoin(spark.range(300)).select(*ORDER_COLUMNS)
    out = tempfile.mkdtemp(prefix="orderflow-csv-") + "/orders"
    csv_io.write_orders_csv(df.coalesce(1), out)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = csv_io.read_orders_csv(spark, out)
        assert back.rdd.getNumPartitions() > 5
        assert rows_of(back) == rows_of(df.replace("", None, ["region"]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_file_without_header_and_odd_white_space(spark):
    # Made-up lines: a file whose header is missing, and one line of a no-break space.
    line = ",".join("abcdefghijklm")
    feed = spark.createDataFrame([("f.csv", 2, None, line), ("f.csv", 3, None, "\u00a0"), ("f.csv", 4, None, "a,b")],
                                 "feed_file string, line_no bigint, received_at timestamp_ntz, line string")
    assert [tuple(r) for r in parse_feed(feed).collect()] == [("f.csv", 2, *[None] * 13)]
    assert sorted((r.line_no, r.reason) for r in quarantine_feed(feed).collect()) == [(3, "empty"), (4, "field_count")]
