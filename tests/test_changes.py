"""Change merges checked against a plain Python replay of the change history."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from comparing import normalise, tables_root
from edge_rows import edge_orders
from orderflow.operators.changes import latest_changes, merge_changes
from orderflow.schema import CHANGE_SCHEMA, CHANGE_VALUE_COLUMNS, ORDER_COLUMNS
from orderflow.sources.tables import read_table


def replay(orders, changes):
    """Apply each change in (changed_at, change_id) order, one at a time."""
    by_key = defaultdict(list)
    passthrough = []
    for r in orders:
        (by_key[r["order_id"]] if r["order_id"] is not None else passthrough).append(dict(r))
    seen, ordered = set(), []
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["change_id"] not in seen:
            seen.add(c["change_id"])
            ordered.append(c)
    for c in ordered:
        key = c["order_id"]
        if c["op"] == "D":
            by_key[key] = []
        elif by_key[key]:
            for row in by_key[key]:
                for col in CHANGE_VALUE_COLUMNS:
                    if c[col] is not None:
                        row[col] = c[col]
        else:
            row = {col: None for col in ORDER_COLUMNS}
            row["order_id"] = key
            for col in CHANGE_VALUE_COLUMNS:
                if c[col] is not None:
                    row[col] = c[col]
            by_key[key] = [row]
    out = passthrough + [r for rows in by_key.values() for r in rows]
    return sorted((tuple(normalise(r[c]) for c in ORDER_COLUMNS) for r in out), key=repr)


def as_rows(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.select(*ORDER_COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_matches_replay(spark, scale):
    tables_dir = os.path.join(tables_root(), scale)
    orders = read_table(spark, tables_dir, "erp_orders")
    changes = read_table(spark, tables_dir, "order_changes")
    want = replay([r.asDict() for r in orders.collect()], [r.asDict() for r in changes.collect()])
    assert as_rows(merge_changes(orders, changes)) == want


def _change(cid, key, op, day, **values):
    row = {c: None for c in CHANGE_SCHEMA.names}
    row.update(change_id=cid, order_id=key, op=op, changed_at=dt.datetime(2025, 2, day), **values)
    return tuple(row[c] for c in CHANGE_SCHEMA.names)


def test_merge_small_cases(spark):
    # Made-up changes: update copies, delete then insert, insert of a new key, late change, redelivery.
    changes = spark.createDataFrame([
        _change(1, "A", "U", 2, status="Open"),
        _change(2, "A", "U", 1, status="Shipped", region="West"),  # older: applied first
        _change(3, "B", "D", 1),
        _change(4, "B", "I", 2, category="Tea"),
        _change(5, "Z", "I", 1, quantity=4),
        _change(5, "Z", "I", 1, quantity=4),
        _change(6, "Y", "D", 1),
    ], CHANGE_SCHEMA)
    orders = edge_orders(spark)
    want = replay([r.asDict() for r in orders.collect()], [r.asDict() for r in changes.collect()])
    got = as_rows(merge_changes(orders, changes))
    assert got == want
    a_rows = [r for r in got if r[0] == "A"]
    assert len(a_rows) == 3 and all(r[11] == "Open" and r[3] == "West" for r in a_rows)
    assert [r[2] for r in got if r[0] == "B"] == ["Tea"]


def test_latest_change_per_order(spark):
    changes = spark.createDataFrame([
        _change(1, "A", "U", 1, status="Open"),
        _change(2, "A", "U", 1, status="Shipped"),
        _change(2, "A", "U", 1, status="Shipped"),
        _change(3, "B", "D", 3),
    ], CHANGE_SCHEMA)
    got = {r.order_id: (r.change_id, r.status, r.changes) for r in latest_changes(changes).collect()}
    assert got == {"A": (2, "Shipped", 2), "B": (3, None, 1)}
