"""A twelve-row order table covering the edge cases of every rule and measure.

The values are made up for the tests. Dates are days of January 2025 at
midnight unless a time is given.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderflow.schema import ORDER_SCHEMA


def _t(day: int | None, hour: int = 0):
    return None if day is None else dt.datetime(2025, 1, day, hour)


def _row(key, category, region, qty, price, amount, o, a, s, i):
    money = (lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.01")))
    return (key, "CUST-1", category, region, "ERP-CORE", qty, money(price),
            _t(*o) if isinstance(o, tuple) else _t(o), _t(*a) if isinstance(a, tuple) else _t(a),
            _t(*s) if isinstance(s, tuple) else _t(s), _t(*i) if isinstance(i, tuple) else _t(i),
            "Invoiced", money(amount))


EDGE_ROWS = [
    _row("A", "Dairy", "North", 2, 5, 10, 1, 2, 5, 7),
    _row("A", "Dairy", "North", 2, 5, 10, 1, 2, 5, 7),
    _row("A", "Dairy", "North", 2, 5, 10, 1, 2, 5, 7),
    _row("B", "dairy", "South", 1, 20, 20, 1, 1, 1, 2),
    _row("C", "Snacks", None, 3, 0, 0, 5, 6, 4, 9),
    _row("D", "Snacks", "", 1, 8, 8, 1, 3, 4, 5),
    _row("E", "Snacks", "South", 1, 4, -4, 1, 5, 3, 6),
    _row("F", "Bakery", "North", 1, 7, 7, 5, 6, 4, 10),
    _row("G", "Bakery", "North", 1, None, None, 1, 2, None, None),
    _row("H", None, "South", 1, 7, 7, 1, None, 3, None),
    _row(None, "Frozen", "East", 1, 1.25, 1.25, (1, 18), (2, 6), (3, 6), (3, 18)),
    _row(None, "Frozen", "East", 1, 1.25, 1.25, (1, 18), (2, 6), (1, 6), (3, 18)),
]


def edge_orders(spark):
    return spark.createDataFrame(EDGE_ROWS, ORDER_SCHEMA)


def empty_orders(spark):
    return spark.createDataFrame([], ORDER_SCHEMA)
