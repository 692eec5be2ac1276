"""Comparing results with DuckDB and with each other."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def normalise(value):
    """Make Spark and DuckDB values comparable: floats to 9 significant digits."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def duck_rows(sql: str, tables_dir: str, names: list[str]) -> Counter:
    import duckdb
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    out = con.execute(sql).fetchall()
    return Counter(tuple(normalise(v) for v in r) for r in out)


def assert_same_rows(df, sql: str, tables_dir: str, names=("erp_orders",)):
    got = rows_of(df)
    want = duck_rows(sql, tables_dir, list(names))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
