"""Every job with a DuckDB statement returns the same rows as that statement.

Runs on the sf0.01 tables and on the small tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from comparing import assert_same_rows, tables_root
from orderflow.plans import event_jobs, history_jobs, order_jobs, table_jobs

TABLES = ("erp_orders", "milestone_events", "order_changes", "orders", "customer", "lineitem")


def _cases():
    for module in (order_jobs, event_jobs, history_jobs, table_jobs):
        for name in sorted(dir(module)):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[:-4].lower()
            fn = getattr(module, job, None) or getattr(module, job + "_batch", None)
            if fn is not None:
                yield pytest.param(fn, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{job}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", list(_cases()))
def test_job_matches_statement(spark, job, sql, scale):
    tables_dir = os.path.join(tables_root(), scale)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, TABLES)
