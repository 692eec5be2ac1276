"""Plan shape: built-in expressions only, one scan per scorecard, pushdown and pruning."""

from __future__ import annotations

import os

from comparing import tables_root
from orderflow.operators import process, quality, report, revenue
from orderflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _orders(spark):
    return read_table(spark, os.path.join(tables_root(), "sf0.01"), "erp_orders")


def test_no_python_functions_in_plans(spark):
    df = _orders(spark)
    for out in (quality.quality_scorecard(df), process.step_durations(df), report.kpi_summary(df),
                report.dashboard_document(df), revenue.revenue_by_category(df)):
        plan = _plan(out)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scorecard_scans_once_with_extra_rules(spark):
    from pyspark.sql import functions as F
    df = _orders(spark)
    rules = {"a": F.col("quantity") < 0, "b": F.col("status") == "Open", "c": F.col("amount").isNull()}
    assert _plan(quality.quality_scorecard(df, rules)).count("FileScan parquet") == 1


def test_revenue_reads_two_columns_and_pushes_the_filter(spark):
    plan = _plan(revenue.revenue_by_category(_orders(spark)))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,0.00)]" in plan
    assert "ReadSchema: struct<category:string,amount:decimal(18,2)>" in plan


def test_headline_reads_each_table_once(spark):
    assert _plan(report.kpi_summary(_orders(spark))).count("FileScan parquet") == 1


def test_document_and_percentiles_scan_three_times(spark):
    df = _orders(spark)
    assert _plan(report.dashboard_document(df)).count("FileScan parquet") == 3
    assert _plan(process.cycle_time_percentiles_by(df)).count("FileScan parquet") == 3
