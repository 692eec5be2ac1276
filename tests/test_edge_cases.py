"""Hand-checked results on the twelve edge rows, an empty table and single cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from edge_rows import edge_orders, empty_orders
from orderflow.operators import duplicates, process, quality, report, revenue
from orderflow.schema import ORDER_SCHEMA


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_invalid_values_and_scorecard(spark):
    df = edge_orders(spark)
    assert rows(quality.invalid_value_counts(df)) == [(2, 1)]
    assert rows(quality.quality_scorecard(df)) == [(12, 2, 2, 3)]
    assert rows(quality.issue_total(df)) == [(7,)]
    assert rows(quality.missing_count(df)) == [(2,)]


def test_spelling_profile_keeps_variants_adjacent(spark):
    got = rows(quality.spelling_profile(edge_orders(spark)))
    assert got == [(None, 1), ("Bakery", 2), ("Dairy", 3), ("dairy", 1), ("Frozen", 2), ("Snacks", 3)]


def test_step_durations(spark):
    df = edge_orders(spark)
    assert process.valid_timeline(df).count() == 8
    assert rows(process.step_durations(df)) == [(1.36, 1.29, 1.64, 4.29)]
    assert rows(process.bottleneck_step(df)) == [("ship_to_invoice", 1.64)]
    assert rows(process.step_durations_long(df)) == [
        ("Order → Approval", 1.36), ("Approval → Ship", 1.29), ("Ship → Invoice", 1.64)]


def test_cycle_time_by_region_sorted(spark):
    got = rows(process.cycle_time_by_region(edge_orders(spark)))
    assert got == [("North", 3, 6.0), ("", 1, 4.0), ("South", 3, 3.0), ("East", 1, 2.0)]


def test_revenue_by_category_sorted(spark):
    got = rows(revenue.revenue_by_category(edge_orders(spark)))
    assert got == [("dairy", 4, Decimal("50.00")), ("snacks", 1, Decimal("8.00")), (None, 1, Decimal("7.00")),
                   ("bakery", 1, Decimal("7.00")), ("frozen", 2, Decimal("2.50"))]


def test_duplicates(spark):
    df = edge_orders(spark)
    assert rows(duplicates.duplicate_keys(df)) == [("A", 3), (None, 2)]
    assert rows(duplicates.duplicate_key_count(df)) == [(2,)]
    assert duplicates.exact_duplicate_rows(df).select("copies").collect()[0][0] == 3
    assert duplicates.drop_exact_duplicates(df).count() == 10


def test_rule_hits_per_row(spark):
    df = edge_orders(spark)
    out = rows(quality.out_of_order_rows(df).select("order_id"))
    assert sorted(out, key=str) == sorted([("C",), ("F",), (None,)], key=str)
    diag = quality.diagnose_rows(df)
    assert diag.count() == 7
    assert diag.select("order_id").distinct().count() == 5  # C, D, E, F and the NULL key
    assert rows(quality.clean_row_rate(df)) == [(12, 7, 58.33)]


def test_spelling_conflicts(spark):
    assert rows(quality.spelling_conflicts(edge_orders(spark))) == [("dairy", 2, 4, ["Dairy", "dairy"])]


def test_headline_figures(spark):
    df = edge_orders(spark)
    assert rows(report.kpi_summary(df)) == [(12, 7, 2, 4.29)]
    assert rows(report.quality_breakdown(df)) == [
        ("Missing region", 2), ("Bad amount", 2), ("Bad dates", 3), ("Duplicate rows", 2)]


def test_dashboard_arrays_are_sorted(spark):
    doc = report.dashboard_document(edge_orders(spark)).collect()[0]
    assert [r.region for r in doc.cycle_by_region] == ["North", "", "South", "East"]
    assert [r.category for r in doc.revenue_by_category] == ["dairy", "snacks", None, "bakery", "frozen"]
    assert [r.step for r in doc.step_durations] == ["Order → Approval", "Approval → Ship", "Ship → Invoice"]
    assert [r.issue for r in doc.quality_breakdown][-1] == "Duplicate rows"
    assert tuple(doc.kpis) == (12, 7, 2, 4.29)


def test_empty_table(spark):
    df = empty_orders(spark)
    assert rows(quality.quality_scorecard(df)) == [(0, 0, 0, 0)]
    assert rows(quality.invalid_value_counts(df)) == [(0, 0)]
    assert rows(duplicates.duplicate_key_count(df)) == [(0,)]
    assert rows(report.kpi_summary(df)) == [(0, 0, 0, None)]
    assert rows(process.step_durations(df)) == [(None, None, None, None)]
    assert rows(process.bottleneck_step(df)) == []
    assert rows(quality.clean_row_rate(df)) == [(0, 0, None)]
    assert process.cycle_time_by_region(df).count() == 0
    assert [r[1:] for r in rows(quality.column_null_profile(df))] == [(0, 0, 0, 0)] * 13
    doc = report.dashboard_document(df).collect()[0]
    assert doc.cycle_by_region == [] and doc.revenue_by_category == []


def _cycles(spark, days):
    base = dt.datetime(2025, 1, 1)
    data = [("K%d" % i, "CUST-1", "c", "r", "s", 1, Decimal("1.00"), base, base, base,
             base + dt.timedelta(days=d), "Invoiced", Decimal("1.00")) for i, d in enumerate(days)]
    names = ["order_id", "customer_id", "category", "region", "source_system", "quantity", "unit_price",
             "order_date", "approval_date", "ship_date", "invoice_date", "status", "amount"]
    return spark.createDataFrame(data, ORDER_SCHEMA).select(*names)


def test_half_rounds_away_from_zero(spark):
    # 199 one-day cycles and one two-day cycle: the mean 1.005 reports as 1.01.
    df = _cycles(spark, [1] * 199 + [2])
    assert rows(process.avg_cycle_time(df)) == [(1.01,)]


def test_bottleneck_tie_picks_earlier_step(spark):
    base = dt.datetime(2025, 1, 1)
    row = ("K", "CUST-1", "c", "r", "s", 1, Decimal("1.00"), base, base + dt.timedelta(days=2),
           base + dt.timedelta(days=4), base + dt.timedelta(days=5), "Invoiced", Decimal("1.00"))
    df = spark.createDataFrame([row], ORDER_SCHEMA)
    assert rows(process.bottleneck_step(df)) == [("order_to_approval", 2.0)]


def test_unicode_case_folding_groups_categories(spark):
    df = edge_orders(spark).limit(1).select(*[c for c in ORDER_SCHEMA.names])
    cafe = df.withColumn("category", F.lit("CAFÉ")).unionByName(df.withColumn("category", F.lit("café")))
    assert rows(revenue.revenue_by_category(cafe).select("category", "orders")) == [("café", 2)]


def test_results_do_not_depend_on_partitioning(spark):
    df = edge_orders(spark)
    for parts in (1, 3, 7):
        again = df.repartition(parts)
        assert rows(report.kpi_summary(again)) == rows(report.kpi_summary(df))
        assert rows(process.step_durations(again)) == rows(process.step_durations(df))
        assert sorted(rows(revenue.revenue_by_category(again)), key=str) == \
            sorted(rows(revenue.revenue_by_category(df)), key=str)


def test_process_measures_on_other_columns(spark):
    names = {"order_date": "opened", "approval_date": "checked", "ship_date": "sent", "invoice_date": "billed",
             "region": "area"}
    df = edge_orders(spark).withColumnsRenamed(names)
    steps = [("open_to_check", "opened", "checked"), ("check_to_send", "checked", "sent"), ("send_to_bill", "sent", "billed")]
    timeline, whole = ("opened", "sent"), ("opened", "billed")
    assert rows(process.step_durations(df, steps, whole, timeline)) == [(1.36, 1.29, 1.64, 4.29)]
    assert rows(process.step_durations_long(df, steps, {"open_to_check": "Check"}, timeline)) == [
        ("Check", 1.36), ("check_to_send", 1.29), ("send_to_bill", 1.64)]
    assert rows(process.bottleneck_step(df, steps, timeline)) == [("send_to_bill", 1.64)]
    assert rows(process.avg_cycle_time(df, *whole, timeline)) == [(4.29,)]
    assert ("North", 3, 6.0) in rows(process.cycle_time_by(df, ["area"], *whole, timeline))
