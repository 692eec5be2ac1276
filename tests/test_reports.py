"""Report writers, the dashboard JSON, the SQL script and the approximate measures."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import tables_root
from edge_rows import edge_orders
from orderflow.operators import process, report, revenue
from orderflow.plans import analysis_run
from orderflow.plans import order_jobs, table_jobs
from orderflow.sources.tables import job_root, read_table
from orderflow.sources.writers import latest_run


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_report_tables_read_back(spark, fmt):
    df = edge_orders(spark)
    run = tempfile.mkdtemp(prefix="report-") + "/run"
    counts = {r.dataset: r.rows for r in analysis_run.write_report(df, run, fmt).collect()}
    assert counts == {"data_quality": 1, "duplicates": 2, "process_steps": 1,
                      "cycle_by_region": 4, "revenue_by_category": 5}


def test_dashboard_json_keeps_nulls_and_order(spark):
    path = tempfile.mkdtemp(prefix="dash-") + "/doc"
    doc = analysis_run.write_dashboard_json(report.dashboard_document(edge_orders(spark)), path)
    texts = [r.value for r in spark.read.text(path).collect()]
    assert len(texts) == 1
    parsed = json.loads(texts[0])
    assert [c["category"] for c in parsed["revenue_by_category"]] == ["dairy", "snacks", None, "bakery", "frozen"]
    assert parsed["kpis"] == {"total_orders": 12, "data_quality_issues": 7, "duplicate_orders": 2,
                              "avg_cycle_days": 4.29}
    assert doc.collect()[0].quality_breakdown[3]["count"] == 2


def test_sql_script_agrees_with_operators(spark):
    df = edge_orders(spark)
    results = analysis_run.run_analysis_sql(df, "edge_orders_view")
    assert len(results) == 9
    assert results["quality_scorecard"].collect() == report_rows(df)
    assert [tuple(r) for r in results["cycle_time_by_region"].collect()] == \
        [tuple(r) for r in process.cycle_time_by_region(df).collect()]


def report_rows(df):
    from orderflow.operators import quality
    return quality.quality_scorecard(df).collect()


def test_approximate_measures_stay_within_bounds(spark):
    df = read_table(spark, os.path.join(tables_root(), "sf0.01"), "erp_orders")
    est = {r.region: r.customers for r in revenue.approx_distinct_customers_by(df).collect()}
    exact = {r.region: r.n for r in df.groupBy("region").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    approx = {r.region: r for r in process.approx_cycle_time_quantiles(df).collect()}
    base = (process.valid_timeline(df).where("region IS NOT NULL AND invoice_date IS NOT NULL")
            .select("region", (F.unix_micros(F.col("invoice_date").cast("timestamp"))
                               - F.unix_micros(F.col("order_date").cast("timestamp"))).alias("us")))
    values = {}
    for r in base.collect():
        values.setdefault(r.region, []).append(r.us / 86_400_000_000)
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, got in ((0.5, approx[region].p50_days), (0.9, approx[region].p90_days)):
            lo = vals[max(0, int((p - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((p + 0.01) * n) + 1)]
            assert lo <= got <= hi


def test_any_statement_runs_over_the_order_table(spark):
    got = analysis_run.run_sql(edge_orders(spark), "select count(*) as n from mine where region = 'North'", "mine")
    assert [r.n for r in got.collect()] == [5]


def test_rerun_replaces_earlier_outputs(spark):
    base = tempfile.mkdtemp(prefix="tables-")
    out = tempfile.mkdtemp(prefix="reports-")
    edge_orders(spark).write.parquet(f"{base}/1/erp_orders.parquet")
    edge_orders(spark).limit(1).write.parquet(f"{base}/2/erp_orders.parquet")
    for run, rows in (("1", 12), ("2", 1)):
        analysis_run.analysis_report_tables(spark, f"{base}/{run}", out_dir=out)
        newest = latest_run(spark, job_root(spark, "analysis_report_tables", out))
        assert [r.total_rows for r in spark.read.parquet(f"{newest}/data_quality").collect()] == [rows]


def test_whole_run_from_raw_lines(spark):
    # Made-up feed of two good lines, one short line and an empty one.
    header = "order_id,customer_id,category,region,source_system,quantity,unit_price,order_date,approval_date," \
             "ship_date,invoice_date,status,amount"
    lines = [header, "A,C,Tea,North,WEB,2,5,2025-01-01,2025-01-02,2025-01-04,2025-01-07,Invoiced,10",
             "A,C,tea,,WEB,1,5,2025-01-05,2025-01-05,2025-01-04,2025-01-07,Invoiced,-5", "A,B", ""]
    base, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="runs-")
    spark.createDataFrame([("f.csv", i + 1, None, x) for i, x in enumerate(lines)],
                          "feed_file string, line_no bigint, received_at timestamp_ntz, line string") \
        .write.parquet(f"{base}/order_feed.parquet")
    for _ in range(2):
        doc = analysis_run.order_analysis_run(spark, base, out_dir=out).collect()[0]
    assert tuple(doc.kpis) == (2, 3, 1, 6.0)
    assert [tuple(x) for x in doc.step_durations] == [
        ("Order → Approval", 1.0), ("Approval → Ship", 2.0), ("Ship → Invoice", 3.0)]
    assert [tuple(x) for x in doc.cycle_by_region] == [("North", 1, 6.0)]
    assert [(x.category, x.orders, float(x.total_revenue)) for x in doc.revenue_by_category] == [("tea", 1, 10.0)]
    assert [x["count"] for x in doc.quality_breakdown] == [1, 1, 1, 1]
    newest = latest_run(spark, job_root(spark, "order_analysis_run", out))
    assert spark.read.parquet(f"{newest}/lines").where("kind = 'rejected'").count() == 2


def test_split_keeps_every_row_once(spark):
    base = tempfile.mkdtemp(prefix="tables-")
    edge_orders(spark).write.parquet(f"{base}/erp_orders.parquet")
    got = table_jobs.split_clean_and_quarantine(spark, base).collect()
    assert len(got) == 12 and sum(not r.issues for r in got) == 7
    assert {r.order_id for r in got if r.issues} == {"C", "D", "E", "F", None}


def test_star_schema_counts(spark):
    tables = os.path.join(tables_root(), "sf0.001")
    jobs = (order_jobs.lineitem_duplicate_keys, order_jobs.lineitem_ship_before_order,
            order_jobs.customer_nonpositive_balance)
    assert [job(spark, tables).collect()[0][0] for job in jobs] == [1161, 2815, 11]
