"""The analysis job end to end: headline document, report tables and the SQL script.

``order_analysis_run`` reads the raw CSV feed, parses and quarantines it,
writes the typed rows, then computes the dashboard document and the five
report tables from what it wrote (which also cuts the lineage back to the
text parsing). Every run writes into a new run folder and marks it complete
last; readers take the newest complete run, so earlier outputs are replaced
without anything being deleted.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import duplicates, process, quality, report, revenue
from orderflow.sources import feed
from orderflow.sources.tables import job_dir, read_table
from orderflow.sources.writers import mark_done, read_table_at, write_table

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("kpis", T.StructType([
        T.StructField("total_orders", T.LongType()),
        T.StructField("data_quality_issues", T.LongType()),
        T.StructField("duplicate_orders", T.LongType()),
        T.StructField("avg_cycle_days", T.DoubleType())])),
    T.StructField("step_durations", T.ArrayType(T.StructType([
        T.StructField("step", T.StringType()), T.StructField("days", T.DoubleType())]))),
    T.StructField("cycle_by_region", T.ArrayType(T.StructType([
        T.StructField("region", T.StringType()), T.StructField("orders", T.LongType()),
        T.StructField("avg_cycle_days", T.DoubleType())]))),
    T.StructField("revenue_by_category", T.ArrayType(T.StructType([
        T.StructField("category", T.StringType()), T.StructField("orders", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(38, 2))]))),
    T.StructField("quality_breakdown", T.ArrayType(T.StructType([
        T.StructField("issue", T.StringType()), T.StructField("count", T.LongType())]))),
])


def write_dashboard_json(doc: DataFrame, path: str) -> DataFrame:
    """Write the one-row document as a single JSON text file (NULL fields kept) and read it back."""
    text = doc.select(F.to_json(F.struct(*doc.columns), {"ignoreNullFields": "false"}).alias("value"))
    text.coalesce(1).write.mode("errorifexists").text(path)
    back = doc.sparkSession.read.text(path)
    return back.select(F.from_json("value", DOCUMENT_SCHEMA).alias("d")).select("d.*")


def report_datasets(orders: DataFrame) -> dict[str, DataFrame]:
    """The five report datasets of one analysis run, by name."""
    steps = process.step_durations(orders).drop("avg_total_cycle_days")
    return {
        "data_quality": quality.quality_scorecard(orders),
        "duplicates": duplicates.duplicate_keys(orders),
        "process_steps": steps,
        "cycle_by_region": process.cycle_time_by_region(orders),
        "revenue_by_category": revenue.revenue_by_category(orders),
    }


def write_report(orders: DataFrame, run_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the five datasets under ``run_dir`` and return ``(dataset, rows)`` read back."""
    spark = orders.sparkSession
    counts = []
    for name, df in report_datasets(orders).items():
        path = f"{run_dir}/{name}"
        write_table(df, path, fmt)
        back = read_table_at(spark, path, fmt, df.schema if fmt != "parquet" else None)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dashboard_document(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard document of the order table, written as one JSON file and read back."""
    run = job_dir(spark, "dashboard_document", out_dir)
    doc = write_dashboard_json(report.dashboard_document(read_table(spark, tables_dir, "erp_orders")),
                               f"{run}/dashboard.json")
    mark_done(spark, run)
    return doc


def analysis_report_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                           out_dir: str | None = None) -> DataFrame:
    """Write the five report datasets of the order table; return their row counts."""
    run = job_dir(spark, "analysis_report_tables", out_dir)
    counts = write_report(read_table(spark, tables_dir, "erp_orders"), run, fmt)
    mark_done(spark, run)
    return counts


def order_analysis_run(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                       out_dir: str | None = None) -> DataFrame:
    """The whole job from the raw feed: parse, quarantine, document, report tables."""
    lines = read_table(spark, tables_dir, "order_feed")
    run = job_dir(spark, "order_analysis_run", out_dir)
    feed.parse_lines(lines).write.partitionBy("kind").parquet(f"{run}/lines")
    orders = feed.order_rows(spark.read.schema(feed.LINE_SCHEMA).parquet(f"{run}/lines")).drop("feed_file", "line_no")
    doc = write_dashboard_json(report.dashboard_document(orders), f"{run}/dashboard.json")
    write_report(orders, f"{run}/report", fmt).collect()
    mark_done(spark, run)
    return doc


def analysis_statements() -> list[tuple[str, str]]:
    """The named statements of ``analysis.sql`` in file order."""
    text = resources.files("orderflow.plans").joinpath("analysis.sql").read_text(encoding="utf-8")
    parts = re.split(r"^-- name: (\w+)\s*$", text, flags=re.MULTILINE)
    return [(parts[i], parts[i + 1].strip().rstrip(";")) for i in range(1, len(parts), 2)]


def run_sql(orders: DataFrame, text: str, view: str = "orders") -> DataFrame:
    """Register ``orders`` under ``view`` and run any SQL statement over it."""
    orders.createOrReplaceTempView(view)
    return orders.sparkSession.sql(text)


def run_analysis_sql(orders: DataFrame, view: str = "orders") -> dict[str, DataFrame]:
    """Register ``orders`` under ``view`` and run every statement against it by name."""
    orders.createOrReplaceTempView(view)
    spark = orders.sparkSession
    return {name: spark.sql(sql, args={"orders": view}) for name, sql in analysis_statements()}


def analysis_sql_script(spark: SparkSession, tables_dir: str, view: str = "erp_orders_view") -> DataFrame:
    """All statement results as rows: ``(statement, result)`` with each result row as JSON."""
    results = run_analysis_sql(read_table(spark, tables_dir, "erp_orders"), view)
    out = None
    for name, df in results.items():
        rows = df.select(F.lit(name).alias("statement"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("result"))
        out = rows if out is None else out.unionByName(rows)
    return out
