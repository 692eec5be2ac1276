"""Jobs that bring the order sources together: past states, trusted orders, proper category names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import history, spelling, trusted
from orderflow.sources import feed
from orderflow.sources.tables import job_dir, read_table
from orderflow.sources.writers import mark_done, write_and_read


def order_change_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every past state of the changed orders, with the time in which it held."""
    run = job_dir(spark, "order_change_history", out_dir)
    out = write_and_read(history.change_history(read_table(spark, tables_dir, "order_changes")), f"{run}/history")
    mark_done(spark, run)
    return out


_STATE = ", ".join(history.STATE_COLUMNS)
_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_changes),
lives AS (SELECT *, count(*) FILTER (op = 'D') OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS life FROM d),
filled AS (SELECT order_id, changed_at, change_id, op,
        {', '.join(f"last_value(CASE WHEN op <> 'D' THEN {c} END IGNORE NULLS) OVER w AS {c}" for c in history.STATE_COLUMNS)}
    FROM lives WINDOW w AS (PARTITION BY order_id, life ORDER BY changed_at, change_id)),
moments AS (SELECT * FROM filled
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1),
history AS (SELECT order_id, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to, op, {_STATE} FROM moments)
"""
ORDER_CHANGE_HISTORY_SQL = f"{_HISTORY_SQL} SELECT order_id, valid_from, valid_to, {_STATE} FROM history WHERE op <> 'D'"


def order_state_at_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about an order at the moment of each of its milestones."""
    return history.state_at(read_table(spark, tables_dir, "milestone_events"), read_table(spark, tables_dir, "order_changes"))


ORDER_STATE_AT_EVENTS_SQL = f"""{_HISTORY_SQL}
SELECT event_id, e.order_id, milestone, event_time, valid_from AS known_since, {_STATE}
FROM (SELECT DISTINCT event_id, order_id, milestone, event_time FROM milestone_events) e
LEFT JOIN history h ON h.order_id = e.order_id AND op <> 'D' AND valid_from <= event_time
    AND (valid_to > event_time OR valid_to IS NULL)
"""


def trusted_orders_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the trusted order table from the order table, the feed and the change records.

    Publishes three tables in one run folder: ``trusted``, ``quarantine`` (rows set aside, with
    their reasons) and ``rejected_lines`` (feed lines that can't be parsed). Readers take the
    newest complete run, so they never see tables of different runs together.
    """
    run = job_dir(spark, "trusted_orders_build", out_dir)
    feed.parse_lines(read_table(spark, tables_dir, "order_feed")).write.partitionBy("kind").parquet(f"{run}/feed_lines")
    lines = spark.read.schema(feed.LINE_SCHEMA).parquet(f"{run}/feed_lines")
    write_and_read(lines.where("kind = 'rejected'").select("feed_file", "line_no", "reason", "fields", "line"),
                   f"{run}/rejected_lines")
    orders = read_table(spark, tables_dir, "erp_orders")
    rows = trusted.judged_rows([orders, feed.order_rows(lines)], read_table(spark, tables_dir, "order_changes"))
    judged = write_and_read(trusted.kept_rows(rows), f"{run}/judged_rows")
    write_and_read(judged.where(F.size("reasons") > 0), f"{run}/quarantine")
    out = write_and_read(trusted.lower_categories(judged.where(F.size("reasons") == 0)), f"{run}/trusted")
    mark_done(spark, run)
    return out


def category_standardisation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the proper name of every category and write the order table with these names."""
    orders = read_table(spark, tables_dir, "erp_orders")
    run = job_dir(spark, "category_standardisation", out_dir)
    names = write_and_read(spelling.standard_names(orders, f"{run}/work"), f"{run}/categories")
    write_and_read(spelling.with_standard_names(orders, names), f"{run}/orders")
    mark_done(spark, run)
    return names
