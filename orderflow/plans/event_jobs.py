"""Analyses of the ``milestone_events`` stream read as a table.

Each job takes a session and the folder holding the tables. The ``*_SQL``
constants state the same results in DuckDB SQL; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.rules import WHITE_SPACE
from orderflow.operators import events as ev
from orderflow.sources.tables import read_table

EVENTS = "milestone_events"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENTS)


# DuckDB building blocks: a normalised label, distinct events, known labels, latest report per milestone.
_LABEL_SQL = f"lower(trim(milestone, '{WHITE_SPACE}'))"
_KNOWN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM milestone_events),
k AS (SELECT *, {_LABEL_SQL} AS step FROM d
      WHERE step IN ('created', 'approved', 'shipped', 'invoiced') AND event_time IS NOT NULL),
l AS (SELECT order_id, step, event_time AS reported_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, step ORDER BY ingest_time DESC, event_id DESC) AS rn
        FROM k) WHERE rn = 1),
t AS (SELECT order_id,
             max(reported_at) FILTER (WHERE step = 'created') AS created_at,
             max(reported_at) FILTER (WHERE step = 'approved') AS approved_at,
             max(reported_at) FILTER (WHERE step = 'shipped') AS shipped_at,
             max(reported_at) FILTER (WHERE step = 'invoiced') AS invoiced_at
      FROM l GROUP BY order_id)
"""


def _mean(a: str, b: str) -> str:
    e = f"(epoch_us({b}) - epoch_us({a}))"
    return f"CASE WHEN count({e}) > 0 THEN round(sum({e})::DOUBLE / (count({e}) * 864e6), 0) / 100 END"


def event_order_timelines_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timeline row per order from the whole event table."""
    return ev.order_timelines(_events(spark, tables_dir))


EVENT_ORDER_TIMELINES_SQL = _KNOWN_SQL + """
SELECT t.order_id, created_at, approved_at, shipped_at, invoiced_at, e.events
FROM t JOIN (SELECT order_id, count(*) AS events FROM k GROUP BY order_id) e USING (order_id)
"""


def event_step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean step durations from the event timelines."""
    return ev.event_step_durations(_events(spark, tables_dir))


EVENT_STEP_DURATIONS_SQL = _KNOWN_SQL + f"""
SELECT {_mean('created_at', 'approved_at')} AS created_to_approved,
       {_mean('approved_at', 'shipped_at')} AS approved_to_shipped,
       {_mean('shipped_at', 'invoiced_at')} AS shipped_to_invoiced,
       {_mean('created_at', 'invoiced_at')} AS created_to_invoiced
FROM t WHERE shipped_at >= created_at
"""


def process_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per process variant as reported by the event stream."""
    return ev.process_variants(_events(spark, tables_dir))


PROCESS_VARIANTS_SQL = _KNOWN_SQL + """,
v AS (SELECT order_id, string_agg(step, '>' ORDER BY reported_at,
        CASE step WHEN 'created' THEN 0 WHEN 'approved' THEN 1 WHEN 'shipped' THEN 2 ELSE 3 END) AS variant,
        count(*) AS steps FROM l GROUP BY order_id)
SELECT variant, steps::INTEGER AS steps, count(*) AS orders,
       round(count(*)::DOUBLE * 10000.0 / (SELECT count(*) FROM v)::DOUBLE, 0) / 10000 AS share
FROM v GROUP BY variant, steps
"""


def late_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events arrive, per normalised label."""
    return ev.late_event_counts(_events(spark, tables_dir))


LATE_EVENT_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM milestone_events)
SELECT {_LABEL_SQL} AS milestone, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 86400000000) AS late_events,
       max(epoch_us(ingest_time) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1
"""


def hourly_milestone_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events and orders per event-time hour and milestone, from the whole table."""
    return ev.hourly_milestone_counts(_events(spark, tables_dir))


HOURLY_MILESTONE_COUNTS_SQL = _KNOWN_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, step AS milestone,
       count(DISTINCT event_id) AS events, count(DISTINCT order_id) AS orders
FROM k GROUP BY 1, 2
"""


def milestone_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw milestone label with its count and normalised form."""
    return ev.milestone_label_profile(_events(spark, tables_dir))


MILESTONE_LABEL_PROFILE_SQL = f"""
SELECT milestone, count(DISTINCT event_id) AS events, {_LABEL_SQL} AS normalised,
       {_LABEL_SQL} IN ('created', 'approved', 'shipped', 'invoiced') AS known
FROM milestone_events GROUP BY milestone
"""


def milestone_rereports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per milestone, orders reported more than once and those with conflicting times."""
    return ev.milestone_rereports(_events(spark, tables_dir))


MILESTONE_REREPORTS_SQL = _KNOWN_SQL + """,
p AS (SELECT step, order_id, count(*) AS n, count(DISTINCT event_time) AS nt,
             epoch_us(max(event_time)) - epoch_us(min(event_time)) AS spread
      FROM k GROUP BY step, order_id)
SELECT step AS milestone, count(*) AS orders, count(*) FILTER (WHERE n >= 2) AS rereported,
       count(*) FILTER (WHERE nt >= 2) AS conflicting,
       coalesce(round(max(spread)::DOUBLE / 864e6, 0) / 100, 0.0) AS max_spread_days
FROM p GROUP BY step
"""


def event_orders_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-stream orders unknown to the order table."""
    return ev.unmatched_orders(_events(spark, tables_dir), read_table(spark, tables_dir, "erp_orders"))


EVENT_ORDERS_UNMATCHED_SQL = """
SELECT order_id, count(DISTINCT event_id) AS events, min(ingest_time) AS first_ingest_time
FROM milestone_events WHERE order_id NOT IN (SELECT order_id FROM erp_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
"""


def event_table_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per milestone, whether the event stream and the order table agree on its time."""
    return ev.reconcile_with_orders(_events(spark, tables_dir), read_table(spark, tables_dir, "erp_orders"))


EVENT_TABLE_RECONCILIATION_SQL = _KNOWN_SQL + """,
o AS (SELECT DISTINCT order_id, step, value FROM (
        SELECT order_id, 'created' AS step, order_date AS value FROM erp_orders
        UNION ALL SELECT order_id, 'approved', approval_date FROM erp_orders
        UNION ALL SELECT order_id, 'shipped', ship_date FROM erp_orders
        UNION ALL SELECT order_id, 'invoiced', invoice_date FROM erp_orders)
      WHERE order_id IS NOT NULL AND value IS NOT NULL),
c AS (SELECT l.step, l.order_id,
             bool_or(abs(epoch_us(o.value) - epoch_us(l.reported_at)) <= 86400000000) AS ok
      FROM l JOIN o ON l.order_id = o.order_id AND l.step = o.step GROUP BY l.step, l.order_id)
SELECT step AS milestone, count(*) AS compared, count(*) FILTER (WHERE ok) AS agreeing,
       count(*) FILTER (WHERE NOT ok) AS disagreeing
FROM c GROUP BY step
"""


# Copies of an event are identical, so distinct rows are distinct events.
MILESTONE_EVENTS_DEDUP_SQL = "SELECT DISTINCT * FROM milestone_events"


def process_transition_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The process as it really runs: transitions between consecutive events, loops included."""
    return ev.transition_graph(_events(spark, tables_dir))


PROCESS_TRANSITION_GRAPH_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, event_id, event_time, {_LABEL_SQL} AS label FROM milestone_events
    WHERE event_time IS NOT NULL),
s AS (SELECT *, lag(label) OVER w AS before, lag(event_time) OVER w AS since, lead(event_id) OVER w AS next
    FROM d WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)),
t AS (SELECT order_id, before, label, epoch_us(event_time) - epoch_us(since) AS us FROM s
    UNION ALL SELECT order_id, label, NULL, NULL FROM s WHERE next IS NULL)
SELECT before AS from_milestone, label AS to_milestone, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       round(sum(us)::DOUBLE / (count(us) * 864e6), 0) / 100 AS avg_days
FROM t GROUP BY before, label
"""


def open_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders not yet invoiced, with the milestone they are stuck at and how long they have waited."""
    return ev.open_orders(_events(spark, tables_dir))


OPEN_ORDER_BACKLOG_SQL = _KNOWN_SQL + """
SELECT order_id, CASE WHEN shipped_at IS NOT NULL THEN 'shipped' WHEN approved_at IS NOT NULL THEN 'approved'
           ELSE 'created' END AS last_milestone,
       coalesce(shipped_at, approved_at, created_at) AS since,
       (epoch_us((SELECT max(ingest_time) FROM milestone_events)) - epoch_us(since)) / 864e8 AS waiting_days
FROM t WHERE invoiced_at IS NULL
"""


def work_in_progress_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders stood at each stage of the process at the end of every day."""
    return ev.work_in_progress(_events(spark, tables_dir))


WORK_IN_PROGRESS_BY_DAY_SQL = _KNOWN_SQL + """,
days AS (SELECT unnest(generate_series(min(reported_at)::DATE, max(reported_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM l),
stands AS (SELECT day, order_id, max(CASE step WHEN 'created' THEN 0 WHEN 'approved' THEN 1 WHEN 'shipped' THEN 2 ELSE 3 END) AS stage
    FROM days JOIN l ON reported_at::DATE <= day GROUP BY day, order_id)
SELECT day, count(*) FILTER (WHERE stage = 0) AS awaiting_approval, count(*) FILTER (WHERE stage = 1) AS awaiting_shipping,
       count(*) FILTER (WHERE stage = 2) AS awaiting_invoice, count(*) FILTER (WHERE stage = 3) AS invoiced
FROM stands GROUP BY day
"""
