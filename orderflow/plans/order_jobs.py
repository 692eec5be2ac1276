"""Analyses of the ``erp_orders`` table, one job per report.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over the same tables; the test suite checks each job against its statement.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import causes, duplicates, process, quality, report, revenue
from orderflow.sources.tables import read_table

ORDERS = "erp_orders"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDERS)


# Shared DuckDB building blocks: exact microsecond durations and a rounded mean.
def _us(a: str, b: str) -> str:
    return f"(epoch_us({b}) - epoch_us({a}))"


def _mean(expr: str) -> str:
    return (f"CASE WHEN count({expr}) > 0 THEN round(sum({expr})::DOUBLE / "
            f"(count({expr}) * 864e6), 0) / 100 END")


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN round({num}::DOUBLE * 10000.0 / {den}::DOUBLE, 0) / 100 END"


_MISSING = "(region IS NULL OR region = '')"
_BAD_AMOUNT = "(amount <= 0)"
_BAD_DATES = "(ship_date < order_date)"
_ANY_RULE = f"(coalesce({_MISSING}, false) OR coalesce({_BAD_AMOUNT}, false) OR coalesce({_BAD_DATES}, false))"
_VALID = "ship_date >= order_date"


# --- diagnosis ---------------------------------------------------------------

def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys seen on more than one row, most frequent first."""
    return duplicates.duplicate_keys(_orders(spark, tables_dir))


DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS times_seen FROM erp_orders
GROUP BY order_id HAVING count(*) > 1
ORDER BY times_seen DESC, order_id ASC NULLS FIRST
"""


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many order keys are seen more than once."""
    return duplicates.duplicate_key_count(_orders(spark, tables_dir))


DUPLICATE_KEY_COUNT_SQL = """
SELECT count(*) AS duplicate_orders FROM (
  SELECT order_id FROM erp_orders GROUP BY order_id HAVING count(*) > 1)
"""


def missing_region_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose region is NULL or empty."""
    return quality.missing_count(_orders(spark, tables_dir), "region")


MISSING_REGION_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {_MISSING}) AS rows_missing_region FROM erp_orders
"""


def invalid_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a zero or negative amount, and rows with a zero price."""
    return quality.invalid_value_counts(_orders(spark, tables_dir))


INVALID_VALUE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount_rows,
       count(*) FILTER (WHERE unit_price = 0) AS zero_price_rows
FROM erp_orders
"""


def out_of_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows shipped strictly before they were ordered."""
    return quality.out_of_order_rows(_orders(spark, tables_dir))


OUT_OF_ORDER_ROWS_SQL = f"""
SELECT order_id, order_date, ship_date FROM erp_orders WHERE {_BAD_DATES}
"""


def spelling_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw category spelling with its row count, variants adjacent."""
    return quality.spelling_profile(_orders(spark, tables_dir))


SPELLING_PROFILE_SQL = """
SELECT category AS raw_category, count(*) AS rows FROM erp_orders
GROUP BY category ORDER BY lower(category) NULLS FIRST, category NULLS FIRST
"""


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and the hits of the three quality rules in one row."""
    return quality.quality_scorecard(_orders(spark, tables_dir))


QUALITY_SCORECARD_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {_MISSING}) AS missing_region,
       count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount,
       count(*) FILTER (WHERE {_BAD_DATES}) AS bad_dates
FROM erp_orders
"""


def issue_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline issue count: the sum of the three rule hit counts."""
    return quality.issue_total(_orders(spark, tables_dir))


ISSUE_TOTAL_SQL = f"""
SELECT (count(*) FILTER (WHERE {_MISSING}) + count(*) FILTER (WHERE {_BAD_AMOUNT})
        + count(*) FILTER (WHERE {_BAD_DATES}))::BIGINT AS data_quality_issues
FROM erp_orders
"""


def diagnose_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order row and quality rule it breaks."""
    return quality.diagnose_rows(_orders(spark, tables_dir))


DIAGNOSE_ROWS_SQL = f"""
SELECT order_id, 'missing_region' AS issue FROM erp_orders WHERE {_MISSING}
UNION ALL SELECT order_id, 'bad_amount' FROM erp_orders WHERE {_BAD_AMOUNT}
UNION ALL SELECT order_id, 'bad_dates' FROM erp_orders WHERE {_BAD_DATES}
"""


def clean_row_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows breaking none of the quality rules."""
    return quality.clean_row_rate(_orders(spark, tables_dir))


CLEAN_ROW_RATE_SQL = f"""
SELECT total_rows, clean_rows, {_pct('clean_rows', 'total_rows')} AS clean_pct FROM (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE NOT {_ANY_RULE}) AS clean_rows
  FROM erp_orders)
"""


def spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories written in more than one way once case is ignored."""
    return quality.spelling_conflicts(_orders(spark, tables_dir))


SPELLING_CONFLICTS_SQL = """
SELECT lower(raw) AS category, count(*) AS n_variants, sum(n)::BIGINT AS rows,
       list_sort(list(raw)) AS variants
FROM (SELECT category AS raw, count(*) AS n FROM erp_orders WHERE category IS NOT NULL GROUP BY category)
GROUP BY lower(raw) HAVING count(*) > 1
"""


def milestone_sequence_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows out of process order, one row per milestone check."""
    return quality.milestone_sequence_violations(_orders(spark, tables_dir))


MILESTONE_SEQUENCE_VIOLATIONS_SQL = """
SELECT 'approval_before_order' AS check_name, count(*) FILTER (WHERE approval_date < order_date) AS rows FROM erp_orders
UNION ALL SELECT 'ship_before_approval', count(*) FILTER (WHERE ship_date < approval_date) FROM erp_orders
UNION ALL SELECT 'invoice_before_ship', count(*) FILTER (WHERE invoice_date < ship_date) FROM erp_orders
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE ship_date < order_date) FROM erp_orders
"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty and distinct values of every column."""
    return quality.column_null_profile(_orders(spark, tables_dir))


def _profile_sql() -> str:
    from orderflow.schema import ORDER_COLUMNS
    strings = {"order_id", "customer_id", "category", "region", "source_system", "status"}
    parts = []
    for c in ORDER_COLUMNS:
        empties = f"count(*) FILTER (WHERE {c} = '')" if c in strings else "0"
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                     f"{empties}::BIGINT AS empties, count(DISTINCT {c}) AS distinct_values FROM erp_orders")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows occurring more than once with every column equal."""
    return duplicates.exact_duplicate_rows(_orders(spark, tables_dir))


_ALL = ("order_id, customer_id, category, region, source_system, quantity, unit_price, "
        "order_date, approval_date, ship_date, invoice_date, status, amount")

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM erp_orders GROUP BY ALL HAVING count(*) > 1
"""


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys whose rows disagree in some column."""
    return duplicates.conflicting_duplicates(_orders(spark, tables_dir))


CONFLICTING_DUPLICATES_SQL = f"""
SELECT order_id, sum(copies)::BIGINT AS rows, count(*) AS versions,
       list_sort(list(DISTINCT source_system)) AS systems
FROM (SELECT {_ALL}, count(*) AS copies FROM erp_orders WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY order_id HAVING count(*) > 1
"""


def quality_by_source_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, rule hits and repeated keys per source system."""
    return quality.quality_by_source_system(_orders(spark, tables_dir))


QUALITY_BY_SOURCE_SYSTEM_SQL = f"""
WITH k AS (SELECT source_system, order_id, count(*) AS n FROM erp_orders GROUP BY ALL),
     d AS (SELECT source_system, count(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) AS duplicate_keys
           FROM k GROUP BY source_system)
SELECT s.source_system, total_rows, missing_region, bad_amount, bad_dates, d.duplicate_keys FROM (
  SELECT source_system, count(*) AS total_rows,
         count(*) FILTER (WHERE {_MISSING}) AS missing_region,
         count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount,
         count(*) FILTER (WHERE {_BAD_DATES}) AS bad_dates
  FROM erp_orders GROUP BY source_system) s JOIN d ON s.source_system IS NOT DISTINCT FROM d.source_system
"""


def monthly_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rule hits per calendar month of ordering."""
    return quality.monthly_quality_scorecard(_orders(spark, tables_dir))


MONTHLY_QUALITY_SCORECARD_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS total_rows,
       count(*) FILTER (WHERE {_MISSING}) AS missing_region,
       count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount,
       count(*) FILTER (WHERE {_BAD_DATES}) AS bad_dates
FROM erp_orders GROUP BY 1
"""


def customer_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rule hits and clean share per customer."""
    return quality.customer_quality_scorecard(_orders(spark, tables_dir))


CUSTOMER_QUALITY_SCORECARD_SQL = f"""
SELECT customer_id, total_rows, missing_region, bad_amount, bad_dates, {_pct('clean', 'total_rows')} AS clean_pct
FROM (SELECT customer_id, count(*) AS total_rows,
         count(*) FILTER (WHERE {_MISSING}) AS missing_region,
         count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount,
         count(*) FILTER (WHERE {_BAD_DATES}) AS bad_dates,
         count(*) FILTER (WHERE NOT {_ANY_RULE}) AS clean
      FROM erp_orders GROUP BY customer_id)
"""


# --- process -----------------------------------------------------------------

def valid_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose shipping is not before ordering."""
    return process.valid_timeline(_orders(spark, tables_dir))


VALID_TIMELINE_SQL = f"SELECT * FROM erp_orders WHERE {_VALID}"

_STEPS_SQL = ", ".join([
    f"{_mean(_us('order_date', 'approval_date'))} AS order_to_approval",
    f"{_mean(_us('approval_date', 'ship_date'))} AS approval_to_ship",
    f"{_mean(_us('ship_date', 'invoice_date'))} AS ship_to_invoice",
])


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days of each process step and of the whole cycle."""
    return process.step_durations(_orders(spark, tables_dir))


STEP_DURATIONS_SQL = f"""
SELECT {_STEPS_SQL}, {_mean(_us('order_date', 'invoice_date'))} AS avg_total_cycle_days
FROM erp_orders WHERE {_VALID}
"""


def step_durations_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three step means as labelled rows in process order."""
    return process.step_durations_long(_orders(spark, tables_dir))


STEP_DURATIONS_LONG_SQL = f"""
WITH s AS (SELECT {_STEPS_SQL} FROM erp_orders WHERE {_VALID})
SELECT 'Order → Approval' AS step, order_to_approval AS days FROM s
UNION ALL SELECT 'Approval → Ship', approval_to_ship FROM s
UNION ALL SELECT 'Ship → Invoice', ship_to_invoice FROM s
"""


def bottleneck_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slowest process step by rounded mean duration."""
    return process.bottleneck_step(_orders(spark, tables_dir))


BOTTLENECK_STEP_SQL = f"""
WITH s AS (SELECT {_STEPS_SQL} FROM erp_orders WHERE {_VALID}),
     l AS (SELECT 0 AS o, 'order_to_approval' AS step, order_to_approval AS days FROM s
           UNION ALL SELECT 1, 'approval_to_ship', approval_to_ship FROM s
           UNION ALL SELECT 2, 'ship_to_invoice', ship_to_invoice FROM s)
SELECT step, days FROM l WHERE days IS NOT NULL ORDER BY days DESC, o LIMIT 1
"""


def avg_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order-to-invoice days over rows with a valid timeline."""
    return process.avg_cycle_time(_orders(spark, tables_dir))


AVG_CYCLE_TIME_SQL = f"""
SELECT {_mean(_us('order_date', 'invoice_date'))} AS avg_cycle_days FROM erp_orders WHERE {_VALID}
"""


def cycle_time_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean cycle days per region, slowest first."""
    return process.cycle_time_by_region(_orders(spark, tables_dir))


CYCLE_TIME_BY_REGION_SQL = f"""
SELECT region, count(*) AS orders, {_mean(_us('order_date', 'invoice_date'))} AS avg_cycle_days
FROM erp_orders WHERE region IS NOT NULL AND {_VALID}
GROUP BY region ORDER BY avg_cycle_days DESC NULLS LAST, region
"""


def cycle_time_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean cycle days per region and category."""
    return process.cycle_time_by_region_category(_orders(spark, tables_dir))


CYCLE_TIME_BY_REGION_CATEGORY_SQL = f"""
SELECT region, lower(category) AS category, count(*) AS orders,
       {_mean(_us('order_date', 'invoice_date'))} AS avg_cycle_days
FROM erp_orders WHERE region IS NOT NULL AND {_VALID} GROUP BY 1, 2
"""


def monthly_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, step means and cycle time per month of ordering."""
    return process.monthly_cycle_time(_orders(spark, tables_dir))


MONTHLY_CYCLE_TIME_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders, {_STEPS_SQL},
       {_mean(_us('order_date', 'invoice_date'))} AS avg_cycle_days
FROM erp_orders WHERE {_VALID} GROUP BY 1
"""


def step_durations_by_source_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and step means per source system."""
    return process.step_durations_by(_orders(spark, tables_dir), "source_system")


STEP_DURATIONS_BY_SOURCE_SYSTEM_SQL = f"""
SELECT source_system, count(*) AS orders, {_STEPS_SQL},
       {_mean(_us('order_date', 'invoice_date'))} AS avg_total_cycle_days
FROM erp_orders WHERE {_VALID} GROUP BY 1
"""


def slow_cycle_share_by_region(spark: SparkSession, tables_dir: str, limit_days: float = 10) -> DataFrame:
    """Share of orders per region slower than ``limit_days`` from order to invoice."""
    return process.slow_cycle_share_by(_orders(spark, tables_dir), "region", limit_days)


SLOW_CYCLE_SHARE_BY_REGION_SQL = f"""
SELECT region, orders, slow_orders, {_pct('slow_orders', 'orders')} AS slow_pct FROM (
  SELECT region, count(*) AS orders,
         count(*) FILTER (WHERE {_us('order_date', 'invoice_date')} > 10 * 86400000000) AS slow_orders
  FROM erp_orders WHERE region IS NOT NULL AND invoice_date IS NOT NULL AND {_VALID} GROUP BY 1)
"""


def approx_cycle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile cycle days per region."""
    return process.approx_cycle_time_quantiles(_orders(spark, tables_dir))


# --- revenue and customers ---------------------------------------------------

def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue per case-folded category, largest first."""
    return revenue.revenue_by_category(_orders(spark, tables_dir))


REVENUE_BY_CATEGORY_SQL = """
SELECT lower(category) AS category, count(*) AS orders, sum(amount)::DECIMAL(38,2) AS total_revenue
FROM erp_orders WHERE amount > 0 GROUP BY 1 ORDER BY total_revenue DESC, category NULLS FIRST
"""


def revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue per customer."""
    return revenue.revenue_by_customer(_orders(spark, tables_dir))


REVENUE_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS orders, sum(amount)::DECIMAL(38,2) AS total_revenue
FROM erp_orders WHERE amount > 0 GROUP BY 1
"""


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return revenue.top_customers_by_revenue(_orders(spark, tables_dir))


TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS rank, customer_id, orders, total_revenue
FROM (SELECT customer_id, count(*) AS orders, sum(amount)::DECIMAL(38,2) AS total_revenue
      FROM erp_orders WHERE amount > 0 AND customer_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""


def revenue_by_month_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month of ordering and category."""
    return revenue.revenue_by_month_category(_orders(spark, tables_dir))


REVENUE_BY_MONTH_CATEGORY_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, lower(category) AS category, count(*) AS orders,
       sum(amount)::DECIMAL(38,2) AS total_revenue
FROM erp_orders WHERE amount > 0 GROUP BY 1, 2
"""


def approx_distinct_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and estimated distinct customers per region."""
    return revenue.approx_distinct_customers_by(_orders(spark, tables_dir), "region")


def uninvoiced_orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without an invoice per status, with the oldest order date."""
    return revenue.uninvoiced_orders_by_status(_orders(spark, tables_dir))


UNINVOICED_ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS orders, count(DISTINCT order_id) AS distinct_orders, min(order_date) AS oldest_order_date
FROM erp_orders WHERE invoice_date IS NULL GROUP BY 1
"""


# --- headline figures --------------------------------------------------------

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline figures in one row."""
    return report.kpi_summary(_orders(spark, tables_dir))


_HEADLINE_SQL = f"""
WITH q AS (SELECT count(*) AS total_orders,
                  count(*) FILTER (WHERE {_MISSING}) AS missing_region,
                  count(*) FILTER (WHERE {_BAD_AMOUNT}) AS bad_amount,
                  count(*) FILTER (WHERE {_BAD_DATES}) AS bad_dates FROM erp_orders),
     d AS (SELECT count(*) AS duplicate_orders FROM (
             SELECT order_id FROM erp_orders GROUP BY order_id HAVING count(*) > 1)),
     c AS (SELECT {_mean(_us('order_date', 'invoice_date'))} AS avg_cycle_days FROM erp_orders WHERE {_VALID})
"""

KPI_SUMMARY_SQL = _HEADLINE_SQL + """
SELECT total_orders, (missing_region + bad_amount + bad_dates)::BIGINT AS data_quality_issues,
       duplicate_orders, avg_cycle_days FROM q, d, c
"""


def quality_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue counts as four labelled rows."""
    return report.quality_breakdown(_orders(spark, tables_dir))


QUALITY_BREAKDOWN_SQL = _HEADLINE_SQL + """
SELECT 'Missing region' AS issue, missing_region AS count FROM q
UNION ALL SELECT 'Bad amount', bad_amount FROM q
UNION ALL SELECT 'Bad dates', bad_dates FROM q
UNION ALL SELECT 'Duplicate rows', duplicate_orders FROM d
"""


def cycle_time_percentiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of cycle days per region."""
    return process.cycle_time_percentiles_by(_orders(spark, tables_dir))


CYCLE_TIME_PERCENTILES_BY_REGION_SQL = f"""
SELECT region, count(*) AS orders,
       quantile_cont({_us('order_date', 'invoice_date')} / 86400000000.0, 0.5) AS p50_days,
       quantile_cont({_us('order_date', 'invoice_date')} / 86400000000.0, 0.9) AS p90_days
FROM erp_orders WHERE region IS NOT NULL AND invoice_date IS NOT NULL AND {_VALID} GROUP BY region
"""


# --- the shared star-schema tables -------------------------------------------

def lineitem_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite line-item keys seen on more than one row."""
    li = read_table(spark, tables_dir, "lineitem")
    return (duplicates.duplicate_key_count(li, ["l_orderkey", "l_linenumber"])
            .withColumnRenamed("duplicate_orders", "duplicate_keys"))


LINEITEM_DUPLICATE_KEYS_SQL = """
SELECT count(*) AS duplicate_keys FROM (
  SELECT l_orderkey, l_linenumber FROM lineitem GROUP BY ALL HAVING count(*) > 1)
"""


def lineitem_ship_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items shipped before their order was placed."""
    li = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_shipdate")
    o = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderdate")
    joined = li.join(o, li.l_orderkey == o.o_orderkey)
    return joined.agg(F.count_if(F.col("l_shipdate") < F.col("o_orderdate")).alias("bad_dates"))


LINEITEM_SHIP_BEFORE_ORDER_SQL = """
SELECT count(*) FILTER (WHERE l_shipdate < o_orderdate) AS bad_dates
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""


def customer_nonpositive_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose account balance is zero or negative."""
    c = read_table(spark, tables_dir, "customer")
    return c.agg(F.count_if(F.col("c_acctbal") <= 0).alias("bad_balance"))


CUSTOMER_NONPOSITIVE_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE c_acctbal <= 0) AS bad_balance FROM customer
"""


# --- further diagnosis ---------------------------------------------------------

def amount_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose amount is not quantity times unit price, with the kind of error."""
    return quality.amount_mismatch_rows(_orders(spark, tables_dir))


AMOUNT_MISMATCH_ROWS_SQL = """
WITH e AS (SELECT *, (quantity * unit_price)::DECIMAL(38,2) AS expected_amount FROM erp_orders)
SELECT order_id, source_system, quantity, unit_price, amount, expected_amount,
       (amount::DECIMAL(38,2) - expected_amount) AS difference,
       CASE WHEN amount = -expected_amount AND expected_amount <> 0 THEN 'sign'
            WHEN amount = 0 AND expected_amount <> 0 THEN 'zeroed' ELSE 'other' END AS kind
FROM e WHERE amount <> expected_amount
"""


def key_space_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys that collide once surrounding spaces are trimmed."""
    return quality.key_space_collisions(_orders(spark, tables_dir))


KEY_SPACE_COLLISIONS_SQL = """
SELECT trim(raw) AS trimmed_key, count(*) AS variants, sum(n)::BIGINT AS rows, list_sort(list(raw)) AS spellings
FROM (SELECT order_id AS raw, count(*) AS n FROM erp_orders WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY trim(raw) HAVING count(*) > 1
"""


def process_optimization_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where speeding up the process would save most: days beyond the typical duration, per region and step."""
    return process.optimization_potential(_orders(spark, tables_dir))


PROCESS_OPTIMIZATION_POTENTIAL_SQL = f"""
WITH steps AS (SELECT region, unnest([
        {{'step': 'order_to_approval', 'us': {_us('order_date', 'approval_date')}}},
        {{'step': 'approval_to_ship', 'us': {_us('approval_date', 'ship_date')}}},
        {{'step': 'ship_to_invoice', 'us': {_us('ship_date', 'invoice_date')}}}]) AS s
    FROM erp_orders WHERE {_VALID} AND region IS NOT NULL),
measured AS (SELECT region, s.step AS step, s.us AS us, median(s.us) OVER (PARTITION BY s.step) AS typical
    FROM steps WHERE s.us IS NOT NULL),
found AS (SELECT region, step, count(*) AS orders, any_value(typical) / 864e8 AS typical_days,
        count(*) FILTER (us > typical) AS slow_orders,
        coalesce(median(us - typical) FILTER (us > typical), 0) / 864e8 AS excess_days
    FROM measured GROUP BY region, step)
SELECT *, slow_orders * excess_days AS potential_days FROM found
"""


def issue_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of orders have more errors or slow cycles than their share."""
    return causes.excess_hits(_orders(spark, tables_dir))


def _root_causes_sql() -> str:
    sets = [(a, None) for a in causes.ATTRIBUTES] + list(combinations(causes.ATTRIBUTES, 2))
    issues = {"missing_region": ("true", _MISSING), "bad_amount": ("true", _BAD_AMOUNT), "bad_dates": ("true", _BAD_DATES),
              "slow_cycle": (f"{_VALID} AND invoice_date IS NOT NULL", f"{_us('order_date', 'invoice_date')} > 864000000000")}
    judged = " UNION ALL ".join(f"SELECT *, '{name}' AS issue, coalesce({hit}, false) AS hit FROM o WHERE {which}"
                                for name, (which, hit) in issues.items())
    groups = " UNION ALL ".join(
        f"SELECT issue, '{a}' AS attribute_1, {a}_ AS value_1, {f"'{b}'" if b else 'NULL'} AS attribute_2, {f'{b}_' if b else 'NULL'} AS value_2, hit "
        f"FROM j{" WHERE issue <> 'missing_region'" if 'region' in (a, b) else ''}" for a, b in sets)
    return f"""
WITH o AS (SELECT *, lower(category) AS category_, region AS region_, source_system AS source_system_,
        strftime(order_date, '%Y-%m') AS order_month_ FROM erp_orders),
j AS ({judged}),
totals AS (SELECT issue, count(*) AS n, count(*) FILTER (WHERE hit) AS h FROM j GROUP BY issue),
g AS (SELECT issue, attribute_1, value_1, attribute_2, value_2, count(*) AS rows, count(*) FILTER (WHERE hit) AS hits
    FROM ({groups}) GROUP BY ALL)
SELECT g.*, (hits * n - rows * h) / n::DOUBLE AS excess_hits FROM g JOIN totals USING (issue)
"""


ISSUE_ROOT_CAUSES_SQL = _root_causes_sql()


def ship_time_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to shipping per order priority, over the line items of the shared tables."""
    items = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_shipdate")
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderdate", "o_orderpriority")
    times = process.cycle_time_by(items.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).where("o_orderpriority is not null"),
                                  ["o_orderpriority"], "o_orderdate", "l_shipdate", ("o_orderdate", "l_shipdate"))
    return times.select("o_orderpriority", F.col("orders").alias("items"), F.col("avg_cycle_days").alias("avg_ship_days")) \
        .orderBy(F.desc("avg_ship_days"), "o_orderpriority")


SHIP_TIME_BY_PRIORITY_SQL = f"""
SELECT o_orderpriority, count(*) AS items, {_mean(_us('o_orderdate', 'l_shipdate'))} AS avg_ship_days
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate >= o_orderdate AND o_orderpriority IS NOT NULL
GROUP BY o_orderpriority ORDER BY avg_ship_days DESC, o_orderpriority
"""
