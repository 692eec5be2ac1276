"""Jobs that produce tables: parsing the feed, exporting CSV, applying changes,
de-duplicating, splitting clean rows from quarantine and planting defects.

Jobs that must persist their result write it under a fresh run folder (by
default below ``<spark.checkpoint.dir>/orderflow``) and return what they
read back, so the returned rows are exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import changes as ch
from orderflow.operators import duplicates, quality, transforms
from orderflow.schema import ORDER_COLUMNS
from orderflow.sources import csv_io, feed
from orderflow.sources.tables import job_dir, read_table
from orderflow.sources.writers import mark_done, write_and_read


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "erp_orders")


def _h(salt: str) -> str:
    """DuckDB form of the per-key hash: first 8 hex digits of md5(salt || ':' || order_id)."""
    return f"('0x' || substr(md5('{salt}:' || order_id), 1, 8))::BIGINT"


def _hit(salt: str, per_mille: int) -> str:
    return f"coalesce({_h(salt)} % 1000 < {per_mille}, false)"


_REST = ", ".join(ORDER_COLUMNS)


def _replace(col: str, expr: str) -> str:
    return ", ".join(f"{expr} AS {c}" if c == col else c for c in ORDER_COLUMNS)


# --- feed ------------------------------------------------------------------

def order_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw CSV lines once into a table of typed rows and rejected lines; return the rows."""
    run = job_dir(spark, "order_feed_ingest", out_dir)
    feed.parse_lines(read_table(spark, tables_dir, "order_feed")).write.partitionBy("kind").parquet(f"{run}/lines")
    mark_done(spark, run)
    return feed.order_rows(spark.read.schema(feed.LINE_SCHEMA).parquet(f"{run}/lines"))


def order_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines that cannot become order rows, with the reason."""
    return feed.quarantine_feed(read_table(spark, tables_dir, "order_feed"))


def order_feed_cell_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed cells whose text is no valid value of their column, which are NULL in the order rows."""
    return feed.cell_errors(read_table(spark, tables_dir, "order_feed"))


def write_orders_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the order table as headed CSV and return the rows read back with the feed's rules."""
    path = f"{job_dir(spark, 'write_orders_csv', out_dir)}/orders_csv"
    csv_io.write_orders_csv(_orders(spark, tables_dir), path)
    return csv_io.read_orders_csv(spark, path)


# --- changes ---------------------------------------------------------------

def order_changes_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest change per order with its change count."""
    return ch.latest_changes(read_table(spark, tables_dir, "order_changes"))


ORDER_CHANGES_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn,
             count(*) OVER (PARTITION BY order_id) AS changes FROM d)
SELECT order_id, change_id, op, changed_at, category, region, quantity, unit_price, amount, status,
       approval_date, ship_date, invoice_date, changes FROM r WHERE rn = 1
"""


def order_changes_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change records to the order table and write the merged table."""
    merged = ch.merge_changes(_orders(spark, tables_dir), read_table(spark, tables_dir, "order_changes"))
    run = job_dir(spark, "order_changes_merge", out_dir)
    out = write_and_read(merged, f"{run}/orders")
    mark_done(spark, run)
    return out


# --- de-duplication and quarantine -----------------------------------------

def drop_exact_duplicates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order table with identical rows kept once."""
    run = job_dir(spark, "drop_exact_duplicates", out_dir)
    out = write_and_read(duplicates.drop_exact_duplicates(_orders(spark, tables_dir)), f"{run}/orders")
    mark_done(spark, run)
    return out


DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM erp_orders"


def split_clean_and_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with the rules they break) as two tables."""
    tagged = quality.with_issues(_orders(spark, tables_dir))
    run = job_dir(spark, "split_clean_and_quarantine", out_dir)
    clean = write_and_read(tagged.where(F.size("issues") == 0), f"{run}/clean")
    held = write_and_read(tagged.where(F.size("issues") > 0), f"{run}/quarantine")
    mark_done(spark, run)
    return clean.unionByName(held)


# --- transforms ------------------------------------------------------------

def derive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with amount recomputed from quantity and unit price."""
    return transforms.derive_amount(_orders(spark, tables_dir))


DERIVE_AMOUNT_SQL = f"""
SELECT {_replace('amount', 'round_even(quantity * unit_price, 2)::DECIMAL(18,2)')} FROM erp_orders
"""


def sample_rows(spark: SparkSession, tables_dir: str, salt: str = "dup", per_mille: int = 12) -> DataFrame:
    """A reproducible sample of order rows by key hash."""
    return transforms.sample_rows(_orders(spark, tables_dir), salt, per_mille)


SAMPLE_ROWS_SQL = f"SELECT * FROM erp_orders WHERE {_hit('dup', 12)}"


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region blanked on a reproducible 3% of rows."""
    return transforms.inject_nulls(_orders(spark, tables_dir))


def _planted(col: str, salt: str, per_mille: int, value: str) -> str:
    """DuckDB select list with ``col`` replaced by ``value`` on the hit rows."""
    return f"SELECT {_replace(col, f'CASE WHEN {_hit(salt, per_mille)} THEN {value} ELSE {col} END')} FROM erp_orders"


INJECT_NULLS_SQL = _planted("region", "null", 30, "NULL")


def inject_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and amount zeroed together on a reproducible 2% of rows."""
    return transforms.inject_zeros(_orders(spark, tables_dir))


_Z = _hit("zero", 20)
INJECT_ZEROS_SQL = ("SELECT " + ", ".join(
    f"CASE WHEN {_Z} THEN 0::DECIMAL(18,2) ELSE {c} END AS {c}" if c in ("unit_price", "amount") else c
    for c in ORDER_COLUMNS) + " FROM erp_orders")


def inject_sign_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount negated on a reproducible 1% of rows."""
    return transforms.inject_sign_errors(_orders(spark, tables_dir))


INJECT_SIGN_ERRORS_SQL = _planted("amount", "sign", 10, "-amount")


def inject_date_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship date moved to the day before ordering on a reproducible 1.5% of rows."""
    return transforms.inject_date_inversions(_orders(spark, tables_dir))


INJECT_DATE_INVERSIONS_SQL = _planted("ship_date", "date", 15, "order_date - INTERVAL 1 DAY")


def inject_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category lower-cased on a reproducible 2% of rows."""
    return transforms.inject_case_variants(_orders(spark, tables_dir))


INJECT_CASE_VARIANTS_SQL = _planted("category", "case", 20, "lower(category)")


def inject_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies of a reproducible 1.2% of rows appended."""
    return transforms.inject_duplicates(_orders(spark, tables_dir))


INJECT_DUPLICATES_SQL = f"SELECT * FROM erp_orders UNION ALL SELECT * FROM erp_orders WHERE {_hit('dup', 12)}"


def defect_injection_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six defect kinds planted in their fixed order."""
    return transforms.plant_defects(_orders(spark, tables_dir))


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: str = "7") -> DataFrame:
    """Order rows in a reproducible pseudo-random order with their shuffle key."""
    return transforms.shuffle_rows(_orders(spark, tables_dir), seed)


SHUFFLE_ROWS_SQL = f"""
SELECT {_REST}, ('0x' || substr(md5('7:' || order_id), 1, 15))::BIGINT AS shuffle_key
FROM erp_orders ORDER BY shuffle_key NULLS FIRST, order_id NULLS FIRST
"""
