"""Revenue and customer views over rows that count as revenue.

Money is summed as decimals, so totals are exact and identical under any
partitioning. Grouping by customer is safe under heavy skew: the aggregate
is partial on the map side, so a customer holding a tenth of all rows sends
one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import month_start

TOTAL = "decimal(38,2)"


def revenue_rows(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows whose amount is greater than zero (a filter Parquet can push down)."""
    return df.where(F.col(amount) > F.lit(0))


def revenue_by(df: DataFrame, dims: list[Column | str], amount: str = "amount") -> DataFrame:
    """Row count and exact revenue per group over positive-amount rows."""
    return (revenue_rows(df, amount).groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(amount).cast(TOTAL).alias("total_revenue")))


def revenue_by_category(df: DataFrame, col: str = "category") -> DataFrame:
    """Per Unicode lower-cased category (not trimmed), largest revenue first."""
    return (revenue_by(df, [F.lower(col).alias("category")])
            .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_first()))


def revenue_by_customer(df: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Row count and exact revenue per customer; NULL is one group."""
    return revenue_by(df, [customer])


def top_customers_by_revenue(df: DataFrame, n: int = 10, customer: str = "customer_id") -> DataFrame:
    """The ``n`` customers with the highest revenue, ties by customer id, ranked 1..n.

    The limit is the feature here. Spark plans ``orderBy().limit()`` as a
    top-k that keeps ``n`` rows per task, so no task sees all customers.
    """
    per_customer = revenue_by_customer(df, customer).where(F.col(customer).isNotNull())
    top = per_customer.orderBy(F.col("total_revenue").desc(), F.col(customer).asc()).limit(n)
    w = Window.orderBy(F.col("total_revenue").desc(), F.col(customer).asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), customer, "orders", "total_revenue")


def revenue_by_month_category(df: DataFrame) -> DataFrame:
    """Revenue per calendar month of ordering and lower-cased category."""
    return revenue_by(df, [month_start("order_date").alias("month"), F.lower("category").alias("category")])


def approx_distinct_customers_by(df: DataFrame, dim: str = "region", customer: str = "customer_id",
                                 rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct customers per group.

    The sketch is a few kilobytes per group and task whatever the data size;
    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count.
    """
    return df.groupBy(dim).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(customer, rsd).cast("double").alias("customers"))


def uninvoiced_orders_by_status(df: DataFrame) -> DataFrame:
    """Rows without an invoice per status: count, distinct keys and the oldest order date."""
    return (df.where(F.col("invoice_date").isNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("order_id").alias("distinct_orders"),
                 F.min("order_date").alias("oldest_order_date")))
