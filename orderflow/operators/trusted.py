"""One trusted row for each order from several sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.rules import broken_rules, default_rules
from orderflow.operators.changes import merge_changes
from orderflow.schema import ORDER_COLUMNS


def judged_rows(sources: list[DataFrame], changes: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """The order rows of all ``sources`` after ``changes``, with the ``reasons`` to set a row aside.

    A reason is a broken rule or ``missing_order_id``. A row without reasons can be trusted.
    """
    orders = reduce(DataFrame.unionByName, [s.select(*ORDER_COLUMNS) for s in sources])
    reasons = {"missing_order_id": F.col("order_id").isNull(), **(rules or default_rules())}
    return merge_changes(orders, changes).withColumn("reasons", broken_rules(reasons))


def lower_categories(orders: DataFrame) -> DataFrame:
    """The order columns, with the category in lower case."""
    return orders.select(*[F.lower(c).alias(c) if c == "category" else F.col(c) for c in ORDER_COLUMNS])


def one_row_per_order(orders: DataFrame) -> DataFrame:
    """The latest invoiced row of each order, with its category in lower case.

    Rows invoiced at the same time are compared column by column, and the greatest stays; NULL
    is lowest. So neither copies nor the order of rows change the result, and a row is never
    made up from several.
    """
    rows = lower_categories(orders)
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    best = F.max(F.struct(F.col("invoice_date").alias("latest"), *rest)).alias("best")
    return rows.groupBy("order_id").agg(best).select("order_id", *[f"best.{c}" for c in rest])


def kept_rows(judged: DataFrame) -> DataFrame:
    """The rows of :func:`judged_rows` that are set aside, and of the others the one to keep of each order.

    The choice is that of :func:`one_row_per_order`. It is made where the changes were applied to
    the rows, so they need not be sent across the cluster again.
    """
    clean = F.size("reasons") == 0
    rest = [F.lower(c) if c == "category" else F.col(c) for c in ORDER_COLUMNS if c != "order_id"]
    order = Window.partitionBy("order_id").orderBy(*[x.desc_nulls_last() for x in (clean, F.col("invoice_date"), *rest)])
    return judged.withColumn("place", F.row_number().over(order)).where(~clean | (F.col("place") == 1)).drop("place")
