"""Change records (inserts, updates, deletes) applied to the order table.

For each key, changes apply in ``(changed_at, change_id)`` order. The net effect of a
key's whole history can be stated without replaying it row by row: everything up to the
key's last delete is void; after it, each column takes its last non-NULL value. So a
key's history comes down to one row of latest times and values, and since every field of
that row is a maximum, the rows of any parts of the history combine into that of the
whole: a redelivered change alters nothing, and a late one takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import CHANGE_SCHEMA, CHANGE_VALUE_COLUMNS, ORDER_COLUMNS, ORDER_SCHEMA

_AT = [T.StructField("changed_at", CHANGE_SCHEMA["changed_at"].dataType),
       T.StructField("change_id", CHANGE_SCHEMA["change_id"].dataType)]

#: What is known of each changed key: its last delete, its last insert or update, and each
#: column's last non-NULL value, all with the change that they come from.
HISTORY_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("deleted", T.StructType(_AT)),
    T.StructField("written", T.StructType(_AT)),
    *[T.StructField(c, T.StructType([*_AT, T.StructField("value", CHANGE_SCHEMA[c].dataType)]))
      for c in CHANGE_VALUE_COLUMNS],
])


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change per order (greatest ``changed_at``, then ``change_id``) and its change count."""
    cols = [c for c in changes.columns if c != "order_id"]
    order = F.struct("changed_at", "change_id")
    out = changes.dropDuplicates(["change_id"]).groupBy("order_id").agg(
        F.max_by(F.struct(*cols), order).alias("_c"), F.count(F.lit(1)).alias("changes"))
    return out.select("order_id", *[F.col(f"_c.{c}").alias(c) for c in cols], "changes")


def key_histories(changes: DataFrame) -> DataFrame:
    """One row of HISTORY_SCHEMA for each key in ``changes``."""
    delete = F.col("op") == "D"
    return changes.groupBy("order_id").agg(
        F.max(F.when(delete, F.struct("changed_at", "change_id"))).alias("deleted"),
        F.max(F.when(~delete, F.struct("changed_at", "change_id"))).alias("written"),
        *[F.max(F.when(~delete & F.col(c).isNotNull(), F.struct("changed_at", "change_id", F.col(c).alias("value"))))
          .alias(c) for c in CHANGE_VALUE_COLUMNS])


def combine_histories(histories: DataFrame) -> DataFrame:
    """One row for each key from the rows of several parts of its history."""
    return histories.groupBy("order_id").agg(*[F.max(c).alias(c) for c in HISTORY_SCHEMA.names[1:]])


def apply_histories(orders: DataFrame, histories: DataFrame) -> DataFrame:
    """The order table after the changes that ``histories`` (one row for each key) sum up."""
    def lives(at: str):
        """Whether a change is later than the key's last delete."""
        return F.col(f"{at}.changed_at").isNotNull() & (
            F.col("deleted").isNull()
            | (F.struct(f"{at}.changed_at", f"{at}.change_id") > F.struct("deleted.changed_at", "deleted.change_id")))

    net = histories.select(
        "order_id", F.col("deleted").isNotNull().alias("_deleted"), lives("written").alias("_written"),
        *[F.when(lives(c), F.col(f"{c}.value")).alias(f"_new_{c}") for c in CHANGE_VALUE_COLUMNS])
    updated = orders.join(net, "order_id", "left").where(~F.coalesce("_deleted", F.lit(False))).select(*[
        (F.coalesce(f"_new_{c}", c) if c in CHANGE_VALUE_COLUMNS else F.col(c)).alias(c) for c in ORDER_COLUMNS])
    present = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_present", F.lit(True))
    added = net.where("_written").join(present, "order_id", "left").where("_deleted or _present is null").select(*[
        (F.col(f"_new_{c}") if c in CHANGE_VALUE_COLUMNS
         else F.col(c) if c == "order_id"
         else F.lit(None).cast(ORDER_SCHEMA[c].dataType)).alias(c)
        for c in ORDER_COLUMNS])
    return updated.unionByName(added)


def merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The order table after applying ``changes``.

    A delete removes every row of its key. An insert or update on a key with
    rows sets each non-NULL change column on all of them; on a key without
    rows (never present, or deleted earlier) it adds one row holding the key
    and the non-NULL change columns. Rows of unchanged keys, NULL keys
    included, pass through, and copies stay copies.
    """
    return apply_histories(orders, key_histories(changes))
