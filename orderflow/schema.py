"""Column layout of the order table and the default order-to-cash process."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen columns of one sales-order row, in file order.
ORDER_COLUMNS = [
    "order_id", "customer_id", "category", "region", "source_system",
    "quantity", "unit_price",
    "order_date", "approval_date", "ship_date", "invoice_date",
    "status", "amount",
]

MONEY = T.DecimalType(18, 2)

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("approval_date", T.TimestampNTZType()),
    T.StructField("ship_date", T.TimestampNTZType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", MONEY),
])

DATE_COLUMNS = ["order_date", "approval_date", "ship_date", "invoice_date"]

# The process: milestones in order, each step named by the pair it spans.
MILESTONES = ["order_date", "approval_date", "ship_date", "invoice_date"]
STEPS = [
    ("order_to_approval", "order_date", "approval_date"),
    ("approval_to_ship", "approval_date", "ship_date"),
    ("ship_to_invoice", "ship_date", "invoice_date"),
]
# Chart labels of the three steps, in process order (arrow is U+2192).
STEP_LABELS = {
    "order_to_approval": "Order → Approval",
    "approval_to_ship": "Approval → Ship",
    "ship_to_invoice": "Ship → Invoice",
}

# Milestone event labels in process order, and the order-table column each one reports.
EVENT_MILESTONES = ["created", "approved", "shipped", "invoiced"]
EVENT_TO_COLUMN = {
    "created": "order_date",
    "approved": "approval_date",
    "shipped": "ship_date",
    "invoiced": "invoice_date",
}

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("milestone", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("ingest_time", T.TimestampNTZType()),
    T.StructField("source_system", T.StringType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("approval_date", T.TimestampNTZType()),
    T.StructField("ship_date", T.TimestampNTZType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
])
# Columns a change record can set on an order row.
CHANGE_VALUE_COLUMNS = [
    "category", "region", "quantity", "unit_price", "amount", "status",
    "approval_date", "ship_date", "invoice_date",
]

FEED_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])
