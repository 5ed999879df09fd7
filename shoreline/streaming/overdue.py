"""Alerts logistics about orders that were not reported completed in time.

Orders and status updates are two streams, joined as they arrive. An order waits in the join until an update closes it or until both
streams have passed its due time; in the second case it is written as an alert, once. Time moves with the rows of both
streams, so an alert waits while either of them is silent, and after a restart until both have brought a row.

The join remembers closing updates, since nothing limits how early one may come. Where updates never
come long before their order, ``lead_hours`` lets it forget them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreline.operators.snapshots import normalized

CLOSED = ("completed", "cancelled")
ALERT_SCHEMA = "order_id string, member_id string, ordered_at timestamp, due_at timestamp"


def overdue_orders(orders: DataFrame, updates: DataFrame, days: int = 14, lateness: str = "1 hour", lead_hours: int | None = None) -> DataFrame:
    """Orders that neither their own status nor an update received by their due time closes.

    Both inputs are streams. ``lateness`` is how far rows of one stream may arrive out of order; rows later than that are not seen.
    """
    placed = orders.where(~F.coalesce(normalized("status").isin(*CLOSED), F.lit(False))) \
        .select(F.col("id").alias("order_id"), "member_id", F.col("created_at").alias("ordered_at")).withWatermark("ordered_at", lateness)
    closings = updates.where(normalized("new_status").isin(*CLOSED)) \
        .select(F.col("order_id").alias("closed_id"), "received_at").withWatermark("received_at", lateness)
    due = F.expr(f"ordered_at + INTERVAL '{24 * days}' HOUR")
    in_time = (F.col("order_id") == F.col("closed_id")) & (F.col("received_at") <= due)
    if lead_hours is not None:
        in_time &= F.col("received_at") >= F.expr(f"ordered_at - INTERVAL '{lead_hours}' HOUR")
    return placed.join(closings, in_time, "left").where("closed_id IS NULL").select("order_id", "member_id", "ordered_at", due.alias("due_at"))


def start_overdue_alerts(spark: SparkSession, orders_landing: str, orders_schema, updates_landing: str, updates_schema, out: str, checkpoint: str,
                         days: int = 14, lateness: str = "1 hour", lead_hours: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write alerts to ``out`` as files that each batch adds exactly once, also when it is repeated."""
    orders = spark.readStream.schema(orders_schema).parquet(orders_landing)
    updates = spark.readStream.schema(updates_schema).parquet(updates_landing)
    writer = overdue_orders(orders, updates, days, lateness, lead_hours).writeStream.format("parquet").outputMode("append") \
        .option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


# DuckDB statement over views named after the tables, for the time when every order is due.
OVERDUE_ORDERS_SQL = """SELECT id AS order_id, member_id, created_at AS ordered_at, created_at + INTERVAL 336 HOUR AS due_at
FROM shop_orders o
WHERE coalesce(lower(trim(status)) NOT IN ('completed', 'cancelled'), true) AND NOT EXISTS (
  SELECT 1 FROM order_updates u WHERE u.order_id = o.id AND lower(trim(new_status)) IN ('completed', 'cancelled')
  AND u.received_at <= o.created_at + INTERVAL 336 HOUR)"""
