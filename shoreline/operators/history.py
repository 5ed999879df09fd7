"""What applied when: periods of catalog entries and order statuses, and orders seen with the catalog of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.operators.snapshots import normalized

CATALOG_VALUES = ("item_name", "manufacture_name", "cost", "weight_kg")


def catalog_history(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Every catalog entry with the period in which it applied.

    Returns (item_id, item_name, manufacture_name, cost, weight_kg, valid_from, valid_to). An entry applies from
    ``valid_from`` on and until before ``valid_to``; entries that were there from the start have no ``valid_from``,
    those still there no ``valid_to``. Changes apply in (changed_at, change_id) order; adding an item that is there and removing
    one that is not change nothing.
    """
    action = normalized("action")
    in_order = Window.partitionBy("item_id").orderBy("changed_at", "change_id")
    original = items.select(F.col("id").alias("item_id"), *CATALOG_VALUES, F.lit(None).cast("timestamp").alias("changed_at"),
                            F.lit(None).cast("long").alias("change_id"), F.lit(True).alias("there"))
    events = changes.where(action.isin("add", "remove")).dropDuplicates(["change_id"]).select(
        "item_id", "item_name", "manufacture_name", F.coalesce("cost", F.lit(0)).cast("decimal(18,2)").alias("cost"),
        F.coalesce("weight_kg", F.lit(0)).cast("decimal(18,3)").alias("weight_kg"), "changed_at", "change_id", (action == "add").alias("there"))
    # Nulls sort first, so the original entry precedes all changes.
    effective = original.unionByName(events).withColumn("before", F.coalesce(F.lag("there").over(in_order), F.lit(False))) \
        .where("there <> before")
    return effective.withColumn("valid_to", F.lead("changed_at").over(in_order)).where("there") \
        .select("item_id", *CATALOG_VALUES, F.col("changed_at").alias("valid_from"), "valid_to")


def lines_with_catalog_when_ordered(lines: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct line of a known order with the catalog entry that applied when the order was placed.

    Periods of an item do not overlap, so a line meets one entry at most; without any, ``in_catalog`` is false.
    """
    placed = lines.select(F.col("id").alias("line_id"), "order_id", "item_id", "total_items_price").distinct() \
        .join(orders.select(F.col("id").alias("order_id"), F.col("created_at").alias("ordered_at")), "order_id")
    entry = history.withColumnRenamed("item_id", "entry_id")
    applies = (F.col("item_id") == F.col("entry_id")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("ordered_at"))) \
        & (F.col("valid_to").isNull() | (F.col("ordered_at") < F.col("valid_to")))
    return placed.join(entry, applies, "left").select("line_id", "order_id", "ordered_at", "item_id", "total_items_price",
                                                      F.col("entry_id").isNotNull().alias("in_catalog"), *CATALOG_VALUES)


def order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Reported statuses of each known order with the period in which each applied: (order_id, status, valid_from, valid_to).

    Of updates at the same instant the one with the largest id counts. Neighbouring reports of one status
    form one period; the last period has no end.
    """
    reports = updates.select("order_id", "updated_at", "update_id", normalized("new_status").alias("status")) \
        .groupBy("order_id", "updated_at").agg(F.max_by("status", "update_id").alias("status")) \
        .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    in_order = Window.partitionBy("order_id").orderBy("updated_at")
    changed = reports.withColumn("before", F.lag("status").over(in_order)).where("before is null or before <> status")
    return changed.select("order_id", "status", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_order).alias("valid_to"))
