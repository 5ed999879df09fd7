"""Sales queries: joins of orders, lines and members; spending and item popularity.

Order lines may arrive as exact copies sharing an ``id``; every job counts a
line once. Copies are collapsed map-side before any shuffle, and per-order
sums are merged map-side too, so neither a large group of copies nor one
very large order lands whole on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.operators.snapshots import member_key, utc_date


def distinct_lines_by_order(order_lines: DataFrame, *cols: str) -> DataFrame:
    """Lines with a known order, one per line id.

    Copies are identical rows sharing ``id``, so a ``distinct`` over the
    kept columns removes them; it is planned as a map-side dedupe before the
    shuffle, so even a group of copies holding a large share of all lines
    is collapsed within each task before anything moves.
    """
    keep = ["order_id", "id", *[c for c in cols if c not in ("order_id", "id")]]
    return order_lines.select(*keep).where(F.col("order_id").isNotNull()).distinct()


def line_prices_by_order(order_lines: DataFrame) -> DataFrame:
    """Per order: summed price of its distinct lines (NULL prices skipped)."""
    return distinct_lines_by_order(order_lines, "total_items_price").groupBy("order_id") \
        .agg(F.sum("total_items_price").alias("total_price"))


def line_totals_by_order(order_lines: DataFrame) -> DataFrame:
    """Per order: distinct lines, summed weight and summed price (NULL prices skipped)."""
    lines = distinct_lines_by_order(order_lines, "total_items_price", "total_items_weight")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("nb_lines"),
        F.sum("total_items_weight").alias("total_weight"),
        F.sum("total_items_price").alias("total_price"),
    )


def known_member_ids(members: DataFrame) -> DataFrame:
    return members.select(F.col("id").alias("member_id")).where(F.col("member_id").isNotNull()).distinct()


def orders_with_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order with each of its distinct lines; orders without lines keep one NULL row."""
    lines = distinct_lines_by_order(order_lines, "item_id", "total_items_price", "total_items_weight")
    o = orders.select(F.col("id").alias("order_id"), "member_id", "status", "created_at")
    return o.join(lines, "order_id", "left").select(
        "order_id", "member_id", "status", "created_at", F.col("id").alias("line_id"), "item_id", "total_items_price",
        "total_items_weight")


def orders_of_members(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Orders whose member exists; a member id counts once however often it is exported."""
    o = orders.select(F.col("id").alias("order_id"), "member_id", "status", "created_at")
    return o.join(known_member_ids(members), "member_id", "left_semi") \
            .select("order_id", "member_id", "status", "created_at")


def member_spending(orders: DataFrame, order_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Sum of line prices per member over all orders of known members.

    Lines are first summed per order (one shuffle by order id, partial sums
    before it), so the join to orders is one-to-one and a member holding a
    large share of all orders is reduced map-side before the shuffle by
    member id. A member whose orders have no priced line gets NULL.
    """
    per_order = line_prices_by_order(order_lines)
    o = orders.select(F.col("id").alias("order_id"), "member_id").where(F.col("member_id").isNotNull())
    spent = (o.join(per_order, "order_id", "left")
             .groupBy("member_id").agg(F.sum("total_price").cast("decimal(28,2)").alias("spending")))
    return spent.join(known_member_ids(members), "member_id", "left_semi")


def top_spenders(spending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest spenders, NULL spending first, ties by member id."""
    return spending.orderBy(F.desc_nulls_first("spending"), F.asc("member_id")).limit(k)


def item_order_counts(order_lines: DataFrame) -> DataFrame:
    """Distinct non-NULL orders per item; a NULL item is its own row.

    The distinct count is planned as an aggregation on (item, order) first,
    so the hot item's lines spread over many tasks before the per-item count.
    """
    return order_lines.groupBy("item_id").agg(F.count_distinct("order_id").alias("nb_orders"))


def approx_item_order_counts(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per item, merged map-side."""
    return order_lines.groupBy("item_id").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("nb_orders_estimate"))


def top_items(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` items in the most orders, ties by item id with NULL last."""
    return counts.orderBy(F.desc("nb_orders"), F.asc_nulls_last("item_id")).limit(k)


def order_shipping_totals(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per order: number of distinct lines, total weight and total price (NULL when none)."""
    totals = line_totals_by_order(order_lines)
    o = orders.select(F.col("id").alias("order_id"))
    return (o.join(totals, "order_id", "left")
            .select("order_id", F.coalesce("nb_lines", F.lit(0)).cast("long").alias("nb_lines"),
                    "total_weight", "total_price"))


def latest_approval(members: DataFrame) -> DataFrame:
    """Each member id's ``approved`` from its newest row; on a tie true beats false beats NULL."""
    rank = F.when(F.col("approved"), 2).when(~F.col("approved"), 1).otherwise(0)
    best = members.select("id", F.struct(F.col("updated_at"), rank.alias("r"), F.col("approved")).alias("s")) \
        .groupBy("id").agg(F.max("s").alias("s"))
    return best.select(F.col("id").alias("member_id"), F.col("s.approved").alias("approved"))


def sales_by_member_status(members: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Members, their orders and revenue, grouped by current approval status."""
    status = latest_approval(members.where(F.col("id").isNotNull()))
    per_order = line_prices_by_order(order_lines)
    o = orders.select(F.col("id").alias("order_id"), "member_id").where(F.col("member_id").isNotNull())
    per_member = (o.join(per_order, "order_id", "left")
                  .groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("nb_orders"), F.sum("total_price").alias("revenue")))
    joined = status.join(per_member, "member_id", "left")
    return joined.groupBy("approved").agg(
        F.count(F.lit(1)).alias("nb_members"),
        F.coalesce(F.sum("nb_orders"), F.lit(0)).cast("long").alias("nb_orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def line_orders(order_lines: DataFrame) -> DataFrame:
    """Distinct (item_id, order_id) of lines that have both."""
    return order_lines.select("item_id", "order_id").where("item_id is not null and order_id is not null").distinct()


def items_bought_together(order_lines: DataFrame) -> DataFrame:
    """For each pair of items that share an order, the number of orders with both.

    The join on the order makes every pair of an order once, since each pair is part of the result; a
    very large order is split by adaptive execution, and counts merge map-side.
    """
    one = line_orders(order_lines)
    other = one.select("order_id", F.col("item_id").alias("item_b"))
    return one.withColumnRenamed("item_id", "item_a").join(other, "order_id").where("item_a < item_b") \
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("nb_orders"))


def catalog_items_last_ordered(items: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each catalog item with the time of its latest order and its number of orders."""
    placed = orders.select(F.col("id").alias("order_id"), F.col("created_at").alias("ordered_at"))
    sold = line_orders(order_lines).join(placed, "order_id").groupBy("item_id").agg(
        F.max("ordered_at").alias("last_ordered_at"), F.count(F.lit(1)).alias("nb_orders"))
    return items.select(F.col("id").alias("item_id"), "item_name", "created_at").join(sold, "item_id", "left") \
        .select("item_id", "item_name", "created_at", "last_ordered_at",
                F.coalesce("nb_orders", F.lit(0)).cast("long").alias("nb_orders"))


def monthly_manufacturer_sales(items: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, revenue and weight per UTC month of the order and manufacturer of the item.

    Lines without a known item or manufacturer share the NULL group. Sums per order come first, so that
    orders are counted without a distinct over a manufacturer's whole month.
    """
    lines = distinct_lines_by_order(order_lines, "item_id", "total_items_price", "total_items_weight")
    placed = orders.select(F.col("id").alias("order_id"), F.trunc(utc_date("created_at"), "month").alias("month"))
    makers = items.select(F.col("id").alias("item_id"), "manufacture_name")
    per_order = lines.join(placed, "order_id").join(makers, "item_id", "left") \
        .groupBy("month", "manufacture_name", "order_id") \
        .agg(F.sum("total_items_price").alias("price"), F.sum("total_items_weight").alias("weight"))
    return per_order.groupBy("month", "manufacture_name").agg(
        F.count(F.lit(1)).alias("nb_orders"), F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.sum("weight").cast("decimal(28,3)").alias("total_weight"))


def sales_facts(members: DataFrame, items: DataFrame, orders: DataFrame, order_lines: DataFrame,
                salt: str = "analytics") -> DataFrame:
    """Every line of a known order with its order, item and member status, without personal data.

    Members appear by the pseudonymous key that masked member data carries for the same ``salt``.
    """
    lines = distinct_lines_by_order(order_lines, "item_id", "total_items_price", "total_items_weight") \
        .withColumnRenamed("id", "line_id")
    approval = latest_approval(members.where("id is not null"))
    placed = orders.select(F.col("id").alias("order_id"), utc_date("created_at").alias("order_date"), "status", "member_id") \
        .join(approval, "member_id", "left").withColumn("member_key", member_key("member_id", salt))
    names = items.select(F.col("id").alias("item_id"), "item_name", "manufacture_name")
    return lines.join(placed, "order_id").join(names, "item_id", "left").select(
        "line_id", "order_id", "order_date", "status", "member_key", "approved", "item_id", "item_name",
        "manufacture_name", "total_items_price", "total_items_weight")
