"""Sales queries over ``members``, ``shop_orders`` and ``order_lines``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import activity as V
from shoreline.operators import baskets as B
from shoreline.operators import sales as S
from shoreline.operators.snapshots import utc_instant
from shoreline.plans.snapshots import write_snapshot
from shoreline.session import new_work_dir
from shoreline.sources.tables import read_if_exists, read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def member_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total line prices of every known member with orders."""
    members, orders, lines = _tables(spark, tables_dir, "members", "shop_orders", "order_lines")
    return S.member_spending(orders, lines, members)


def top_spending_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest spenders, NULL spending first, ties by member id."""
    return S.top_spenders(member_spending(spark, tables_dir), 10)


def item_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per item of the line table."""
    (lines,) = _tables(spark, tables_dir, "order_lines")
    return S.item_order_counts(lines)


def top_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three items in the most orders."""
    return S.top_items(item_order_counts(spark, tables_dir), 3)


def approx_item_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per item, for dashboards over very large line tables."""
    (lines,) = _tables(spark, tables_dir, "order_lines")
    return S.approx_item_order_counts(lines)


def orders_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its distinct lines, orders without lines kept."""
    orders, lines = _tables(spark, tables_dir, "shop_orders", "order_lines")
    return S.orders_with_lines(orders, lines)


def orders_of_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose member exists."""
    orders, members = _tables(spark, tables_dir, "shop_orders", "members")
    return S.orders_of_members(orders, members)


def order_shipping_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, total weight and total price of each order, for logistics."""
    orders, lines = _tables(spark, tables_dir, "shop_orders", "order_lines")
    return S.order_shipping_totals(orders, lines)


def sales_by_member_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, orders and revenue per current approval status."""
    members, orders, lines = _tables(spark, tables_dir, "members", "shop_orders", "order_lines")
    return S.sales_by_member_status(members, orders, lines)


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that contain both items, for every pair of items bought together."""
    (lines,) = _tables(spark, tables_dir, "order_lines")
    return S.items_bought_together(lines)


def catalog_items_last_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each catalog item was last ordered, to find items that the catalog can do without."""
    return S.catalog_items_last_ordered(*_tables(spark, tables_dir, "catalog_items", "shop_orders", "order_lines"))


def monthly_manufacturer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and weight sold per month and manufacturer."""
    return S.monthly_manufacturer_sales(*_tables(spark, tables_dir, "catalog_items", "shop_orders", "order_lines"))


def build_sales_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the analysts' dataset of order lines, with members behind pseudonymous keys, and return it."""
    facts = S.sales_facts(*_tables(spark, tables_dir, "members", "catalog_items", "shop_orders", "order_lines"))
    return write_snapshot(spark, facts, "sales_facts", out_dir)


def member_order_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members of each first month order again in the months after it."""
    return V.order_retention(orders_of_members(spark, tables_dir))


def active_members_by_span(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Estimated members who ordered in any span of months, from the monthly summaries in ``store``.

    Only orders from the last summarised month on are read, and their summaries are added to the store as one file. A month
    that is summarised again, because it was not over or because a run was repeated, keeps the right estimate.
    """
    store = os.path.join(store or new_work_dir(spark, "active-members"), "month_summaries")
    orders, stored = orders_of_members(spark, tables_dir), read_if_exists(spark, store)
    last = stored.agg(F.max("month")).first()[0] if stored is not None else None
    if last is not None:
        orders = orders.where(F.col("created_at") >= utc_instant(last.isoformat()))
    V.month_summaries(orders).repartition(1).write.mode("append").parquet(store)
    return V.active_by_span(spark.read.parquet(store))


def frequent_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more items that are often bought together."""
    return B.frequent_item_sets(read_table(spark, tables_dir, "order_lines"))


# ------------------------------------------------------------ check SQL
# DuckDB statements over views named after the tables.

_LINES_CTE = """lines AS (SELECT DISTINCT id, order_id, item_id, total_items_price, total_items_weight
                FROM order_lines WHERE order_id IS NOT NULL)"""

MEMBER_SPENDING_SQL = f"""WITH {_LINES_CTE},
o AS (SELECT id, member_id FROM shop_orders WHERE member_id IN (SELECT id FROM members))
SELECT o.member_id, CAST(sum(l.total_items_price) AS DECIMAL(28,2)) AS spending
FROM o LEFT JOIN lines l ON l.order_id = o.id
GROUP BY o.member_id"""

TOP_SPENDING_MEMBERS_SQL = f"""{MEMBER_SPENDING_SQL}
ORDER BY spending DESC NULLS FIRST, member_id ASC LIMIT 10"""

ITEM_ORDER_COUNTS_SQL = """SELECT item_id, count(DISTINCT order_id) AS nb_orders
FROM order_lines GROUP BY item_id"""

TOP_FREQUENT_ITEMS_SQL = f"""{ITEM_ORDER_COUNTS_SQL}
ORDER BY nb_orders DESC, item_id ASC NULLS LAST LIMIT 3"""

ORDERS_WITH_LINES_SQL = f"""WITH {_LINES_CTE}
SELECT o.id AS order_id, o.member_id, o.status, o.created_at, l.id AS line_id, l.item_id,
       l.total_items_price, l.total_items_weight
FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.id"""

ORDERS_OF_MEMBERS_SQL = """SELECT id AS order_id, member_id, status, created_at
FROM shop_orders WHERE member_id IN (SELECT id FROM members)"""

ORDER_SHIPPING_TOTALS_SQL = f"""WITH {_LINES_CTE}
SELECT o.id AS order_id, count(l.id) AS nb_lines,
       CAST(sum(l.total_items_weight) AS DECIMAL(28,3)) AS total_weight,
       CAST(sum(l.total_items_price) AS DECIMAL(28,2)) AS total_price
FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.id
GROUP BY o.id"""

SALES_BY_MEMBER_STATUS_SQL = f"""WITH {_LINES_CTE},
ranked AS (
  SELECT id, approved, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC,
         CASE WHEN approved THEN 2 WHEN NOT approved THEN 1 ELSE 0 END DESC) AS rn
  FROM members WHERE id IS NOT NULL),
status AS (SELECT id, approved FROM ranked WHERE rn = 1),
per_order AS (SELECT order_id, sum(total_items_price) AS price FROM lines GROUP BY order_id),
per_member AS (
  SELECT o.member_id, count(*) AS nb_orders, sum(p.price) AS revenue
  FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.id
  WHERE o.member_id IS NOT NULL GROUP BY o.member_id)
SELECT s.approved, count(*) AS nb_members, CAST(coalesce(sum(m.nb_orders), 0) AS BIGINT) AS nb_orders,
       CAST(sum(m.revenue) AS DECIMAL(28,2)) AS revenue
FROM status s LEFT JOIN per_member m ON m.member_id = s.id
GROUP BY s.approved"""

ITEMS_BOUGHT_TOGETHER_SQL = """SELECT a.item_id AS item_a, b.item_id AS item_b, count(DISTINCT a.order_id) AS nb_orders
FROM order_lines a JOIN order_lines b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2"""

CATALOG_ITEMS_LAST_ORDERED_SQL = """SELECT c.id AS item_id, any_value(c.item_name) AS item_name,
       any_value(c.created_at) AS created_at, max(o.created_at) AS last_ordered_at, count(DISTINCT o.id) AS nb_orders
FROM catalog_items c LEFT JOIN order_lines l ON l.item_id = c.id LEFT JOIN shop_orders o ON o.id = l.order_id
GROUP BY c.id"""

MONTHLY_MANUFACTURER_SALES_SQL = f"""WITH {_LINES_CTE}
SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month, c.manufacture_name,
       count(DISTINCT o.id) AS nb_orders, CAST(sum(l.total_items_price) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(l.total_items_weight) AS DECIMAL(28,3)) AS total_weight
FROM lines l JOIN shop_orders o ON o.id = l.order_id LEFT JOIN catalog_items c ON c.id = l.item_id
GROUP BY 1, 2"""

SALES_FACTS_SQL = f"""WITH {_LINES_CTE},
status AS (
  SELECT id, approved FROM members QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC,
         CASE WHEN approved THEN 2 WHEN NOT approved THEN 1 ELSE 0 END DESC) = 1)
SELECT l.id AS line_id, o.id AS order_id, CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS order_date, o.status,
       sha256('analytics' || o.member_id) AS member_key, s.approved, l.item_id, c.item_name, c.manufacture_name,
       l.total_items_price, l.total_items_weight
FROM lines l JOIN shop_orders o ON o.id = l.order_id LEFT JOIN catalog_items c ON c.id = l.item_id
LEFT JOIN status s ON s.id = o.member_id"""

MEMBER_ORDER_RETENTION_SQL = """WITH m AS (
  SELECT DISTINCT member_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM shop_orders WHERE member_id IN (SELECT id FROM members)),
f AS (SELECT member_id, min(month) AS first_month FROM m GROUP BY 1),
latest AS (SELECT max(month) AS month FROM m),
grid AS (SELECT first_month, count(*) AS nb_members, unnest(range(0, 1 + date_diff('month', first_month, (SELECT month FROM latest)))) AS later
         FROM f GROUP BY first_month)
SELECT g.first_month, CAST(g.later AS INTEGER) AS months_later, g.nb_members,
       (SELECT count(*) FROM f JOIN m USING (member_id) WHERE f.first_month = g.first_month
        AND date_diff('month', f.first_month, m.month) = g.later) AS nb_active
FROM grid g"""

ACTIVE_MEMBERS_BY_SPAN_SQL = """WITH m AS (
  SELECT DISTINCT member_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM shop_orders WHERE member_id IN (SELECT id FROM members)),
months AS (SELECT DISTINCT month FROM m)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT member_id) AS nb_members
FROM months a JOIN months b ON a.month <= b.month JOIN m ON m.month BETWEEN a.month AND b.month
GROUP BY 1, 2"""
