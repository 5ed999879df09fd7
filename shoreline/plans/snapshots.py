"""New snapshots of orders, catalog and members, written to new locations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoreline.operators import history as H
from shoreline.operators import sales as S
from shoreline.operators import snapshots as N
from shoreline.session import new_work_dir
from shoreline.sources.tables import read_table


def write_snapshot(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh location and return the stored snapshot.

    The location is new for every run, so the table being read is never
    overwritten and the stored copy cuts the lineage for later readers.
    """
    path = os.path.join(out_dir or new_work_dir(spark, "snapshots"), name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def complete_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders snapshot with every order reported completed by a team marked completed."""
    orders = read_table(spark, tables_dir, "shop_orders")
    updates = read_table(spark, tables_dir, "order_updates")
    snap = N.complete_orders(orders, N.completion_times(updates))
    return write_snapshot(spark, snap, "shop_orders", out_dir)


def late_completion_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion updates that arrived after a later-dated completion of the same order."""
    return N.late_completion_updates(read_table(spark, tables_dir, "order_updates"))


def apply_catalog_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog snapshot after the sales team's additions and removals."""
    items = read_table(spark, tables_dir, "catalog_items")
    changes = read_table(spark, tables_dir, "catalog_changes")
    return write_snapshot(spark, N.apply_catalog_changes(items, changes), "catalog_items", out_dir)


def lines_orphaned_by_catalog_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose catalog item the changes remove."""
    items = read_table(spark, tables_dir, "catalog_items")
    changes = read_table(spark, tables_dir, "catalog_changes")
    lines = read_table(spark, tables_dir, "order_lines")
    return N.lines_orphaned_by_removal(items, N.apply_catalog_changes(items, changes), lines)


def latest_member_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per member id from re-exported rows."""
    return N.latest_member_records(read_table(spark, tables_dir, "members"))


def mask_member_data(spark: SparkSession, tables_dir: str, salt: str = "analytics") -> DataFrame:
    """Analyst-safe members: pseudonymous key, email domain, birth year, status, audit times."""
    return N.mask_member_data(read_table(spark, tables_dir, "members"), salt)


def sales_with_catalog_when_ordered(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines with the catalog entry that applied when they were ordered; also writes the catalog's history."""
    items, changes, orders, lines = (read_table(spark, tables_dir, t) for t in ("catalog_items", "catalog_changes", "shop_orders", "order_lines"))
    history = write_snapshot(spark, H.catalog_history(items, changes), "catalog_history", out_dir)
    return H.lines_with_catalog_when_ordered(lines, orders, history)


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses reported for each order, with the period in which each applied."""
    return H.order_status_history(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_updates"))


# ------------------------------------------------------------ check SQL

COMPLETED_ORDERS_SQL = """WITH done AS (
  SELECT order_id, max(updated_at) AS completed_at FROM order_updates
  WHERE lower(trim(new_status, ' ')) = 'completed' GROUP BY order_id)
SELECT o.id, o.member_id, o.created_at,
       CASE WHEN d.completed_at IS NOT NULL THEN d.completed_at ELSE o.updated_at END AS updated_at,
       CASE WHEN d.completed_at IS NOT NULL THEN 'completed' ELSE o.status END AS status
FROM shop_orders o LEFT JOIN done d ON d.order_id = o.id"""

# Catalog replay, stated directly: walk each item's changes in order with a
# recursive query that carries the item's state from change to change.
CATALOG_AFTER_CHANGES_SQL = """WITH RECURSIVE ev AS (
  SELECT DISTINCT change_id, lower(trim(action, ' ')) AS action, item_id, item_name, manufacture_name, cost,
         weight_kg, changed_at
  FROM catalog_changes WHERE lower(trim(action, ' ')) IN ('add', 'remove')),
seq AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at, change_id) AS n FROM ev),
start AS (
  SELECT DISTINCT s.item_id, c.id IS NOT NULL AS present, c.item_name, c.manufacture_name, c.cost, c.weight_kg,
         c.created_at, c.updated_at
  FROM seq s LEFT JOIN catalog_items c ON c.id = s.item_id),
walk AS (
  SELECT item_id, 0 AS n, present, item_name, manufacture_name, cost, weight_kg, created_at, updated_at FROM start
  UNION ALL
  SELECT w.item_id, s.n,
         CASE WHEN s.action = 'add' THEN true ELSE false END,
         CASE WHEN s.action = 'add' AND NOT w.present THEN s.item_name ELSE w.item_name END,
         CASE WHEN s.action = 'add' AND NOT w.present THEN s.manufacture_name ELSE w.manufacture_name END,
         CASE WHEN s.action = 'add' AND NOT w.present THEN coalesce(s.cost, 0) ELSE w.cost END,
         CASE WHEN s.action = 'add' AND NOT w.present THEN coalesce(s.weight_kg, 0) ELSE w.weight_kg END,
         CASE WHEN s.action = 'add' AND NOT w.present THEN s.changed_at ELSE w.created_at END,
         CASE WHEN s.action = 'add' AND NOT w.present THEN s.changed_at ELSE w.updated_at END
  FROM walk w JOIN seq s ON s.item_id = w.item_id AND s.n = w.n + 1),
final AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC) = 1)
SELECT id, item_name, manufacture_name, cost, weight_kg, created_at, updated_at
FROM catalog_items WHERE id NOT IN (SELECT item_id FROM final)
UNION ALL
SELECT item_id, item_name, manufacture_name, CAST(cost AS DECIMAL(18,2)), CAST(weight_kg AS DECIMAL(18,3)),
       created_at, updated_at
FROM final WHERE present"""

LINES_ORPHANED_BY_REMOVAL_SQL = f"""WITH after AS ({CATALOG_AFTER_CHANGES_SQL})
SELECT DISTINCT id AS line_id, item_id, order_id FROM order_lines
WHERE item_id IN (SELECT id FROM catalog_items) AND item_id NOT IN (SELECT id FROM after)"""

LATEST_MEMBER_RECORDS_SQL = """SELECT DISTINCT id, first_name, last_name, email, mobile, date_of_birth, approved,
       created_at, updated_at
FROM members QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_at DESC,
     CASE WHEN approved THEN 2 WHEN NOT approved THEN 1 ELSE 0 END DESC) = 1"""

MASKED_MEMBERS_SQL = """SELECT sha256('analytics' || id) AS member_key,
       CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', -1)) END AS email_domain,
       CAST(year(date_of_birth AT TIME ZONE 'UTC') AS INTEGER) AS birth_year, approved, created_at, updated_at
FROM members"""

LATE_COMPLETION_UPDATES_SQL = """WITH counted AS (
  SELECT DISTINCT update_id, order_id, updated_at, received_at, team FROM order_updates
  WHERE lower(trim(new_status, ' ')) = 'completed'),
seen AS (
  SELECT *, max(updated_at) OVER (PARTITION BY order_id ORDER BY received_at, update_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_applied
  FROM counted)
SELECT update_id, order_id, team, updated_at, received_at, latest_applied FROM seen
WHERE updated_at < latest_applied"""

# The catalog at each line's time, stated directly: of the changes up to then, the last one tells whether the item was
# there, and the first addition after the last removal gives its values.
SALES_WITH_CATALOG_SQL = """WITH l AS (
  SELECT DISTINCT l.id AS line_id, l.order_id, o.created_at AS ordered_at, l.item_id, l.total_items_price
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id),
ev AS (SELECT DISTINCT change_id, lower(trim(action, ' ')) AS action, item_id, item_name, manufacture_name, coalesce(cost, 0) AS cost,
       coalesce(weight_kg, 0) AS weight_kg, changed_at FROM catalog_changes WHERE lower(trim(action, ' ')) IN ('add', 'remove')),
e AS (SELECT l.line_id, ev.*, (ev.changed_at, ev.change_id) AS k FROM l JOIN ev ON ev.item_id = l.item_id AND ev.changed_at <= l.ordered_at),
r AS (SELECT line_id, max(k) FILTER (action = 'remove') AS removed, arg_max(action, k) AS last FROM e GROUP BY line_id),
a AS (SELECT line_id, arg_min({'n': item_name, 'm': manufacture_name, 'c': cost, 'w': weight_kg}, k) AS v
      FROM e JOIN r USING (line_id) WHERE action = 'add' AND (removed IS NULL OR k > removed) GROUP BY line_id)
SELECT l.*, c.id IS NOT NULL AND removed IS NULL OR coalesce(last = 'add', false) AS in_catalog,
       CASE WHEN c.id IS NOT NULL AND removed IS NULL THEN c.item_name ELSE v.n END AS item_name,
       CASE WHEN c.id IS NOT NULL AND removed IS NULL THEN c.manufacture_name ELSE v.m END AS manufacture_name,
       CAST(CASE WHEN c.id IS NOT NULL AND removed IS NULL THEN c.cost ELSE v.c END AS DECIMAL(18,2)) AS cost,
       CAST(CASE WHEN c.id IS NOT NULL AND removed IS NULL THEN c.weight_kg ELSE v.w END AS DECIMAL(18,3)) AS weight_kg
FROM l LEFT JOIN catalog_items c ON c.id = l.item_id LEFT JOIN r USING (line_id) LEFT JOIN a USING (line_id)"""

ORDER_STATUS_HISTORY_SQL = """WITH u AS (
  SELECT order_id, updated_at, arg_max(lower(trim(new_status, ' ')), update_id) AS status
  FROM order_updates WHERE order_id IN (SELECT id FROM shop_orders) GROUP BY 1, 2),
numbered AS (SELECT *, count(*) FILTER (status IS DISTINCT FROM before) OVER (PARTITION BY order_id ORDER BY updated_at) AS period
  FROM (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) AS before FROM u)),
periods AS (SELECT order_id, period, any_value(status) AS status, min(updated_at) AS valid_from FROM numbered GROUP BY 1, 2)
SELECT order_id, status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY period) AS valid_to FROM periods"""
