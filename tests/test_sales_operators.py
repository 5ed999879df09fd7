"""Sales and constraint operators on small made-up tables with planted edge cases."""

import datetime as dt
import decimal
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoreline.operators import baskets
from shoreline.operators import constraints as K
from shoreline.operators import sales as S
from shoreline.operators import snapshots as N
from shoreline.plans import constraints as KP

D = decimal.Decimal
T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

ORDERS = "id string, member_id string, created_at timestamp, updated_at timestamp, status string"
LINES = "id string, item_id string, order_id string, total_items_price decimal(18,2), total_items_weight decimal(18,3)"


def test_spending_null_first_and_absent_members(spark):
    members = spark.createDataFrame([("m1",), ("m2",), ("m3",), ("m1",)], "id string")
    orders = spark.createDataFrame([("o1", "m1", T0, T0, "paid"), ("o2", "m1", T0, T0, None),
                                    ("o3", "m2", T0, T0, "paid"), ("o4", None, T0, T0, "paid"),
                                    ("o5", "ghost", T0, T0, "paid")], ORDERS)
    lines = spark.createDataFrame([("l1", "x", "o1", D("10.00"), D("1")), ("l1", "x", "o1", D("10.00"), D("1")),
                                   ("l2", "y", "o2", D("5.00"), D("1")), ("l3", "y", "o2", None, D("1")),
                                   ("l4", "y", "o4", D("7.00"), D("1")), ("l5", "y", "zz", D("9.00"), D("1"))],
                                  LINES)
    spend = S.member_spending(orders, lines, members)
    top = [tuple(r) for r in S.top_spenders(spend, 10).collect()]
    assert top == [("m2", None), ("m1", D("15.00"))]


def test_frequent_items_count_orders_not_lines(spark):
    lines = spark.createDataFrame([("a", "x", "o1", D("1"), D("1")), ("b", "x", "o1", D("1"), D("1")),
                                   ("c", "y", "o1", D("1"), D("1")), ("d", "y", "o2", D("1"), D("1")),
                                   ("e", None, "o3", D("1"), D("1")), ("f", "z", None, D("1"), D("1"))], LINES)
    counts = {r[0]: r[1] for r in S.item_order_counts(lines).collect()}
    assert counts == {"x": 1, "y": 2, None: 1, "z": 0}
    assert [tuple(r) for r in S.top_items(S.item_order_counts(lines), 3).collect()] == \
        [("y", 2), ("x", 1), (None, 1)]


def test_shipping_totals_and_orders_without_lines(spark):
    orders = spark.createDataFrame([("o1", "m", T0, T0, "paid"), ("o2", "m", T0, T0, "paid")], ORDERS)
    lines = spark.createDataFrame([("l1", "x", "o1", D("2.50"), D("1.250")), ("l1", "x", "o1", D("2.50"), D("1.250")),
                                   ("l2", "x", "o1", None, D("0.750"))], LINES)
    got = {r[0]: tuple(r[1:]) for r in S.order_shipping_totals(orders, lines).collect()}
    assert got == {"o1": (2, D("2.000"), D("2.50")), "o2": (0, None, None)}
    owl = S.orders_with_lines(orders, lines)
    assert owl.count() == 3 and owl.where(F.col("line_id").isNull()).count() == 1


def test_conform_defaults_and_keys(spark):
    raw = spark.createDataFrame([("shiny lamp", "5.5")], "item_name string, cost string")
    typed = K.conform_table(K.apply_defaults(K.assign_surrogate_keys(raw), "catalog_items"), "catalog_items")
    row = typed.first()
    assert typed.columns == [f.name for f in K.SALES_SCHEMAS["catalog_items"].fields]
    assert len(row["id"]) == 36 and row["cost"] == D("5.50") and row["weight_kg"] == D("0.000")
    assert row["created_at"] is not None and row["manufacture_name"] is None
    # a NULL in a present column is not replaced by the default
    with_null = spark.createDataFrame([("x", None)], "id string, approved boolean")
    assert K.apply_defaults(with_null, "members").first()["approved"] is None
    assert K.apply_defaults(spark.createDataFrame([("x",)], "id string"), "members").first()["approved"] is True


def test_catalog_changes_replay(spark):
    items = spark.createDataFrame([("i1", "one", "M", D("1.00"), D("1.000"), T0, T0),
                                   ("i2", "two", "M", D("2.00"), None, T0, T0)],
                                  "id string, item_name string, manufacture_name string, cost decimal(18,2), "
                                  "weight_kg decimal(18,3), created_at timestamp, updated_at timestamp")
    t = [T0 + dt.timedelta(days=d) for d in range(6)]
    changes = spark.createDataFrame([
        (1, " ADD", "i1", "again", None, D("9.00"), None, t[1]),      # present: no change
        (2, "remove", "i2", None, None, None, None, t[1]),            # removed
        (3, "add", "i3", "three", "N", None, None, t[2]),             # added, cost 0
        (4, "remove", "i3", None, None, None, None, t[3]),
        (5, "add", "i3", "three b", "N", D("3.00"), D("3.000"), t[4]),  # re-added with new values
        (6, "add", "i3", "three c", "N", D("4.00"), D("4.000"), t[5]),  # ignored: present
        (7, "remove", "i9", None, None, None, None, t[1]),            # unknown: nothing
        (8, "rename", "i1", "x", None, None, None, t[1]),             # not an action
        (2, "remove", "i2", None, None, None, None, t[1]),            # repeated row
    ], "change_id long, action string, item_id string, item_name string, manufacture_name string, "
       "cost decimal(18,2), weight_kg decimal(18,3), changed_at timestamp")
    got = {r["id"]: r for r in N.apply_catalog_changes(items, changes).collect()}
    assert sorted(got) == ["i1", "i3"]
    assert got["i1"]["item_name"] == "one" and got["i1"]["cost"] == D("1.00")
    assert got["i3"]["item_name"] == "three b" and got["i3"]["cost"] == D("3.00")
    assert got["i3"]["created_at"] == got["i3"]["updated_at"]


def test_load_sales_snapshot_quarantines_planted_rows(spark, sf001, scratch):
    report = {(r["table_name"], r["outcome"], r["reason"]): r["nb_rows"]
              for r in KP.load_sales_snapshot(spark, sf001, out_dir=scratch).collect()}
    raw_lines = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).distinct().count()
    loaded = report[("order_lines", "loaded", None)]
    refused = spark.read.parquet(os.path.join(scratch, "quarantine", "order_lines")).count()
    assert loaded + refused == raw_lines
    assert any(k[0] == "order_lines" and k[2].startswith("foreign_key") for k in report if k[2])
    assert any(k[0] == "members" and k[2].startswith("duplicate") for k in report if k[2])


def plain_item_sets(lines, least_orders, one_in):
    baskets = {}
    for order, item in lines:
        if order is not None and item is not None:
            baskets.setdefault(order, set()).add(item)
    times = Counter(c for b in baskets.values() for n in range(3, len(b) + 1) for c in itertools.combinations(sorted(b), n))
    return {c: n for c, n in times.items() if n >= least_orders and n * one_in >= len(baskets)}


@pytest.mark.parametrize("one_in", [20, 2000])
def test_item_sets_equal_counting_all_combinations(spark, one_in):
    rng = random.Random(8)
    lines = [(f"o{k}", rng.choice("aaabbcdefé") if rng.random() < 0.97 else None) for k in range(400) for _ in range(rng.randrange(9))]
    lines += [(None, "a")] * 9
    found = baskets.frequent_item_sets(spark.createDataFrame(lines, "order_id string, item_id string").withColumn("id", F.lit("x")), one_in=one_in)
    expected = plain_item_sets(lines, 5, one_in)
    assert {tuple(r["items"]): r["nb_orders"] for r in found.collect()} == expected and len(expected) > 10


def test_item_sets_of_the_tables(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        lines = spark.read.parquet(f"{tables}/order_lines.parquet")
        expected = plain_item_sets([tuple(r) for r in lines.select("order_id", "item_id").collect()], 5, 2000)
        assert {tuple(r["items"]): r["nb_orders"] for r in baskets.frequent_item_sets(lines).collect()} == expected
