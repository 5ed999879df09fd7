"""Suggests to each member items that they have not ordered yet."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import suggestions as G
from shoreline.operators.snapshots import utc_instant
from shoreline.plans.sales import orders_of_members
from shoreline.plans.snapshots import write_snapshot
from shoreline.session import new_work_dir
from shoreline.sources.tables import read_table

LEARN_UNTIL = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)


def suggest_items_to_members(spark: SparkSession, tables_dir: str, until: dt.datetime = LEARN_UNTIL, k: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """Learn from the orders placed before ``until`` and suggest k new items to each of their members.

    ``out_dir`` gets the fitted ``model``, the numbers of members and items in it, the ``suggestions``, and their
    ``quality``: the shares of members who later ordered a suggested item, and one of the most ordered items.
    """
    out_dir = out_dir or new_work_dir(spark, "suggestions")
    orders, lines = orders_of_members(spark, tables_dir), read_table(spark, tables_dir, "order_lines")
    learned = write_snapshot(spark, G.item_orders(orders.where(F.col("created_at") < utc_instant(until)), lines), "item_orders", out_dir)
    members = write_snapshot(spark, G.numbers_of(learned, "member_id", "member_no"), "member_numbers", out_dir)
    items = write_snapshot(spark, G.numbers_of(learned, "item_id", "item_no"), "item_numbers", out_dir)
    bought = write_snapshot(spark, learned.join(members, "member_id").join(items, "item_id").select("member_no", "item_no", "nb_orders"), "numbered_orders", out_dir)
    if bought.isEmpty():
        return learned.select("member_id", F.lit(1).alias("rank"), "item_id", F.lit(0.0).alias("score"))
    G.fit_suggestions(bought).save(os.path.join(out_dir, "model"))
    model = ALSModel.load(os.path.join(out_dir, "model"))  # read back, its vectors lie in parts of a useful size
    found = G.suggest(model, bought, k).join(members, "member_no").join(items, "item_no").select("member_id", "rank", "item_id", "score")
    suggested = write_snapshot(spark, found, "suggestions", out_dir)
    later = G.item_orders(orders.where(F.col("created_at") >= utc_instant(until)), lines)
    write_snapshot(spark, G.suggestion_quality(suggested, learned, later, k), "quality", out_dir)
    return suggested
