"""Items that members buy together in larger sets, by frequent-pattern growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.operators.sales import line_orders


def frequent_item_sets(order_lines: DataFrame, least_orders: int = 5, one_in: int = 2000, least_items: int = 3) -> DataFrame:
    """Sets of ``least_items`` items or more that are together in many orders: (items, nb_orders), with exact counts.

    A set is listed if at least ``least_orders`` orders and one in ``one_in`` of all orders hold all of its items, which stand in
    ascending order. Orders are dealt to tasks by the items that they share, so no task sees all of them.
    """
    baskets = line_orders(order_lines).groupBy("order_id").agg(F.collect_set("item_id").alias("items")).select("items").persist()
    try:
        total = baskets.count()
        least = max(least_orders, -(-total // one_in))
        # Half an order less keeps rounding from asking for one more.
        model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(baskets)
        return model.freqItemsets.where(F.size("items") >= least_items).where(F.col("freq") >= least) \
            .select(F.sort_array("items").alias("items"), F.col("freq").alias("nb_orders"))
    finally:
        baskets.unpersist()
