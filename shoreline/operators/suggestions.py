"""Items to suggest to members, learned from what all members order (matrix factorisation).

Members and items get a short vector each, fitted so that their products are high where a member orders an
item. The vectors come from Spark's alternating least squares, which takes whole numbers for ids, so both
sides are numbered first, without passing them through one task.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.session import new_work_dir

NUMBERING_GROUPS = 1024

# Members are compared with items in groups of about this many, with so many items at once. Each
# layer of items is about eight times as large as the one before.
MEMBERS_TOGETHER = 2000
ITEMS_AT_ONCE = 1024
FIRST_LAYER = 4096

COMPARED = pa.schema({"member_no": pa.int32(), "features": pa.list_(pa.float32()), "own": pa.list_(pa.int32()),
                      "found": pa.list_(pa.int32()), "scores": pa.list_(pa.float32()), "done": pa.bool_()})


def item_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """(member_id, item_id, nb_orders) for the given orders, which hold ``order_id`` and ``member_id``."""
    lines = order_lines.select("order_id", "item_id").where("order_id IS NOT NULL AND item_id IS NOT NULL").distinct()
    return orders.select("order_id", "member_id").join(lines, "order_id").groupBy("member_id", "item_id").agg(F.count("*").alias("nb_orders"))


def numbers_of(rows: DataFrame, key: str, number: str) -> DataFrame:
    """A whole number for each distinct key, the same in every run: groups of keys are numbered in turn, each counting in steps."""
    group = F.pmod(F.xxhash64(key), F.lit(NUMBERING_GROUPS))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    return rows.select(key).distinct().withColumn("_group", group) \
        .select(key, (F.col("_group") + place * NUMBERING_GROUPS).cast("int").alias(number))


def fit_suggestions(bought: DataFrame, rank: int = 8, regularisation: float = 1.0, weight: float = 1.0, rounds: int = 10,
                    blocks: int = 32, seed: int = 7) -> ALSModel:
    """Fit the vectors on (member_no, item_no, nb_orders). ``weight`` is how much more an ordered item counts than one never ordered."""
    als = ALS(rank=rank, maxIter=rounds, regParam=regularisation, alpha=weight, implicitPrefs=True, userCol="member_no", itemCol="item_no",
              ratingCol="nb_orders", numUserBlocks=blocks, numItemBlocks=blocks, seed=seed, coldStartStrategy="drop")
    return als.fit(bought)


def _improved(members: pa.Table, items: pa.Table, k: int, longest_left: float) -> pa.Table:
    """The members with their k best new items so far, after they were compared with ``items``.

    A product of two vectors is at most the product of their lengths. So items are taken from the longest vector on, and a
    member is done once no vector left is long enough to beat the last of its k items.
    """
    count = members.num_rows
    wanted, offered = [np.asarray(t["features"].combine_chunks().flatten(), "f4").reshape(t.num_rows, -1) for t in (members, items)]
    numbers, lengths = items["item_no"].to_numpy(), np.linalg.norm(offered, axis=1)
    order = np.lexsort((numbers, -lengths))
    numbers, lengths, offered = numbers[order], lengths[order], offered[order]
    reach = np.linalg.norm(wanted, axis=1) * (1 + 1e-5)
    scores = np.asarray(members["scores"].combine_chunks().flatten(), "f4").reshape(count, k).copy()
    found = np.asarray(members["found"].combine_chunks().flatten(), "i4").reshape(count, k).copy()
    own = members["own"].combine_chunks()
    own_row, own_item = np.repeat(np.arange(count), np.diff(own.offsets.to_numpy())), own.flatten().to_numpy()
    by_number = np.argsort(numbers)
    place = by_number[np.minimum(np.searchsorted(numbers, own_item, sorter=by_number), len(numbers) - 1)]
    here = numbers[place] == own_item
    by_place = np.argsort(place[here], kind="stable")
    own_row, place = own_row[here][by_place], place[here][by_place]
    open_rows, row_of = np.arange(count), np.full(count, -1)
    for start in range(0, len(numbers), ITEMS_AT_ONCE):
        end = min(start + ITEMS_AT_ONCE, len(numbers))
        products = wanted[open_rows] @ offered[start:end].T
        row_of[:] = -1
        row_of[open_rows] = np.arange(len(open_rows))
        owned = slice(*np.searchsorted(place, [start, end]))
        rows, columns = row_of[own_row[owned]], place[owned] - start
        products[rows[rows >= 0], columns[rows >= 0]] = -np.inf
        better = products.max(axis=1) > scores[open_rows].min(axis=1)
        changed = open_rows[better]
        both = np.hstack([scores[changed], products[better]])
        names = np.hstack([found[changed], np.broadcast_to(numbers[start:end], (len(changed), end - start))])
        best = np.argpartition(-both, k - 1, axis=1)[:, :k]
        scores[changed], found[changed] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        left = lengths[end] if end < len(numbers) else longest_left
        open_rows = open_rows[scores[open_rows].min(axis=1) < reach[open_rows] * left]
        if not len(open_rows):
            break
    done = np.ones(count, bool)
    done[open_rows] = False
    offsets = pa.array(np.arange(count + 1, dtype="i4") * k)
    return members.select(["member_no", "features", "own"]).append_column("found", pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))) \
        .append_column("scores", pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))).append_column("done", pa.array(done))


def suggest(model: ALSModel, bought: DataFrame, k: int = 10) -> DataFrame:
    """(member_no, rank, item_no, score): the k best items that the member has not ordered, or all that are left.

    Items are offered in layers, from the longest vectors to the shortest. Only members for whom a later layer
    can still hold a better item go on to it, so few are compared with all items, and the result is the same.
    """
    spark = bought.sparkSession
    folder = new_work_dir(spark, "suggestion-layers")
    items = model.itemFactors.select(F.col("id").alias("item_no"), "features",
                                     F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)).alias("length"))
    nb_items, shares = items.count(), []
    while nb_items > FIRST_LAYER * 8 ** len(shares):
        shares.append(1 - FIRST_LAYER * 8 ** len(shares) / nb_items)
    bounds = [*(items.agg(F.percentile_approx("length", shares, 10_000)).first()[0] if shares else []), None]
    left = bought.groupBy("member_no").agg(F.collect_set("item_no").alias("own")) \
        .join(model.userFactors.withColumnRenamed("id", "member_no"), "member_no") \
        .select("member_no", "features", "own", F.array_repeat(F.lit(-1), k).alias("found"),
                F.array_repeat(F.lit(float("-inf")).cast("float"), k).alias("scores"))
    layers, above = [], None
    for number, bound in enumerate(bounds):
        groups = left.count() // MEMBERS_TOGETHER + 1
        layer = items.where((F.lit(True) if bound is None else F.col("length") > bound) & (F.lit(True) if above is None else F.col("length") <= above))
        offered = layer.select("item_no", "features", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("together"))
        asked = left.withColumn("together", F.pmod(F.xxhash64("member_no"), F.lit(groups)).cast("int"))
        path = os.path.join(folder, str(number))
        _compared(asked, offered, k, bound or 0.0).write.parquet(path)
        layers.append(spark.read.parquet(path).where("done" if bound is not None else "true"))
        left, above = spark.read.parquet(path).where("not done").drop("done"), bound
    best = F.array_sort(F.filter(F.arrays_zip("scores", "found"), lambda s: s["scores"] > float("-inf")),
                        lambda a, b: F.when(a["scores"] != b["scores"], F.signum(b["scores"] - a["scores"])).otherwise(a["found"] - b["found"]).cast("int"))
    return reduce(DataFrame.unionAll, layers).select("member_no", F.posexplode(best).alias("place", "s")) \
        .select("member_no", (F.col("place") + 1).alias("rank"), F.col("s.found").alias("item_no"), F.col("s.scores").cast("double").alias("score"))


def _compared(members: DataFrame, items: DataFrame, k: int, longest_left: float) -> DataFrame:
    def improve(asked: pa.Table, offered: pa.Table) -> pa.Table:
        if not asked.num_rows or not offered.num_rows:
            compared = asked.append_column("done", pa.array(np.zeros(asked.num_rows, bool)))
        else:
            compared = _improved(asked, offered, k, longest_left)
        return compared.select(COMPARED.names).cast(COMPARED)

    return members.groupBy("together").cogroup(items.groupBy("together")).applyInArrow(
        improve, "member_no int, features array<float>, own array<int>, found array<int>, scores array<float>, done boolean")


def suggestion_quality(suggested: DataFrame, learned: DataFrame, later: DataFrame, k: int = 10) -> DataFrame:
    """How many members later order a suggested item, against suggesting the most ordered items to everyone.

    All inputs hold ``member_id`` and ``item_id``; ``learned`` and ``later`` are the items ordered before and after the
    suggestions. One row: (nb_members, suggested_share, popular_share) over members with suggestions who later order an item new to
    them. An item is among the k most ordered ones that are new to a member if its place, less the member's own items before it, is at most k.
    """
    new = later.select("member_id", "item_id").distinct().join(learned, ["member_id", "item_id"], "left_anti") \
        .join(suggested.select("member_id").distinct(), "member_id", "left_semi")
    places = learned.groupBy("item_id").agg(F.sum("nb_orders").alias("nb_orders")) \
        .select("item_id", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("nb_orders"), "item_id")).alias("place"))
    both = learned.select("member_id", "item_id", F.lit(1).alias("own")).unionAll(new.select("member_id", "item_id", F.lit(0).alias("own")))
    own_before = F.sum("own").over(Window.partitionBy("member_id").orderBy("place"))
    popular = both.join(places, "item_id").withColumn("own_before", own_before).where("own = 0") \
        .select("member_id", "item_id", (F.col("place") - F.col("own_before") <= k).alias("popular"))
    hits = new.join(popular, ["member_id", "item_id"], "left") \
        .join(suggested.select("member_id", "item_id", F.lit(True).alias("suggested")), ["member_id", "item_id"], "left") \
        .groupBy("member_id").agg(*[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(c) for c in ("suggested", "popular")])
    return hits.agg(F.count("*").alias("nb_members"), F.avg("suggested").alias("suggested_share"), F.avg("popular").alias("popular_share"))
