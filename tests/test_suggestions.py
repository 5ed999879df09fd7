import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from shoreline.operators import suggestions as G
from shoreline.plans.suggestions import suggest_items_to_members


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_members_get_new_items_best_first(spark, request, which, scratch):
    out = os.path.join(scratch, "out")
    rows = suggest_items_to_members(spark, request.getfixturevalue(which), k=10, out_dir=out).collect()
    own, items = defaultdict(set), set()
    for r in spark.read.parquet(os.path.join(out, "item_orders")).collect():
        own[r["member_id"]].add(r["item_id"])
        items.add(r["item_id"])
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[r["member_id"]].append(r)
    assert set(got) == {m for m in own if own[m] != items}
    for member, found in got.items():
        assert [r["rank"] for r in found] == list(range(1, 1 + min(10, len(items - own[member]))))
        assert len({r["item_id"] for r in found} - own[member]) == len(found)
        assert all(a["score"] >= b["score"] for a, b in zip(found, found[1:]))
    assert ALSModel.load(os.path.join(out, "model")).rank > 0
    quality = spark.read.parquet(os.path.join(out, "quality")).first()
    assert quality["suggested_share"] >= quality["popular_share"] / 2


def test_layers_find_the_best_of_all_items_without_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(G, "FIRST_LAYER", 40)
    random.seed(3)
    # Made-up orders: some items are ordered far more often than others.
    orders = {(m, int(600 * random.random() ** 4)) for m in range(300) for _ in range(8)} | {(0, i) for i in range(595)}
    bought = spark.createDataFrame([(m, i, 1) for m, i in sorted(orders)], "member_no int, item_no int, nb_orders long").cache()
    model = G.fit_suggestions(bought, rounds=3, blocks=2)
    asked = []
    compared = G._compared
    monkeypatch.setattr(G, "_compared", lambda members, *rest: asked.append(members.count()) or compared(members, *rest))
    got = defaultdict(list)
    for r in G.suggest(model, bought, k=5).orderBy("member_no", "rank").collect():
        got[r["member_no"]].append(r["score"])
    items, members = [{r["id"]: np.array(r["features"]) for r in f.collect()} for f in (model.itemFactors, model.userFactors)]
    for m, vector in members.items():
        best = sorted((float(vector @ v) for i, v in items.items() if (m, i) not in orders), reverse=True)[:5]
        assert got[m] == pytest.approx(best, abs=1e-5)
    assert asked[0] == 300 and asked[-1] < 150


def test_quality_compares_with_the_most_ordered_new_items(spark):
    # In order of popularity: w, x, y, z.
    learned = spark.createDataFrame([("a", "w", 9), ("b", "x", 5), ("b", "y", 4), ("c", "z", 1)], "member_id string, item_id string, nb_orders long")
    later = spark.createDataFrame([("a", "w"), ("a", "x"), ("b", "z"), ("c", "x"), ("d", "w")], "member_id string, item_id string")
    suggested = spark.createDataFrame([("a", "y"), ("b", "z"), ("c", "w")], "member_id string, item_id string")
    # The most ordered new item is x for a, and w for b and c.
    row = G.suggestion_quality(suggested, learned, later, k=1).first()
    assert (row["nb_members"], round(row["suggested_share"], 3), round(row["popular_share"], 3)) == (3, 0.333, 0.333)


def test_numbers_are_unique_and_small(spark):
    numbers = [r["n"] for r in G.numbers_of(spark.range(20000).selectExpr("cast(id % 10000 as string) AS k"), "k", "n").collect()]
    assert len(set(numbers)) == len(numbers) == 10000
    assert 0 <= min(numbers) and max(numbers) < 40 * G.NUMBERING_GROUPS
