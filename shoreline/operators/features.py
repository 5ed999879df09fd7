"""Car records as model inputs: feature selection, sorted one-hot indicators,
sorted label indices and an exact, repeatable stratified split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL = "buying"
FEATURES = ("maint", "doors", "lug_boot", "safety", "class")
DROPPED = ("persons",)
KEY = "eval_id"
SPLIT_SEED = 2023
TEST_SHARE = 0.3


def select_features(df: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES,
                    key: str = KEY) -> DataFrame:
    """Key, the label (as ``label``) and the model features; everything else is dropped."""
    return df.select(key, F.col(label).alias("label"), *features)


def feature_indexer(features: Sequence[str] = FEATURES) -> StringIndexer:
    """One indexer for all features, fitted in a single pass; categories sorted by text, unknown ones refused."""
    return StringIndexer(inputCols=list(features), outputCols=[f"{f}__idx" for f in features],
                         stringOrderType="alphabetAsc", handleInvalid="error")


def label_indexer(label: str = LABEL, out: str = "label_index") -> StringIndexer:
    """Labels to indices in sorted order (high 0, low 1, med 2, vhigh 3 for price bands)."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="alphabetAsc", handleInvalid="error")


def one_hot_stages(features: Sequence[str] = FEATURES, out: str = "features") -> list:
    """Indexers, a one-hot encoder keeping every category, and the assembler."""
    idx = feature_indexer(features)
    enc = OneHotEncoder(inputCols=[f"{f}__idx" for f in features], outputCols=[f"{f}__vec" for f in features],
                        dropLast=False, handleInvalid="error")
    asm = VectorAssembler(inputCols=[f"{f}__vec" for f in features], outputCol=out)
    return [idx, enc, asm]


def feature_categories(model) -> list[list[str]]:
    """Sorted categories per feature, from a fitted encoding pipeline (its first stage is the indexer)."""
    return [list(c) for c in model.stages[0].labelsArray]


def indicator_names(categories: Sequence[Sequence[str]], features: Sequence[str] = FEATURES) -> list[str]:
    """``feature_category`` names in the order of the assembled vector."""
    return [f"{f}_{label}" for f, cats in zip(features, categories) for label in cats]


def one_hot_long(df: DataFrame, features: Sequence[str] = FEATURES, key: str = KEY) -> DataFrame:
    """One row per input row and indicator: (key, indicator, 1.0 or 0.0).

    Categories are fitted with ``StringIndexer`` (a distributed count of
    distinct values); the vector is exploded by position and named from the
    fitted categories, so no join is needed.
    """
    model = Pipeline(stages=one_hot_stages(features)).fit(df)
    names = indicator_names(feature_categories(model), features)
    encoded = model.transform(df).select(key, F.posexplode(vector_to_array("features")).alias("pos", "value"))
    name_at = F.array(*[F.lit(n) for n in names])
    return encoded.select(key, F.get(name_at, F.col("pos")).alias("indicator"), "value")


def encode_labels(df: DataFrame, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Key, label and its sorted index as a double."""
    model = label_indexer(label).fit(df)
    return model.transform(df.select(key, label)).select(key, label, "label_index")


def _order_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def stratum_ranks(df: DataFrame, by: str, key: str = KEY, seed: int = SPLIT_SEED,
                  prefix_bits: int = 10) -> DataFrame:
    """Adds ``rank``, a repeatable pseudo-random 1-based position of each row within its stratum.

    The order is (hash of seed and key, key). Rows are counted per stratum
    and hash prefix, the counts become offsets, and rows are ranked within
    their prefix only, so a large stratum is spread over ``2**prefix_bits``
    groups instead of being sorted on one task.
    """
    h = _order_hash(key, seed)
    with_h = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - prefix_bits))
    counts = with_h.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    local = Window.partitionBy(by, "_b").orderBy("_h", key)
    ranked = with_h.join(offsets, [by, "_b"]).withColumn("rank", F.col("_off") + F.row_number().over(local))
    return ranked.drop("_h", "_b", "_off")


def split_quotas(label_counts: dict[str, int], test_share: float = TEST_SHARE) -> dict[str, int]:
    """Test rows per label: ``ceil(share * n)`` shared by largest remainder, ties to label order."""
    n = sum(label_counts.values())
    total = math.ceil(test_share * n - 1e-9)
    labels = sorted(label_counts)
    base = {c: (total * label_counts[c]) // n for c in labels}
    rema = {c: (total * label_counts[c]) % n for c in labels}
    left = total - sum(base.values())
    for c in sorted(labels, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = LABEL, key: str = KEY, test_share: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-label test counts.

    Only the per-label row counts reach the driver (one number per label).
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = split_quotas(counts, test_share)
    quota_map = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = stratum_ranks(df, label, key, seed)
    is_test = F.col("rank") <= F.element_at(quota_map, F.col(label))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("rank")


def stratified_folds(df: DataFrame, label: str = LABEL, key: str = KEY, folds: int = 3,
                     seed: int = SPLIT_SEED, out: str = "fold") -> DataFrame:
    """Adds an integer fold number, dealing each label's rows round-robin in hash order."""
    ranked = stratum_ranks(df, label, key, seed + 1)
    return ranked.withColumn(out, ((F.col("rank") - 1) % folds).cast("int")).drop("rank")
