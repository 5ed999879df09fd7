"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as a stream of words,
repeated as often as its target asks, and cut into blocks of equal length. The
slots of the mix are ordered by a van der Corput sequence over the sources'
cumulative shares, so every stretch of the mix, however short, holds the sources
close to their weights. The r-th slot of a source takes its r-th block.

The work is spread by slot and by block, so a source that holds most of the
corpus is mixed by all tasks alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import saved

BLOCK_WORDS = 256
# Documents of a source are summed in this many hashed parts before the parts are laid end to end.
SHUFFLE_PARTS = 1024
_SLOTS_PER_ROW = 1 << 14
_SLOTS_PER_TASK = 1 << 19


def _with_source(left: DataFrame, right: DataFrame, also: str | None = None, how: str = "inner") -> DataFrame:
    """Join on the source, null included, and on the ``also`` column."""
    match = F.col("source").eqNullSafe(F.col("_source"))
    right = right.withColumnRenamed("source", "_source")
    if also:
        right = right.withColumnRenamed(also, f"_{also}")
        match = match & (F.col(also) == F.col(f"_{also}"))
    return left.join(right, match, how).drop("_source", f"_{also}")


def source_targets(sizes: DataFrame, share: float = 1.5, least_passes: float = 0.0,
                   most_passes: float = 2.0) -> DataFrame:
    """Words that each source gives to a mix of ``share`` times all words.

    ``sizes`` has (source, source_size, weight). Each source first gives ``least_passes`` times its size; the rest is shared by weight. A
    source stops at ``most_passes`` times its size, and what it cannot give is shared
    among the others by weight. Returns (source, source_size, weight, target).
    """
    rows = sizes.select(
        "source", "source_size", F.col("weight").cast("double").alias("weight"),
        (F.col("source_size") * (most_passes - least_passes)).alias("room"))
    everything = Window.partitionBy()
    # Sources fill up in the order of room for each unit of weight.
    order = Window.partitionBy().orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_first())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * (share - least_passes) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    rows = rows.withColumn("left", left).withColumn("full", F.col("left") / F.sum("weight").over(onward)
                                                    * F.col("weight") >= F.col("room"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    shared = F.max(F.when(~F.col("full"), F.col("left"))).over(everything) / open_weight * F.col("weight")
    return rows.select("source", "source_size", "weight", (F.col("source_size") * least_passes + F.when(
        F.col("full"), F.col("room")).otherwise(shared)).alias("target"))


def earlier_slots(slot: np.ndarray, below: np.ndarray, bits: int) -> np.ndarray:
    """How many slots before each ``slot`` have a van der Corput point under ``below``.

    Points are ``bits``-bit numbers: the slot's bits in reverse. The slots before one fall
    into runs of aligned powers of two, whose points are evenly spaced.
    """
    total, reached = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
    for bit in range(bits - 1, -1, -1):
        spacing = 1 << (bits - bit)
        in_run = np.clip(-((reached - below) // spacing), 0, 1 << bit)
        has_run = slot >> bit & 1
        total += np.where(has_run == 1, in_run, 0)
        reached += has_run << (bits - 1 - bit)
    return total


def _slots(sources: DataFrame, n_slots: int) -> DataFrame:
    """(source_no, block, slot): which slot of the mix takes which block of a source."""
    bits = max(1, (n_slots - 1).bit_length())

    @F.pandas_udf("long")
    def block_no(slot: pd.Series, first: pd.Series, past: pd.Series) -> pd.Series:
        at = slot.to_numpy(np.int64)
        return pd.Series(earlier_slots(at, past.to_numpy(np.int64), bits) - earlier_slots(at, first.to_numpy(np.int64), bits))

    runs = sources.where("blocks > 0").select("source_no", "first", (F.col("first") + F.col("blocks")).alias("past")) \
        .select("*", F.explode(F.sequence("first", F.col("past") - 1, F.lit(_SLOTS_PER_ROW))).alias("run")) \
        .repartition(n_slots // _SLOTS_PER_TASK + 1, "source_no", "run")
    points = runs.select("source_no", "first", "past", F.explode(F.sequence(
        "run", F.least(F.col("run") + _SLOTS_PER_ROW, F.col("past")) - 1)).alias("point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("bigint")
    return points.withColumn("slot", slot).select("source_no", block_no("slot", "first", "past").alias("block"), "slot")


def place_documents(docs: DataFrame, id_col: str = "doc_id", source: str = "source", size: str = "size",
                    seed: str = "mix") -> DataFrame:
    """Each document's place in its source's shuffled stream: (id, source, size, start)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"),
                       F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)).alias("order")) \
        .withColumn("part", F.pmod("order", F.lit(SHUFFLE_PARTS)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words")).withColumn("part_start", F.coalesce(F.sum(
        "words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("source", "part").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("offset", F.sum("size").over(within) - F.col("size"))
    return _with_source(placed, parts, "part").select(
        "id", "source", "size", (F.col("part_start") + F.col("offset")).alias("start"))


def mix(placed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: (slot, source, start, pass, first_word, n_words), to be read in the order of ``slot``.

    ``placed`` comes from ``place_documents`` and ``targets`` from ``source_targets``; ``source`` and
    ``start`` name a document's place. A slot takes up to ``block_words`` words, which may come
    from several documents. Every source gives its target exactly, rounded to a word.
    """
    numbered = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    sources = saved(targets.withColumn("goal", F.round("target").cast("long"))
                    .withColumn("blocks", F.ceil(F.col("goal") / block_words))
                    .withColumn("source_no", F.row_number().over(numbered))
                    .withColumn("first", F.sum("blocks").over(numbered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("blocks")),
                    "mix-sources")
    points = sources.agg(F.sum("blocks")).first()[0] or 0
    # Spark cannot foresee how many slots the few sources unfold into, and would broadcast them all.
    slots = _slots(sources, points).hint("merge")
    used = _with_source(placed.where("size > 0"), sources) \
        .select("source", "source_no", "start", "size", "goal", "source_size", F.explode(F.sequence(
            F.lit(0), F.ceil(F.col("goal") / F.col("source_size")))).alias("pass")) \
        .withColumn("from", F.col("pass") * F.col("source_size") + F.col("start")) \
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("goal"))).where("from < to")
    length = F.lit(block_words)
    pieces = used.select("*", F.explode(F.sequence(F.floor(F.col("from") / length), F.floor((F.col("to") - 1) / length))).alias("block")) \
        .withColumn("at", F.greatest("from", F.col("block") * length)) \
        .withColumn("n_words", F.least("to", (F.col("block") + 1) * length) - F.col("at"))
    return pieces.join(slots, ["source_no", "block"]).select(
        "slot", "source", "start", "pass", (F.col("at") - F.col("from")).alias("first_word"), "n_words")


def words_taken(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """``placed`` with the words that the mix takes from each document, repeats counted, and in how many passes."""
    taken = mixed.groupBy("source", "start").agg(F.sum("n_words").alias("taken"), F.max("pass").alias("last_pass"))
    # Documents without words share their start with the next one and take no part.
    return _with_source(placed.where("size > 0"), taken, "start", "left") \
        .unionByName(placed.where("size = 0"), allowMissingColumns=True) \
        .select("id", "source", "size", F.coalesce("taken", F.lit(0)).alias("taken"),
                F.coalesce(F.col("last_pass") + 1, F.lit(0)).cast("int").alias("passes"))


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """``sizes`` with a ``weight``: the given weights in turn for the sources by name, null last."""
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (place % len(weights) + 1).cast("int")))
