"""Near-duplicate groups by similarity sketches, banding and exact verification.

Each document is a set of word shingles. Its sketch has one coordinate per bin.
In each round every shingle is thrown into a hashed bin, and a bin keeps the
least hash of the first round that reached it; should bins stay empty after as
many rounds as there are bins, one last round gives each its least hash. So every
coordinate fills, after few rounds for all but tiny sets, and the share of equal
coordinates stays close to the Jaccard similarity.

Bands of coordinates propose candidates, which are confirmed on the full
shingle sets. Large groups are not expanded into pairs:

1. Documents with the same shingle set form one class.
2. In each band bucket, documents are compared with a common leader, and linked
   documents are joined into components.
3. Documents whose buckets still hold several components are searched for the
   remaining links between components. With the shingles of each set in one common
   order, two similar sets share a shingle among their first few. Shingles known
   to one component only come first in that order, so the many variants of one text
   that differ by their own words do not meet at all, and no link is lost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import WORD, as_binary, release_memory, saved

ROWS_PER_BAND = 6
# Chance that bands miss a pair of documents at the similarity threshold.
MISS_CHANCE = 1e-6
LEADER_ROUNDS = 2

_WORD = re.compile(WORD.encode())
_CACHED_WORDS = 1 << 16
# Documents whose sets a task holds at once.
_ROWS_AT_ONCE = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at ``percent`` similarity is missed with ``MISS_CHANCE`` at most."""
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-(percent / 100) ** ROWS_PER_BAND))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingles(text: bytes, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words has none. ``known`` keeps the hashes
    of words between the texts of a task.
    """
    words = _WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    if len(known) > _CACHED_WORDS:
        known.clear()
    try:
        hashes = np.array([known[w] for w in words], np.uint64)
    except KeyError:
        known.update((w, xxhash.xxh3_64_intdigest(w)) for w in set(words))
        hashes = np.array([known[w] for w in words], np.uint64)
    width = min(width, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mix(out + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(out)


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Similarity sketch of a non-empty set of hashes: ``size`` coordinates, all filled."""
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, min(size, math.ceil(1.5 * size * math.log(size) / len(elements))))
    for first in range(0, size, step):
        rounds = np.arange(first, min(first + step, size), dtype=np.uint64)[:, None]
        thrown = _mix(elements[None, :] + (rounds + np.uint64(1)) * _MULTIPLIER)
        bins = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        # Earlier rounds win: the round's number leads the value.
        values = (rounds << np.uint64(48)) | (_mix(thrown) >> np.uint64(16))
        np.minimum.at(out, bins.ravel(), values.ravel())
        empty = np.flatnonzero(out == np.iinfo(np.uint64).max)
        if not len(empty):
            return out
    last = (empty.astype(np.uint64) + np.uint64(size + 1)) * _MULTIPLIER
    out[empty] = [np.uint64(size) << np.uint64(48) | _mix(elements + seed).min() >> np.uint64(16) for seed in last]
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ``ROWS_PER_BAND`` coordinates; bands never share keys."""
    rows = coordinates.reshape(-1, ROWS_PER_BAND)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(ROWS_PER_BAND):
        keys = _mix(keys * _MULTIPLIER + rows[:, i])
    return keys.view(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of (id, text) rows, a few documents at a time."""
    known: dict[bytes, int] = {}
    for batch in batches:
        release_memory()
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            rows = batch.slice(start, _ROWS_AT_ONCE)
            yield rows.column(0), [shingles(t.as_py(), width, known) for t in rows.column(1)]
    known.clear()
    release_memory()


def _sketched(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """(id, n_shingles, set_key, bands): what is needed to propose candidates, without the sets."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _shingle_sets(batches, width):
            keys = [band_keys(sketch(s, bands * ROWS_PER_BAND)) if len(s) else None for s in found]
            yield pa.RecordBatch.from_arrays([ids, pa.array(map(len, found), pa.int64()), pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) for s in found]),
                                              pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])

    return docs.select("id", "text").mapInArrow(compute, "id long, n_shingles long, set_key string, bands array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets reach the similarity."""
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    shared = joined.select("a", "b", F.size(F.array_intersect("left", "right")).cast("long").alias("shared"),
                           (F.size("left") + F.size("right")).cast("long").alias("total"))
    return shared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each node: (id, component).

    Each round hangs components onto the smallest neighbouring component and
    then follows the chains, so long chains shrink quickly. Every round is
    saved to the shared folder.
    """
    state = nodes.select("id", F.col("id").alias("component"))
    links = saved(edges.select("a", "b"), "links")
    while True:
        labels = state.select("id", "component")
        across = links.join(labels.select(F.col("id").alias("a"), F.col("component").alias("x")), "a") \
            .join(labels.select(F.col("id").alias("b"), F.col("component").alias("y")), "b") \
            .where("x <> y").select(F.greatest("x", "y").alias("root"), F.least("x", "y").alias("below"))
        moves = saved(across.groupBy("root").agg(F.min("below").alias("below")), "component-moves")
        if moves.isEmpty():
            return state
        # A root that moves onto another moving root follows it at once.
        onward = moves.select(F.col("root").alias("below"), F.col("below").alias("next"))
        moves = moves.join(onward, "below", "left").select("root", F.coalesce("next", "below").alias("below"))
        state = saved(state.join(moves, state.component == moves.root, "left")
                      .select("id", F.coalesce("below", "component").alias("component")), "components")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """One row per document with the smallest id of its near-duplicate group.

    Documents are linked when their ``width``-word shingle sets have a Jaccard
    similarity of ``percent`` or more. Returns (id, n_shingles, component_id, kept);
    the document with the smallest id of a group is kept. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows that repeat an id
    count as one document with all their links; a null id forms its own group.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), as_binary(text).alias("text"))
    sketches = saved(_sketched(rows, width, bands_for(percent)), "sketches")
    # Equal sets: one representative, whatever their number.
    classes = saved(sketches.where("n_shingles > 0 and id is not null").groupBy("set_key")
                    .agg(F.min("id").alias("representative")), "shingle-classes")
    members = sketches.where("id is not null").join(classes, "set_key", "left") \
        .select("id", F.coalesce("representative", "id").alias("representative"))
    keyed = sketches.join(classes, (sketches.set_key == classes.set_key) & (sketches.id == classes.representative),
                          "left_semi").select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = saved(keyed.join(shared, "band", "left_semi"), "band-buckets")
    similar = saved(_links_of(buckets, rows, width, percent), "similar-sets")
    # Repeated ids may carry different sets, so their classes are joined through the id as well.
    same = members.where("id <> representative").select(F.col("representative").alias("a"), F.col("id").alias("b"))
    groups = components(members.select("id").distinct(), same.unionByName(similar).distinct())
    return sketches.join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def _links_of(buckets: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links that connect all similar documents of the buckets."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], ["id", "shingles"])

    nodes = saved(buckets.select("id").distinct(), "candidates")
    sets = saved(rows.join(nodes, "id", "left_semi").mapInArrow(full_sets, "id long, shingles array<long>")
                 .groupBy("id").agg(F.max("shingles").alias("shingles")), "candidate-sets")
    groups, links = nodes.select("id", F.col("id").alias("component")), nodes.sparkSession.createDataFrame([], "a long, b long")
    for turn in range(LEADER_ROUNDS + 1):
        placed = buckets.join(groups, "id")
        split = saved(placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min_by(
            F.struct("id", "n_shingles", "component"), F.xxhash64("id", F.lit(turn))).alias("leader"))
            .where("low <> high").select("band", "leader"), "split-bands")
        if split.isEmpty():
            break
        if turn < LEADER_ROUNDS:
            # Sets whose sizes differ too much cannot be similar.
            pairs = placed.join(split, "band").where("component <> leader.component") \
                .where(F.least("n_shingles", "leader.n_shingles") * 100 >= F.greatest("n_shingles", "leader.n_shingles") * percent) \
                .select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct()
        else:
            open_ids = placed.join(split, "band", "left_semi").select("id", "component").distinct()
            pairs = _pairs_across(sets.join(open_ids, "id"), percent)
        found = saved(_linked(pairs, sets, percent), "confirmed-links")
        links = links.unionByName(found)
        if turn < LEADER_ROUNDS:
            groups = components(nodes, links)
    return links


def _pairs_across(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) from different components that may reach the similarity.

    ``sets`` has (id, shingles, component). Two sets of m and n shingles need an
    overlap of o = percent * (m + n) / (100 + percent), so the first m - o + 1 shingles of one and the
    first n - o + 1 of the other have one in common, in whatever order all sets share.
    """
    rows = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # Counted for each component first, so a shingle that very many components share needs no list of them.
    known = rows.groupBy("shingle", "component").agg(F.count("*").alias("sets")).groupBy("shingle").agg(
        F.sum("sets").alias("sets"), F.count("*").alias("components"), F.max_by("component", F.struct("sets", "component")).alias("main")) \
        .where("components > 1").select("shingle", "sets", "main")
    own = Window.partitionBy("id")
    ranked = rows.join(known, "shingle").select(
        "*", (F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "shingle"))).alias("place"))
    first = saved(ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1), "first-shingles")
    a = first.where("component <> main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "component", "n", "place")])
    overlap = F.ceil((F.col("n_a") + F.col("n")) * percent / (100 + percent))
    return a.join(first, "shingle").where("component_a <> component and (component = main or id_a < id)") \
        .where((F.col("place_a") <= F.col("n_a") - overlap + 1) & (F.col("place") <= F.col("n") - overlap + 1)) \
        .select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct()
