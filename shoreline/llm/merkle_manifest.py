"""A Merkle manifest of a table: one root that vouches for every row, and a proof for each row.

Each row is a leaf, the SHA-256 of its framed fields. The leaves of a group
(say, of a source) form a tree in key order: every ``FANOUT`` neighbours become
their hash until one digest remains, the group's subroot. The subroots form a tree of
the same kind, whose top is the root.

A tree is worked on in superblocks of ``block`` neighbours, a power of ``FANOUT``:

* upwards, each superblock is reduced to its top, and the tops are the next, much shorter row of nodes;
* downwards, each superblock meets the siblings that lie outside it (a cogroup). From these and its own
  nodes a task derives the proofs of its leaves and folds each leaf up to the root.

So no task holds more than one superblock, whatever the size of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import saved

FANOUT = 3
BLOCK = FANOUT ** 6

_DIGEST = 64  # characters of a SHA-256 digest as hex text
_PATH = "places array<int>, others array<string>, subroot string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as ``<UTF-8 bytes>:<value>`` or ``-`` for null, so no two rows share a text."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(f) for f in fields]), 256)


def reduced(nodes: list[str], tree_size: int, block: int) -> list[list[str]]:
    """A superblock's nodes, level by level, up to its top.

    A tree that ends inside its only superblock stops at its own top; in a larger tree
    a short last run goes on upwards, even if it holds one node.
    """
    levels = [nodes]
    while block > 1 and tree_size > 1:
        nodes = [digest("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        tree_size, block = -(-tree_size // FANOUT), block // FANOUT
        levels.append(nodes)
    return levels


def fold(leaf: str, places: Sequence[int], others: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings; ``places`` tells where the leaf's branch stands among them."""
    for place, siblings in zip(places, others, strict=True):
        at = place * _DIGEST
        leaf = digest(siblings[:at] + leaf + siblings[at:])
    return leaf


def _siblings(levels: list[list[str]], index: int) -> tuple[list[int], list[str]]:
    places, others = [], []
    for nodes in levels[:-1]:
        start = index - index % FANOUT
        places.append(index - start)
        others.append("".join(nodes[start:index] + nodes[index + 1:start + FANOUT]))
        index //= FANOUT
    return places, others


def _numbered(nodes: DataFrame, order: list[str], block: int, name: str) -> DataFrame:
    """Nodes with their ``position`` in their tree, its ``size`` and their ``block``.

    Sorted by range over many tasks; what each task holds of a tree is counted to place its rows.
    """
    rows = saved(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("at", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return _blocks(rows.join(runs, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")), block)


def _blocks(nodes: DataFrame, block: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {block}"))


def _tops(nodes: DataFrame, block: int) -> DataFrame:
    """The top of every superblock, as nodes of the row above."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position", ignore_index=True)
        size = int(rows["size"].iloc[0])
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "position": rows["block"].iloc[:1],
                             "size": -(-size // block), "digest": reduced(list(rows["digest"]), size, block)[-1]})

    return nodes.select("tree", "block", "position", "size", "digest").groupBy("tree", "block") \
        .applyInPandas(top, "tree string, position long, size long, digest string")


def _rows_of_nodes(nodes: DataFrame, block: int) -> list[DataFrame]:
    """The nodes and the rows of tops above them; each tree's last row is its top alone."""
    rows = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        rows.append(_blocks(saved(_tops(rows[-1], block), "manifest-tops"), block))
        size = -(-size // block)
    return rows


def _paths(nodes: DataFrame, outer: DataFrame, block: int) -> DataFrame:
    """Each node with its siblings up to the root: those in its superblock, then those of the superblock's top."""
    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position", ignore_index=True), above.iloc[0]
        levels = reduced(list(rows["digest"]), int(rows["size"].iloc[0]), block)
        inner = [_siblings(levels, i) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "position": rows["position"],
                             "places": [[*places, *above["places"]] for places, _ in inner],
                             "others": [[*others, *above["others"]] for _, others in inner],
                             "subroot": above["subroot"], "root": above["root"]})

    return nodes.select("tree", "block", "position", "size", "digest").groupBy("tree", "block") \
        .cogroup(outer.groupBy("tree", "position")).applyInPandas(join, f"tree string, position long, {_PATH}")


def _audited(leaves: DataFrame, outer: DataFrame, block: int) -> DataFrame:
    """Digest of each leaf's proof, and the root to which its received digest folds."""
    def audit(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position", ignore_index=True), above.iloc[0]
        levels = reduced(list(rows["digest"]), int(rows["size"].iloc[0]), block)
        proofs, roots = [], []
        for index, received in enumerate(rows["received"]):
            places, others = _siblings(levels, index)
            places, others = [*places, *above["places"]], [*others, *above["others"]]
            proofs.append(digest("".join(others)))
            roots.append(fold(received, places, others))
        return pd.DataFrame({"id": rows["id"], "position": rows["position"], "leaf": rows["digest"], "subroot": above["subroot"],
                             "root": above["root"], "proof_sha256": proofs, "folded_root": roots})

    return leaves.select("id", "tree", "block", "position", "size", "digest", "received").groupBy("tree", "block") \
        .cogroup(outer.groupBy("tree", "position")).applyInPandas(
            audit, "id string, position long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def audit_rows(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group: str = "source",
               received: Mapping[str, Column] | None = None, block: int = BLOCK) -> DataFrame:
    """Build the manifest of a table and check a received copy of each row against it.

    ``received`` gives the fields that differ in the received copy, as expressions over ``docs``; by default
    the rows are checked against themselves. Groups stand in byte order, null first; so do ids inside a group.

    Returns one row for each row: (id, position in its group, leaf, subroot, root, proof_sha256, folded_root,
    verified). ``proof_sha256`` is the digest of the leaf's siblings, joined from the leaf's level to the root.
    ``folded_root`` follows from the received row and these siblings, and ``verified`` tells whether it is the root.
    Rows that repeat an id are ordered by their leaf. A table of one row is its own root. An empty table gives no rows.
    """
    copy = [(received or {}).get(f, F.col(f)) for f in fields]
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    # The row number tells equal rows apart, so that many of them spread over tasks too.
    leaves = saved(docs.select(F.col(id_col).alias("id"), tree.alias("tree"), row_digest([F.col(f) for f in fields]).alias("digest"),
                               row_digest(copy).alias("received"), F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    rows = _rows_of_nodes(_numbered(leaves, ["id", "digest", "row"], block, "manifest-order"), block)
    tops = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = _numbered(tops, ["group"], block, "manifest-groups")
    above = _rows_of_nodes(groups, block)
    # Downwards from the root, which has no siblings.
    outer = above.pop().select("tree", "position", F.array().cast("array<int>").alias("places"),
                               F.array().cast("array<string>").alias("others"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(above):
        outer = _paths(nodes, outer, block)
    outer = saved(groups.select("position", "group", "digest").join(outer, "position").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "places", "others", F.col("digest").alias("subroot"), "root"),
        "manifest-group-paths")
    # These are the paths of the last row of nodes, the tops; each row takes its outer siblings from the row above it.
    for nodes in reversed(rows[1:-1]):
        outer = _paths(nodes, outer, block)
    id_type = docs.schema[id_col].dataType
    # Ids travel as text: pandas would round large ones beside a null.
    checked = _audited(rows[0].withColumn("id", F.col("id").cast("string")), outer, block)
    return checked.select(F.col("id").cast(id_type).alias(id_col), "position", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
