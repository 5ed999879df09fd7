"""The manifest of a table against a plain tree built in one place. All rows are made up."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoreline.llm import merkle_manifest as M
from shoreline.llm import queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The top of a row of nodes, and for each node its siblings and places from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            start = i // 3 * 3
            paths[k].append((nodes[start:i], nodes[i + 1:start + 3]))
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def plain_audit(rows, received):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, row_hash(r)))
        trees[name] = (ordered, *climb([row_hash(r) for r in ordered]))
    root, tops = climb([trees[n][1] for n in names])
    out = []
    for name, top in zip(names, tops):
        ordered, subroot, paths = trees[name]
        for row, path in zip(ordered, paths):
            cur = row_hash(received(row))
            for left, right in path + top:
                cur = h(*left, cur, *right)
            out.append((row[0], row_hash(row), subroot, root, h(*[d for pair in path + top for side in pair for d in side]), cur, cur == root))
    return sorted(out, key=str)


def audited(df):
    return sorted((tuple(r) for r in df.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()), key=str)


def upper_odd(row):
    return (*row[:4], row[4].upper()) if row[0] and row[0] % 2 and row[4] else row


@pytest.mark.parametrize("block", [3, 9, M.BLOCK])
def test_audit_equals_a_plain_tree(spark, block):
    """Small superblocks make trees of several rows, as large tables have."""
    rows = [(i, f"s{i % 2 if i % 7 else i % 5}", None if i % 3 else "en", i, f"text {i}\n") for i in range(120)]
    rows += [(500, None, "é", None, None), (501, "", "", 0, ""), (None, "s0", None, None, "a"), (None, "s0", None, None, "b"),
             (7, "s1", None, 1, "again"), (7, "s1", None, 1, "again"), (2**62 + 1, "é", "x", 1, "😀" * 50_000), (-5, "~", "x", 1, "-")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", F.lit("other")).withColumn("tree", F.lit(1))
    found = M.audit_rows(docs, FIELDS, block=block, received={"text": F.when(F.col("doc_id") % 2 == 1, F.upper("text"))
                                                               .otherwise(F.col("text"))})
    assert audited(found) == plain_audit(rows, upper_odd)
    assert found.where("not verified").count() == 62 and found.where("verified").count() == 66


def test_small_tables(spark):
    one = [(1, None, None, None, None)]
    row = M.audit_rows(spark.createDataFrame(one, SCHEMA), FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h("") and row.verified
    assert M.audit_rows(spark.createDataFrame([], SCHEMA), FIELDS).count() == 0


def test_query_equals_a_plain_tree(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select(*FIELDS).collect()]

    def lossy(row):
        lost = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None
        return (*row[:4], row[4].replace("\n", "")) if lost else row

    assert audited(queries.document_manifest(spark, tiny)) == plain_audit(rows, lossy)
