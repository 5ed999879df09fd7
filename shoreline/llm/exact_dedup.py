"""Exact deduplication with composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes, taken modulo two primes.
The polynomials of consecutive chunks combine by multiplying each with the
base to the power of the bytes before it, so a huge document is hashed chunk by
chunk, in any order, in bounded memory; ``fingerprint_parts`` does so for
documents that are stored as several rows. Documents with equal fingerprints
are then compared chunk by chunk, so a collision never joins different texts.

Texts count as equal when they are identical after lower-casing A-Z. A null
text counts as empty, so null and empty texts are copies of one another.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import as_binary, release_memory, saved

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_566_083_941)
CHUNK_BYTES = 1 << 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_powers: list[np.ndarray] = []


def _base_powers() -> list[np.ndarray]:
    """base**0, base**1, ... for one chunk and each prime."""
    if not _powers:
        for base, prime in zip(BASES, PRIMES, strict=True):
            row, value = np.empty(CHUNK_BYTES, np.uint64), 1
            for i in range(CHUNK_BYTES):
                row[i], value = value, value * base % prime
            _powers.append(row)
    return _powers


def hash_chunk(chunk: bytes) -> tuple[int, int]:
    """Both polynomials of at most ``CHUNK_BYTES`` bytes, as if they began a text."""
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
    return tuple(int(np.dot(values, row[: len(values)])) % prime
                 for row, prime in zip(_base_powers(), PRIMES, strict=True))


def combine(left: tuple[int, int], right: tuple[int, int], left_bytes: int) -> tuple[int, int]:
    """Polynomials of a text from those of its first ``left_bytes`` bytes and of the rest."""
    return tuple((a + b * pow(base, left_bytes, prime)) % prime
                 for a, b, base, prime in zip(left, right, BASES, PRIMES, strict=True))


def fingerprint(text: bytes) -> tuple[int, int]:
    total = (0, 0)
    for start in range(0, len(text), CHUNK_BYTES):
        total = combine(total, hash_chunk(text[start:start + CHUNK_BYTES]), start)
    return total


def _identify_texts(texts: pa.Array) -> pa.Array:
    release_memory()
    prints, sizes, digests = [], [], []
    for value in texts:
        text = value.as_py().lower()  # bytes.lower() changes A-Z only
        first, second = fingerprint(text)
        prints.append(first << 31 | second)
        sizes.append(len(text))
        digests.append(hashlib.sha256(text).hexdigest())
    return pa.StructArray.from_arrays([pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()),
                                       pa.array(digests, pa.string())], ["fingerprint", "n_bytes", "text_sha256"])


def text_identity(text: str) -> Column:
    """Struct of the fingerprint, byte length and SHA-256 of the lower-cased text."""
    return F.arrow_udf(_identify_texts, "fingerprint bigint, n_bytes bigint, text_sha256 string")(as_binary(text))


def fingerprint_parts(parts: DataFrame, id_col: str, part_no: str, text: str) -> DataFrame:
    """Fingerprints of documents stored as numbered parts, hashed in parallel.

    Equals the fingerprint of the joined text. Returns (id, fingerprint, n_bytes).
    """
    hashed = parts.select(F.col(id_col).alias("id"), F.col(part_no).alias("part"),
                          text_identity(text).alias("t")).select("id", "part", "t.fingerprint", "t.n_bytes")
    return hashed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "fingerprint", "n_bytes")))
                                    .alias("parts")) \
        .select(F.col("id").alias(id_col), F.arrow_udf(_join_parts, "bigint")("parts.fingerprint", "parts.n_bytes").alias("fingerprint"),
                F.aggregate("parts.n_bytes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_bytes"))


def _join_parts(prints: pa.Array, sizes: pa.Array) -> pa.Array:
    out = []
    for row, lengths in zip(prints.to_pylist(), sizes.to_pylist(), strict=True):
        total, before = (0, 0), 0
        for value, length in zip(row, lengths, strict=True):
            total, before = combine(total, (value >> 31, value & PRIMES[0]), before), before + length
        out.append(total[0] << 31 | total[1])
    return pa.array(out, pa.int64())


def _collided(docs: DataFrame, text: str, repeated: DataFrame) -> DataFrame:
    """Fingerprints whose documents differ in some chunk.

    Each partition keeps the least and greatest content of every chunk
    position, so a group of any size is compared without forming pairs.
    """
    key = ["fingerprint", "n_bytes"]
    members = docs.select(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER).cast("binary").alias("bytes"),
                          text_identity(text).alias("t")) \
        .select("bytes", "t.fingerprint", "t.n_bytes").join(repeated.select(key), key, "left_semi")
    starts = F.sequence(F.lit(0), F.greatest(F.length("bytes") - 1, F.lit(0)), F.lit(CHUNK_BYTES))
    return members.select(*key, "bytes", F.explode(starts).alias("start")) \
        .select(*key, "start", F.expr(f"substring(bytes, start + 1, {CHUNK_BYTES})").alias("chunk")) \
        .groupBy(*key, "start").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest")) \
        .where("least <> greatest").select(key).distinct()


def find_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns (id, keep_id, group_size, kept, text_sha256). The largest id of a
    group stays; null ids stay only in groups without any other. Rows that
    repeat both id and text share one decision. An empty table gives no rows.
    """
    key = ["fingerprint", "n_bytes"]
    prints = saved(docs.select(F.col(id_col).alias("id"), text_identity(text).alias("t")).select("id", "t.*"),
                   "text-fingerprints")
    repeated = prints.groupBy(key).count().where("count > 1")
    collided = saved(_collided(docs, text, repeated), "fingerprint-collisions").withColumn("split", F.lit(True))
    # Where a fingerprint holds several texts, the digest tells them apart.
    parted = prints.join(collided, key, "left") \
        .withColumn("part", F.when(F.col("split"), F.col("text_sha256")).otherwise(""))
    groups = parted.groupBy(*key, "part").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return parted.join(groups, [*key, "part"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
