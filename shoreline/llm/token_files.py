"""Token ids as Parquet list columns, in document order.

The files hold one row for each document: its id, its token ids and their number, and where
they stand among the ids of its file. Token ids repeat much, so they are stored
dictionary-encoded; ``delta`` suits vocabularies too large for a dictionary. Row groups and pages are
kept small enough to read a few documents alone: page indexes lead a filter on the document id to
its pages, and reading places or counts leaves the ids untouched.

``tokenizers`` files whose words are encoded independently of their neighbours are used through a table of distinct
words, so that words that return are not encoded again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.llm.common import as_binary

ROW_GROUP_BYTES = 64 << 20
PAGE_ROWS = 2000
ENCODINGS = {"dictionary": {"parquet.enable.dictionary": "true"},
             "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"}}

# Parts of a word that are encoded apart: letters, and ASCII digits and signs. What else may join its neighbours (apostrophes,
# marks, the angle brackets of special tokens) is left together with all that follows it.
_LETTERS, _SIGNS, _SPACES = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-;=-@\[-`{-~", r"\x20\x09-\x0D"
_PARTS = re.compile(f"[{_LETTERS}]++(?![^{_SPACES}{_LETTERS}{_SIGNS}])|[{_SIGNS}]++(?![^{_SPACES}{_LETTERS}{_SIGNS}])|[^{_SPACES}]+")
_LETTERS_ONLY = re.compile(f"[{_LETTERS}]+").fullmatch
# A table of words becomes the older one once its words hold this many characters.
_TABLE_CHARS = 1 << 22
# Ids that a task holds between two outputs; a longer document is put out alone.
_IDS_AT_ONCE = 1 << 20


def _ids(tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _parts_stand_alone(tokenizer) -> bool:
    """Whether letters are encoded apart from the ASCII digits and signs beside them, apostrophes aside."""
    beside = [chr(c) for c in range(0x21, 0x7F) if not chr(c).isalpha() and chr(c) != "'"]
    return all(_ids(tokenizer, f"{a}{c}{b}") == [*_ids(tokenizer, a), *_ids(tokenizer, c), *_ids(tokenizer, b)]
               for c in beside for a, b in (("ab", "Cd"), ("bé", "Àd")))


def _letters_for_model(tokenizer) -> dict[int, str]:
    """What the tokenizer's model is given for each letter of ``_LETTERS``; empty if letters alone do not tell it."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return {}
    letters = [chr(c) for c in range(0x100) if _LETTERS_ONLY(chr(c))]
    given = {ord(c): "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))) for c in letters}
    tried = ["".join(letters), *(f"{a}{b}" for a in letters for b in letters)]
    alike = all([t.id for t in tokenizer.model.tokenize(text.translate(given))] == found.ids
                for text, found in zip(tried, tokenizer.encode_batch_fast(tried, add_special_tokens=False), strict=True))
    return given if alike else {}


class WordIds:
    """Ids of words and of their parts, encoded on first use.

    A full table is kept as the older one until the next is full, so that words in use are not encoded again.
    """

    def __init__(self, tokenizer_path: str):
        # Each task uses the one core that Spark gives it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        if _ids(self.tokenizer, " a\n b . ") != [i for t in ("a", "b", ".") for i in _ids(self.tokenizer, t)]:
            raise ValueError(f"{tokenizer_path} encodes white space, so words cannot be encoded alone")
        self.parts_alone = _parts_stand_alone(self.tokenizer)
        self.letters = _letters_for_model(self.tokenizer) if self.parts_alone else {}
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.chars = 0

    def _add(self, words: set[bytes]) -> None:
        """Encode the words that the table lacks."""
        known, older, alone, split = self.words, self.older, set(), []
        for word in words:
            if word in older:
                known[word] = older[word]
            elif word.isalpha() or not self.parts_alone:
                alone.add(word.decode())
            else:
                parts = _PARTS.findall(word.decode())
                if len(parts) > 1:
                    parts = [part.encode() for part in parts]
                    split.append((word, parts))
                    for part in parts:
                        if part not in known:
                            if part in older:
                                known[part] = older[part]
                            else:
                                alone.add(part.decode())
                else:
                    alone.add(parts[0])
        if alone:
            self._encode_parts(alone)
        for word, parts in split:
            known[word] = b"".join([known[part] for part in parts])
        self.chars += sum(map(len, words))

    def _encode_parts(self, parts: set[str]) -> None:
        known, model, letters = self.words, self.tokenizer.model, self.letters
        for part in parts:
            ids = [t.id for t in model.tokenize(part.translate(letters))] if letters and _LETTERS_ONLY(part) else _ids(self.tokenizer, part)
            known[part.encode()] = array("i", ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian 32-bit integers, without special tokens."""
        if self.chars > _TABLE_CHARS:
            self.older, self.words, self.chars = self.words, {}, 0
        # Bytes are split at ASCII white space only. What is not UTF-8 becomes replacement characters.
        words = text.decode("utf-8", "replace").encode().split()
        ids = list(map(self.words.get, words))
        if None in ids:
            new = [k for k, found in enumerate(ids) if found is None]
            self._add({words[k] for k in new})
            for k in new:
                ids[k] = self.words[words[k]]
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The table of a Python worker, which its later tasks go on using."""
    return WordIds(tokenizer_path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text: str = "text",
                      encoding: str = "dictionary", row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Encode every whole text and write the ids to a new folder, in ascending order of the document id.

    ``end_id`` closes each document; a null, empty or blank text gives it alone. Null ids come first, and rows that repeat an
    id are ordered by a hash of their text. An empty table gives files without rows. ``tokenizer_path`` must exist on every executor.
    """
    end = np.array([end_id], "<i4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), as_binary(text).alias("text"), F.xxhash64(text).alias("tie"))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("part", T.IntegerType()),
                           T.StructField("part_start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, written = word_ids(tokenizer_path), TaskContext.get().partitionId(), 0

        def put(keys: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
            counts = np.array([len(i) // 4 for i in ids], np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            return pa.RecordBatch.from_arrays([keys, pa.array(np.full(len(ids), part, np.int32)), pa.array(written + ends[:-1]),
                                               pa.array(counts), lists], schema.names)

        for batch in batches:
            start, held, size = 0, [], 0
            for k, value in enumerate(batch.column(1)):
                held.append(table.encode(value.as_py()) + end)
                size += len(held[-1]) // 4
                if size >= _IDS_AT_ONCE or k == batch.num_rows - 1:
                    yield put(batch.column(0).slice(start, len(held)), held)
                    written, start, held, size = written + size, k + 1, [], 0

    writer = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text").mapInArrow(encode, schema).write
    writer.options(**ENCODINGS[encoding], **{"compression": "zstd", "parquet.block.size": row_group_bytes,
                                             "parquet.page.row.count.limit": page_rows}).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files`` with ``start``, the number of ids in all documents before them.

    Columns that are not used are not read, the token ids among them.
    """
    rows = spark.read.parquet(path)
    # One row for each file. The driver lists all files anyway, so it can hold and broadcast these.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("part", "part_start", "before")
