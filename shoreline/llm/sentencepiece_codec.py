"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece turns each space into a marker. In models whose pieces never
continue past a marker after other characters, a word with the markers before it
is segmented alike wherever it stands. So each task segments every distinct
marked word once and joins the ids back by position; no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.llm.common import release_memory

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")
# A task's table starts anew once its words hold this many characters.
TABLE_CHARS = 1 << 21
# Documents encoded between two outputs of ``encode_documents``.
_ROWS_AT_ONCE = 256


@lru_cache(maxsize=1)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model, loaded once for each Python worker."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(re.search(f"[^{MARKER}]{MARKER}", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError("pieces of this model cross white space, so words cannot be segmented alone")
    return model


class WordTable:
    """Ids of marked words, segmented on first use, and texts of runs of ids. Each task has its own."""

    def __init__(self, model_path: str):
        self.model = load_model(model_path)
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.alone = np.array([self.model.piece_to_id(MARKER)], "<u4").tobytes()
        self.words: dict[str, bytes] = {}
        self.chars = 0

    def _segment(self, words: list[str]) -> None:
        """Add the words that the table lacks."""
        new = list({word for word in words if word not in self.words})
        # The model puts one marker before any text but the empty one; each word brings its own.
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1), strict=True):
            self.words[word] = np.array(ids, "<u4").tobytes() if ids else self.alone
            self.chars += len(word)

    def encode(self, text: str) -> np.ndarray:
        """Ids with the begin and end ids, as the library gives them."""
        words = _MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else []
        if self.chars > TABLE_CHARS:
            self.words, self.chars = {}, 0
        try:
            ids = b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self._segment(words)
            ids = b"".join(map(self.words.__getitem__, words))
        return np.frombuffer(self.begin + ids + self.end, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def encode_text(text: str, model_path: str) -> Column:
    """Token ids of a text column, with begin and end ids.

    A null text counts as empty, which gives the begin and end ids alone.
    ``model_path`` must exist on every executor.
    """
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model_path)
        for texts in batches:
            release_memory()
            yield pd.Series([table.encode(t or "") for t in texts], dtype=object)

    return encode(F.col(text))


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """Text of a column of token ids; begin and end ids leave no trace. Null ids give a null text."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        model = load_model(model_path)
        return pd.Series([None if r is None else model.decode(np.asarray(r).tolist()) for r in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, keep: list[str], text: str, model_path: str, packed: bool = False) -> DataFrame:
    """The ``keep`` columns with ``token_ids`` and the text that they ``decoded`` to.

    Both come from one pass in small pieces, so a task holds the ids of a few documents only. With ``packed``,
    the ids of a document are one binary value of little-endian unsigned 32-bit integers, else an array.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model_path)
        for batch in batches:
            release_memory()
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                ids = [table.encode(t.as_py() or "") for t in rows.column(len(keep))]
                if packed:
                    found = pa.array([i.tobytes() for i in ids], pa.binary())
                else:
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], found, pa.array([table.decode(i) for i in ids], pa.string())],
                                                 [*keep, "token_ids", "decoded"])
        table.words.clear()
        release_memory()

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("token_ids", T.BinaryType() if packed else T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encode, schema)
