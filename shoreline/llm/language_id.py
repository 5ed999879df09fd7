"""Language identification by prediction by partial matching (PPM).

Each language gets a context tree over bytes: how often each byte followed the
last two bytes, the last byte, and nothing. A byte that a context never saw is
reached through an escape to the next shorter context (method C: the escape
counts as often as the context saw different bytes). Trained statistics are
frozen, so the code length of any byte after any two others is a constant, and
a text's code length is a sum of looked-up constants. The language with the
shortest code wins.

Letters are lower-cased and bytes outside letters share one symbol, which keeps
the context trees about words rather than about layout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import as_binary, hashed_fraction, release_memory

UNDETERMINED = "und"
# Symbols: 0 for bytes outside letters, 1-26 for a-z, 27-90 for UTF-8 continuation bytes, 91-127 for lead bytes.
SYMBOLS = 128

def _symbol_of_bytes() -> np.ndarray:
    table = np.zeros(256, np.int32)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    table[0x80:0xC0] = np.arange(27, 91)
    table[0xC0:] = 91 + np.minimum(np.arange(64), SYMBOLS - 92)
    return table


_SYMBOL = _symbol_of_bytes()


def trigrams(text: bytes) -> np.ndarray:
    """For each symbol of the text, its number together with the two before it; runs of non-letters count once."""
    symbols = _SYMBOL[np.frombuffer(text, np.uint8)]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    symbols = np.concatenate([np.zeros(2, np.int32), symbols[keep]])
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


@dataclass(frozen=True)
class LanguageModel:
    """Bits that each language needs for a symbol after two others: one row per trigram, one column per language."""

    languages: tuple[str, ...]
    bits: np.ndarray


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every (two symbols of context, symbol) under frozen counts of shape (S, S, S)."""
    size = counts.shape[0]
    chance = np.full(size, 1.0 / size)
    for seen in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = seen.sum(axis=-1, keepdims=True)
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        # An escape leads to the shorter context, where bytes that this one has seen are left out.
        shorter = np.where(seen > 0, 0.0, np.broadcast_to(chance, seen.shape))
        left = shorter.sum(axis=-1, keepdims=True)
        spread = np.divide(shorter, left, out=np.zeros_like(shorter), where=left > 0)
        weight = np.maximum(total + kinds, 1)
        own = np.where(left > 0, seen / weight, seen / np.maximum(total, 1))
        chance = np.where(total > 0, own + kinds / weight * spread, np.broadcast_to(chance, seen.shape))
    return -np.log2(chance)


def train(labelled: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
          sample_docs: int = 2000) -> LanguageModel:
    """Learn one context tree for each language.

    About ``sample_docs`` documents of each language are used, chosen by a hash
    of their id; this bound keeps training as cheap on a large corpus as on a
    small one, and rare languages are used whole. Rows without text or language
    are left out. Trigram counts are summed on the executors.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((SYMBOLS ** 3, 0), np.float32))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample_docs / sizes[name]))])
    sample = rows.where(hashed_fraction(id_col, "language") < share[F.col(lang)])

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            release_memory()
            for name, value in zip(batch["lang"], batch["text"], strict=True):
                total = sums.setdefault(name, np.zeros(SYMBOLS ** 3, np.int32))
                found, times = np.unique(trigrams(value), return_counts=True)
                total[found] += times.astype(np.int32)
        for name, total in sums.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "trigram": found, "n": total[found]})

    counted = sample.select(F.col(lang).alias("lang"), as_binary(text).alias("text")) \
        .mapInPandas(count, "lang string, trigram int, n long") \
        .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).collect()
    counts = {name: np.zeros(SYMBOLS ** 3) for name in languages}
    for name, trigram, n in counted:
        counts[name][trigram] = n
    bits = np.stack([code_lengths(counts[name].reshape(SYMBOLS, SYMBOLS, SYMBOLS)).ravel().astype(np.float32)
                     for name in languages], axis=1)
    return LanguageModel(languages, bits)


def _has_letter(text: bytes) -> bool:
    """Whether a character has the Unicode category of letters, unlike ½ or ②."""
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify_text(text: bytes, model: LanguageModel) -> tuple[str, float]:
    """The language with the shortest code and its share of the languages' likelihood per 16 symbols."""
    if not model.languages or not _has_letter(text):
        return UNDETERMINED, 0.0
    found = trigrams(text)
    total = np.zeros(len(model.languages))
    for start in range(0, len(found), 1 << 16):
        total += model.bits[found[start:start + (1 << 16)]].sum(axis=0, dtype=np.float64)
    likely = np.exp2((total.min() - total) * 16 / max(len(found), 16))
    best = int(total.argmin())
    return model.languages[best], float(likely[best] / likely.sum())


def has_letter(text: str) -> Column:
    """Whether a text has a letter of any alphabet, without which no language can be told."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([_has_letter(t.as_py()) for t in texts], pa.bool_())

    return found(as_binary(text))


def identify(text: str, model: LanguageModel, spark) -> Column:
    """Struct (lang_pred, score) for a text column; ``und`` with score 0 for null and for texts without a letter.

    The frozen tables hold ``SYMBOLS ** 3`` numbers for each language, whatever
    the corpus size, and are broadcast once.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        release_memory()
        found = [identify_text(t.as_py(), shared.value) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    # Marked so that a filter on the result does not run it a second time.
    return predict.asNondeterministic()(as_binary(text))
