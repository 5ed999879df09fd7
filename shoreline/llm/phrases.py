"""Collocations: phrases whose words occur together far more often than apart.

A phrase is hashed as a slice of its text (Rabin-Karp): prefix sums of a polynomial over the bytes give the
fingerprint of every run of words in a few array operations. Fingerprints are counted by a shuffle, for one
word first, then for two, and so on. A phrase can be frequent only if it still is without its first word and without its last, so
each count leaves out what a bitmap of the shorter frequent fingerprints rules out. The bitmaps have a fixed
size; fingerprints that share a bit cost work and change no result.

Fingerprints choose what to look at, but never decide a count. At the end each task points to the first occurrence of every
frequent fingerprint, compares the text of all other occurrences with it, and hands over the phrase
itself. So only frequent phrases become text, and a collision is counted as the phrases that it really is.

What a task has counted is sorted, cut into shares by fingerprint and compressed before the shuffle. Each share is then added up
on its own. Sorted counts take a fraction of the disk and network that one row for each phrase would take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shoreline.llm.common import as_binary, release_memory, saved

# The first bits of a fingerprint are its place in the bitmap of one phrase length, which takes 16 MB.
FILTER_BITS = 27
# So many first bits of a fingerprint are counted; phrases that share them are told apart at the end.
_COUNTED_BITS = 32
# Counts are added up in 1,024 shares, by the first bits of a fingerprint.
_SHARE_BITS = 10
# A task hands over its counts after so many phrases, or so many bytes of counted text, which bounds its memory.
_PHRASES_AT_ONCE = 1 << 23
_TEXT_AT_ONCE = 1 << 27
NO_LANGUAGE = "und"

# A-Z are lower-cased; a piece of text ends at .,;:!? and at line ends, a word also at blanks and tabs.
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10)
_BLANK, _PIECE_END, _TEXT_END = 0x20, 0x0A, 0x0B
# An odd base has an inverse modulo 2**64, which moves the polynomial of a slice to the front.
_BASE = 0x9E3779B97F4A7C15
# Prefix sums start anew after about this many bytes, which bounds the tables of powers.
_STRETCH = 1 << 18
# Texts are hashed together up to this many bytes; a longer one is hashed alone.
_BYTES_AT_ONCE = 1 << 21
# Longer phrases are compared one by one.
_LONG = 256


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, 2 * _STRETCH), _powers(pow(_BASE, -1, 1 << 64), 2 * _STRETCH)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


class Phrases:
    """The phrases of some texts: every run of words inside a piece, known by the number of its first word."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        joined = np.frombuffer(b"\x0b".join(t.translate(_CLEAN) for t in texts), np.uint8)
        blank = joined == _BLANK
        blank[1:] &= blank[:-1]
        blank[:1] = False
        # One blank between words at most, so that equal phrases are equal slices.
        data = joined[~blank]
        ends_piece = (data == _PIECE_END) | (data == _TEXT_END)
        edges = np.flatnonzero(np.diff((data != _BLANK) & ~ends_piece, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        piece = np.cumsum(ends_piece, dtype=np.int64)[self.starts]
        self.joined = piece[1:] == piece[:-1]
        self.document = np.searchsorted(np.flatnonzero(data == _TEXT_END), self.starts)
        self.salts = np.array([xxhash.xxh3_64_intdigest(name) for name in languages], np.uint64)
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one piece."""
        count = max(len(self.starts) - n + 1, 0)
        out = np.ones(count, bool)
        for k in range(n - 1):
            out &= self.joined[k:count + k]
        return out

    def fingerprints(self, n: int) -> np.ndarray:
        """Fingerprint of the ``n`` words from each word on, in the language of its text."""
        count = max(len(self.starts) - n + 1, 0)
        out, first = np.empty(count, np.uint64), 0
        while first < count:
            low = self.starts[first]
            last = max(int(np.searchsorted(self.starts[:count], low + _STRETCH)), first + 1)
            a, b = self.starts[first:last] - low, self.ends[first + n - 1:last + n - 1] - low
            size = int(b[-1])
            powers, inverse = _POWERS if size <= 2 * _STRETCH else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum((self.data[low:low + size].astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
            out[first:last] = (sums[b] - sums[a]) * inverse[a]
            first = last
        return _mixed(out + self.salts[self.document[:count]])

    def possible(self, n: int, filters: list[np.ndarray]) -> np.ndarray:
        """The phrases of ``n`` words whose shorter parts are frequent as far as the filters tell."""
        found = self.whole(n)
        if n > 1 and len(found):
            part = _in_filter(self.fingerprints(n - 1), filters[n - 2])
            found &= part[:-1] & part[1:]
        return np.flatnonzero(found)

    def text(self, first: int, n: int) -> bytes:
        return self.data[self.starts[first]:self.ends[first + n - 1]].tobytes()

    def texts(self, first: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each of the words ``first`` on, as a line with its end."""
        size = self.ends[first + n - 1] - self.starts[first] + 1
        offsets = np.concatenate([[0], np.cumsum(size)])
        lines = self.data[np.repeat(self.starts[first] - offsets[:-1], size) + np.arange(offsets[-1])]
        lines[offsets[1:] - 1] = _PIECE_END
        return _split_lines(lines)

    def differs(self, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        """Which of the phrases ``a`` have another text than those in ``b``."""
        at, other, size = self.starts[a], self.starts[b], self.ends[a + n - 1] - self.starts[a]
        out = size != self.ends[b + n - 1] - other
        for k in np.flatnonzero(~out & (size > _LONG) & (a != b)):
            out[k] = self.text(a[k], n) != self.text(b[k], n)
        # Eight bytes at a time, without what lies behind the phrase.
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        left = np.flatnonzero(~out & (size <= _LONG) & (a != b))
        for done in range(0, _LONG, 8):
            left = left[size[left] > done]
            if not len(left):
                break
            behind = np.maximum(done + 8 - size[left], 0).astype(np.uint64) * np.uint64(8)
            out[left] |= ((eight[at[left] + done] ^ eight[other[left] + done]) << behind) != 0
        return out


def _in_filter(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str], list[bytes]]]:
    """Ids, languages and texts of the batches' rows, in the order of their ids, some megabytes at a time."""
    for batch in batches:
        release_memory()
        size, first = 0, 0
        for k, length in enumerate(pc.binary_length(batch.column(2)).to_pylist()):
            size += length
            if size >= _BYTES_AT_ONCE or k == batch.num_rows - 1:
                ids, languages, texts = (c.slice(first, k + 1 - first).to_pylist() for c in batch.columns)
                order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
                yield [ids[i] for i in order], [languages[i] for i in order], [texts[i] for i in order]
                size, first = 0, k + 1
    release_memory()


def _split_lines(lines: np.ndarray) -> pa.Array:
    """One value for each line, its end included."""
    offsets = np.concatenate([[0], np.flatnonzero(lines == _PIECE_END) + 1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(lines)])


def _compress(data: pa.Buffer) -> bytes:
    return data.size.to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _decompress(packed: bytes) -> pa.Buffer:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd")


def _pack_counts(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Sorted keys and their counts in few bytes: the steps from key to key, all lowest bytes first."""
    steps = np.concatenate([np.diff(keys, prepend=np.uint32(0)), times.astype(np.uint32)])
    return _compress(pa.py_buffer(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T)))


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    columns = np.frombuffer(_decompress(packed), np.uint8).reshape(4, -1)
    steps, times = np.ascontiguousarray(columns.T).view(np.uint32).reshape(2, -1)
    return np.cumsum(steps, dtype=np.uint32), times


def _share_edges(shares: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each share in sorted ``shares``, with its first place and the place behind its last."""
    found, first = np.unique(shares, return_index=True)
    return zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(shares)], strict=True)


def _frequent_filter(docs: DataFrame, n: int, least: int, filters: Broadcast) -> np.ndarray:
    """A bitmap of the fingerprints of ``n`` words that occur ``least`` times or more."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        # More than enough is enough.
        times = np.minimum(times, least)
        edges = _share_edges(keys >> np.uint32(_COUNTED_BITS - _SHARE_BITS))
        return pa.RecordBatch.from_pylist([{"share": share, "counts": _pack_counts(keys[a:b], times[a:b])} for share, a, b in edges], count_type)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, languages, texts in _slices(batches):
            phrases = Phrases(texts, languages)
            held.append((phrases.fingerprints(n)[phrases.possible(n, filters.value)] >> np.uint64(64 - _COUNTED_BITS)).astype(np.uint32))
            size += len(held[-1])
            if size >= _PHRASES_AT_ONCE:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def frequent(counts: pa.Table) -> pa.Table:
        keys, times = zip(*map(_unpack_counts, counts["counts"].to_pylist()), strict=True)
        keys, group = np.unique(np.concatenate(keys), return_inverse=True)
        keys = keys[np.bincount(group, np.concatenate(times)) >= least]
        bits = np.zeros(1 << FILTER_BITS - _SHARE_BITS, bool)
        bits[keys >> np.uint32(_COUNTED_BITS - FILTER_BITS) & np.uint32(len(bits) - 1)] = True
        return pa.table({"share": counts["share"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    count_type = pa.schema([("share", pa.int32()), ("counts", pa.binary())])
    out = np.zeros((1 << _SHARE_BITS, 1 << FILTER_BITS - _SHARE_BITS - 3), np.uint8)
    for share, bits in docs.mapInArrow(count, "share int, counts binary").groupBy("share").applyInArrow(frequent, "share int, bits binary").collect():
        out[share] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _add_up(counts: pa.Table) -> pa.Table:
    """One row for each share, language and phrase, with all its occurrences and its smallest id."""
    keys = ["share", "lang", "phrase"]
    found = counts.group_by(keys, use_threads=False).aggregate([("times", "sum"), ("first_id", "min")])
    return found.select([*keys, "times_sum", "first_id_min"]).rename_columns([*keys, "times", "first_id"])


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, id_col: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language, with exact counts.

    Returns (lang, n_words, phrase, times, first_id), where ``first_id`` is the smallest id of a document with
    the phrase. For each language, the row with ``n_words`` 0 counts all of its words. Documents without a language count as
    ``und``; null and empty texts have no words. A single word needs about 30 times its bytes of memory.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), as_binary(text).alias("text"))
    context, found = docs.sparkSession.sparkContext, []
    for n in range(1, longest + 1):
        found.append(_frequent_filter(rows, n, least, context.broadcast(list(found))))
    filters = context.broadcast(found)
    id_type = rows.schema["id"].dataType
    count_type = pa.schema([("share", pa.int32()), ("lang", pa.string()), ("phrase", pa.binary()), ("times", pa.int64()), ("first_id", to_arrow_type(id_type))])
    packed_type = pa.schema([("share", pa.int32()), ("languages", pa.list_(pa.string())), ("phrases", pa.binary()), ("numbers", pa.binary())])
    number_type = pa.schema([("language", pa.int32()), count_type.field("times"), count_type.field("first_id")])

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        counts = _add_up(pa.Table.from_batches(held)).sort_by([(name, "ascending") for name in ("share", "lang", "phrase")]).combine_chunks().to_batches()[0]
        language, (_, offsets, lines) = counts["lang"].dictionary_encode(), counts["phrase"].buffers()
        offsets, languages = np.frombuffer(offsets, np.int32), language.dictionary.to_pylist()
        numbers = pa.RecordBatch.from_arrays([language.indices, counts["times"], counts["first_id"]], schema=number_type)
        return pa.RecordBatch.from_pylist([
            {"share": share, "languages": languages, "phrases": _compress(lines[offsets[a]:offsets[b]]), "numbers": _compress(numbers.slice(a, b - a).serialize())}
            for share, a, b in _share_edges(counts["share"].to_numpy())], packed_type)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids, languages, texts in _slices(batches):
            phrases, names, keys_of = Phrases(texts, languages), pa.array(languages, pa.string()), pa.array(ids, number_type.field("first_id").type)
            # An empty phrase stands for all words of a text.
            found = [[np.zeros(len(texts), np.int32), names, [b"\n"] * len(texts), np.bincount(phrases.document, minlength=len(texts)), pa.nulls(len(texts), keys_of.type)]]
            for n in range(1, longest + 1):
                at, keys = phrases.possible(n, filters.value), phrases.fingerprints(n)
                at = at[_in_filter(keys[at], filters.value[n - 1])]
                while len(at):
                    # Each fingerprint points to its first occurrence; occurrences with another text take a turn of their own.
                    same, first, group = np.unique(keys[at], return_index=True, return_inverse=True)
                    other = phrases.differs(at, at[first][group], n)
                    document = pa.array(phrases.document[at[first]])
                    found.append([(same >> np.uint64(64 - _SHARE_BITS)).astype(np.int32), names.take(document), phrases.texts(at[first], n),
                                  np.bincount(group[~other], minlength=len(first)), keys_of.take(document)])
                    at = at[other]
            held += [pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, count_type, strict=True)], schema=count_type) for columns in found]
            size += sum(batch.nbytes for batch in held[-len(found):])
            if size >= _TEXT_AT_ONCE:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    def total(shares: pa.Table) -> pa.Table:
        held = []
        for row in shares.to_pylist():
            numbers = pa.ipc.read_record_batch(_decompress(row["numbers"]), number_type)
            held.append(pa.RecordBatch.from_arrays([
                pa.array(np.full(len(numbers), row["share"], np.int32)), pa.array(row["languages"], pa.string()).take(numbers["language"]),
                _split_lines(np.frombuffer(_decompress(row["phrases"]), np.uint8)), numbers["times"], numbers["first_id"]], schema=count_type))
        found = _add_up(pa.Table.from_batches(held))
        found = found.filter((pc.field("times") >= least) | (pc.field("phrase") == b"\n"))
        return pa.table({"lang": found["lang"], "phrase": pc.utf8_rtrim(found["phrase"].cast(pa.string()), "\n"), "times": found["times"], "first_id": found["first_id"]})

    return rows.mapInArrow(count, "share int, languages array<string>, phrases binary, numbers binary").groupBy("share") \
        .applyInArrow(total, f"lang string, phrase string, times long, first_id {id_type.simpleString()}") \
        .select("lang", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("n_words"), "phrase", "times", "first_id")


def _cut(phrase: Column, k: Column) -> tuple[Column, Column]:
    """The first ``k`` words of a phrase, and the rest."""
    first = F.call_function("substring_index", phrase, F.lit(" "), k)
    return first, F.substr(phrase, F.length(first) + 2)


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(38,0)")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000, id_col: str = "doc_id",
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language.

    A phrase of 2 to ``longest`` words that occurs a times scores 1,000,000 * a * a / (l * r), rounded down, where l and r count its
    first part and its rest; the cut with the lowest score counts. A phrase is left out if a longer one around it makes up ``covered_percent``
    of its occurrences or more. Returns (lang, rank, phrase, a, l, r, n, score, first_id), with n the number of all words of the language.
    """
    counted = saved(count_phrases(docs, longest, least, id_col, text, lang), "phrase-counts")
    phrases = counted.where("n_words > 0")
    parts = phrases.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), "times")
    first, rest = _cut(F.col("phrase"), F.col("k"))
    cuts = phrases.where("n_words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")) \
        .select("lang", "phrase", F.col("times").alias("a"), "k") \
        .join(parts.withColumnRenamed("times", "l"), (F.col("lang") == F.col("of")) & (first == F.col("part"))).drop("of", "part") \
        .join(parts.withColumnRenamed("times", "r"), (F.col("lang") == F.col("of")) & (rest == F.col("part"))).drop("of", "part") \
        .withColumn("score", F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * _exact("a") * _exact("a"), _exact("l") * _exact("r")))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Every shorter phrase inside a phrase, by its first word and its length.
    words = F.split("phrase", " ")
    inside = phrases.where("n_words > 2").select("lang", "times", "n_words", words.alias("words"), F.explode(F.expr("sequence(2, n_words - 1)")).alias("width")) \
        .select("lang", "times", "words", "width", F.explode(F.expr("sequence(1, n_words - width + 1)")).alias("at")) \
        .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("phrase")).agg(F.max("times").alias("longer"))
    open_ = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))) \
        .select("lang", "phrase", "a", "cut.*")
    # The best of many small shares first, so that no task ranks all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    few = open_.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = counted.where("n_words = 0").select("lang", F.col("times").alias("n"))
    # Only the few ranked phrases need their first document.
    return phrases.select("lang", "phrase", "first_id").join(F.broadcast(ranked), ["lang", "phrase"]).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "first_id")
