"""Statistics of a text that tell prose from junk, by built-in expressions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import WORD

WINDOW = 8
# Word variety is measured over stretches of this many words, since the share of distinct words falls with length in any prose.
STRETCH = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbol_share", "capital_share", "mark_share", "repeat_share", "dup_line_share", "distinct_share", "mean_chars"]


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with counts and shares of every whole text; null counts as empty.

    * ``n_words`` and ``word_chars``: words and their characters;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words inside eight-word windows that occur twice or more;
    * ``distinct_share``: the mean share of distinct words over stretches of ``STRETCH`` words
      that cover the whole text (the last one ends with it), so long texts compare with short ones;
    * shares of the counts, of capitals (A-Z) and of ``!?``, and the mean word length. All are 0
      for a text without words.
    """
    words = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text")) \
        .withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0))) \
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)))
    counted = words.select(
        *keep, F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace("_text", "[^A-Z]+", "")).alias("_capitals"),
        F.regexp_count("_text", F.lit("[!?]")).alias("_marks"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    # One hash for each window, in order.
    windows = counted.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))) \
        .withColumn("_distinct", F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("_hashes"), F.lit(1)), F.lit(STRETCH)),
            lambda i: F.size(F.array_distinct(F.slice(
                "_hashes", F.greatest(F.least(i, F.size("_hashes") - (STRETCH - 1)), F.lit(1)), STRETCH))))).drop("_hashes")
    # Only texts that repeat a window are looked at further: sorted by hash, repeated windows stand side by side.
    ranked = windows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("_windows")
    twice = F.filter("_sorted", lambda x, k: (x["w"] == F.get("_sorted", k - 1)["w"])
                     | (x["w"] == F.get("_sorted", k + 1)["w"]))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda a, s: F.struct((s + WINDOW).alias("end"),
                                                (a["n"] + s + WINDOW - F.greatest(s, a["end"])).alias("n")),
                          lambda a: a["n"])
    full = ranked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return full.select(
        *keep, *COUNTS, (F.col("n_symbols") / chars).alias("symbol_share"), (F.col("_capitals") / chars).alias("capital_share"),
        (F.col("_marks") / chars).alias("mark_share"), (F.col("n_repeat_words") / n).alias("repeat_share"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("dup_line_share"),
        (F.aggregate("_distinct", F.lit(0).cast("bigint"), lambda a, b: a + b)
         / (F.size("_distinct") * F.least(n, F.lit(STRETCH)))).alias("distinct_share"), (F.col("word_chars") / n).alias("mean_chars"))
