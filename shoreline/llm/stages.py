"""Corpus preparation steps: each takes a documents table and returns what it keeps.

A documents table has doc_id, text, lang, source and further columns, which
pass through unchanged. Rows without an id are never dropped for being copies, since no
decision can name them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm import exact_dedup, language_id, mixing, near_dedup, sentencepiece_codec
from shoreline.llm.common import WORD, saved


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``decide`` keeps; a repeated row stays once.

    ``decide`` takes a documents table and returns (doc_id, kept). Where an id carries several texts,
    each text is decided on by itself.
    """
    key, rows, asked = "doc_id", docs.select("doc_id", F.struct("*").alias("row")), docs
    named = docs.where("doc_id is not null")
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        # Numbers rise with the ids, so the same copies stay as by id.
        key, number = "number", F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
        rows = saved(named.dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
                     .orderBy("doc_id").select(number.alias(key), F.struct("*").alias("row")), "numbered-documents")
        asked = rows.select(F.col(key).alias("doc_id"), "row.text")
    dropped = saved(decide(asked).where("doc_id is not null and not kept").select(F.col("doc_id").alias(key)), "dropped-documents")
    return rows.join(dropped, key, "left_anti").select("row.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents in which no language can be told (no text or no letter); fill in missing languages.

    Languages are learned from the documents that have one. If none has, missing languages stay null.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter("text"))
    found = docs.select(F.struct("*").alias("row"), language_id.identify("text", model, docs.sparkSession)["lang_pred"].alias("found"))
    return found.where(F.col("found") != language_id.UNDETERMINED) \
        .select(F.col("row").withField("lang", F.coalesce("row.lang", "found")).alias("row")).select("row.*")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of texts that are equal up to the case of A-Z."""
    return _kept(docs, exact_dedup.find_copies)


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group linked by similar word shingles."""
    return _kept(docs, lambda rows: near_dedup.near_groups(rows, width=width, percent=percent))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """Repeat documents so that sources approach their target weights.

    Every document stays at least once and occurs twice at most; the mix holds ``share``
    times the words. A document is repeated whole if the mix takes any of its words again.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    placed = saved(mixing.place_documents(sized), "mix-documents")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(mixing.source_targets(mixing.cycled_weights(sizes, list(weights)), share, least_passes=1.0), "mix-targets")
    again = mixing.words_taken(placed, mixing.mix(placed, targets)).where("passes > 1 and id is not null") \
        .groupBy(F.col("id").alias("doc_id")).agg(F.max("passes").alias("_passes"))
    times = F.sequence(F.lit(1), F.coalesce("_passes", F.lit(1)))
    return docs.select(F.col("doc_id"), F.struct("*").alias("row")).join(again, "doc_id", "left") \
        .select("row", F.explode(times)).select("row.*")


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, with the text that they decode to.

    ``model_path`` defaults to the SentencePiece model in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_documents(docs, ["doc_id", "lang", "source"], "text", path) \
        .withColumnRenamed("decoded", "text")
