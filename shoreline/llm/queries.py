"""Corpus queries over a folder of tables, each ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm import (exact_dedup, language_id, merkle_manifest, mixing, near_dedup, personal_data, phrases,
                           quality_ranking, quality_rules, secret_ledger, sentencepiece_codec, spans, token_files)
from shoreline.llm.common import WORD, saved
from shoreline.llm.text_statistics import COUNTS, SHARES, with_statistics
from shoreline.session import new_work_dir
from shoreline.sources.tables import read_table


def _fold(key: str, folds: int) -> Column:
    """A fixed split of documents, by the CRC-32 of their id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of one another up to the case of A-Z, and which copy stays."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(_fold("doc_id", 3) != 1))
    return docs.select("doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                       language_id.identify("text", model, spark).alias("p")).select("doc_id", "held_out", "p.*")


def token_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to.

    ``model_path`` defaults to the SentencePiece model in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sentencepiece_codec.encode_documents(read_table(spark, tables_dir, "documents"), ["doc_id"], "text", path, packed=True)
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_groups(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def document_secrets(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts for each kind and the places of all findings.

    With ``ledger_path``, contents that the ledger there has are not scanned again, and the others are added to it.
    """
    docs = read_table(spark, tables_dir, "documents")
    ledger = secret_ledger.extend_ledger(spark, docs, ledger_path or new_work_dir(spark, "secret-ledger"))
    found = secret_ledger.findings_by_path(docs, ["doc_id"], ledger)
    kinds = ["assign", "access", "hex"]
    base = F.filter("findings", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *[spans.count_kind(F.col("findings"), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(spans.listed(base).cast("binary"), 256).alias("base_sha256"),
                        spans.listed(F.col("findings")).alias("spans"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and learned rules keep it."""
    stats = saved(with_statistics(read_table(spark, tables_dir, "documents"), ["doc_id"]), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(stats.join(labels, "doc_id"), SHARES)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rule = quality_rules.decision(rules)
    return stats.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"),
                        rule.alias("rule"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from training."""
    stats = saved(with_statistics(read_table(spark, tables_dir, "documents"), ["doc_id"]), "text-statistics") \
        .withColumn("held_out", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    ranking = quality_ranking.train(stats.where("not held_out").join(labels, "doc_id"), SHARES)
    return stats.select("doc_id", "held_out", ranking.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= quality_ranking.THRESHOLD).cast("int"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts for each kind and the places of all findings."""
    found = saved(personal_data.candidates(read_table(spark, tables_dir, "documents"), ["doc_id"]), "personal-candidates")
    spans_found = found.select("doc_id", personal_data.personal_spans(F.col("candidates"), personal_data.train(found))
                               .alias("found"))
    kinds = list(personal_data.BASE)
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    return spans_found.select("doc_id", *[spans.count_kind(F.col("found"), k).alias(f"n_{k}") for k in kinds],
                              F.sha2(spans.listed(base).cast("binary"), 256).alias("base_sha256"),
                              spans.listed(F.col("found")).alias("spans"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from every document, by source weights 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    placed = saved(mixing.place_documents(docs), "mix-documents")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(mixing.source_targets(mixing.cycled_weights(sizes, [5, 2, 1])), "mix-targets")
    taken = mixing.words_taken(placed, mixing.mix(placed, targets))
    return taken.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))) \
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of the documents, by source, checked against a copy that lost the line breaks of half of them."""
    docs = read_table(spark, tables_dir, "documents")
    lossy = F.when(_fold("doc_id", 2) == 0, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest.audit_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], received={"text": lossy})


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document to Parquet files; return place, number and checksum of those read back.

    ``tokenizer_path`` defaults to the word tokenizer in the folder that ``TOKENIZER_DIR`` names.
    """
    @F.arrow_udf("long")
    def checksums(lists: pa.Array) -> pa.Array:
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())

    path = out_dir or new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksums("token_ids").alias("ids_crc32"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
