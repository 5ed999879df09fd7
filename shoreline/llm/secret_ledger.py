"""Secret scans over every version of every file, with a ledger of scanned contents.

Contents are addressed by their SHA-256, so a version that occurs at many paths
is scanned once. The ledger records for each content which rules, at which
version, have scanned it and what they found. A later run scans only contents
or rule versions that the ledger lacks, and findings are joined back to all
paths. Everything runs on built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.spans import find_spans
from shoreline.sources.tables import read_if_exists

LEDGER = "blob string, rules array<string>, findings array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern and the least length of the part that is secret (``group``, 0 for the whole match)."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               least=6, group=2),
    # A shorter run never holds a long enough match, so the length can stand in the pattern.
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("private_key", "-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
)


def _findings(text: Column, rule: SecretRule, rank: int) -> Column:
    spans = find_spans(text, rule.pattern)
    if rule.least > 1:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                                                 s["end"]))


def blob_id(text: str) -> Column:
    """The address of a content; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def scan_new_blobs(versions: DataFrame, text: str = "text", ledger: DataFrame | None = None,
                   rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Ledger rows for the contents and rule versions that ``ledger`` does not have yet.

    Append them to the ledger. Each row names a blob, the rules that scanned it
    now, and their findings (also when there are none).
    """
    blobs = versions.select(blob_id(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("content")) \
        .groupBy("blob").agg(F.first("content").alias("content"))
    labels = F.array(*[F.lit(rule.label) for rule in rules])
    if ledger is None:
        due = blobs.withColumn("rules", labels)
    else:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        due = blobs.join(done, "blob", "left").where(F.col("done").isNull() | (F.size(F.array_except(labels, "done")) > 0)) \
            .withColumn("rules", F.array_except(labels, F.coalesce("done", F.array().cast("array<string>"))))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    found = [F.when(F.array_contains("rules", rule.label), _findings(F.col("content"), rule, rank)).otherwise(none)
             for rank, rule in enumerate(rules)]
    return due.select("blob", "rules", F.sort_array(F.concat(*found)).alias("findings"))


def extend_ledger(spark: SparkSession, versions: DataFrame, path: str, text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, append it there, and return the ledger. The first run creates it.

    A stopped run adds some rows or none, and the next one scans the rest. Let one run at a time extend a ledger.
    """
    scan_new_blobs(versions, text, read_if_exists(spark, path, LEDGER), rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings_by_path(versions: DataFrame, paths: list[str], ledger: DataFrame, text: str = "text",
                     rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The current rules' findings for every version: the ``paths`` columns and sorted ``findings``.

    Every input row gives one row, rows that repeat a path included.
    """
    labels = [rule.label for rule in rules]
    current = ledger.where(F.arrays_overlap("rules", F.array(*[F.lit(x) for x in labels]))) \
        .select("blob", F.filter("findings", lambda s: F.exists("rules", lambda r: r.isin(labels) & (
            F.substring_index(r, "@", 1) == s["kind"]))).alias("findings")) \
        .where(F.size("findings") > 0) \
        .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return versions.select(*paths, blob_id(text).alias("blob")).join(current, "blob", "left") \
        .select(*paths, F.coalesce("findings", none).alias("findings"))
