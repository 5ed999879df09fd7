"""Secrets, personal data, quality and mixing against plain versions of each rule. All texts and credentials are made up."""

import gzip
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoreline.llm import mixing, personal_data, quality_ranking, quality_rules, secret_ledger, spans, stages, warc
from shoreline.llm.common import saved
from shoreline.llm.spans import listed
from shoreline.llm.text_statistics import SHARES, with_statistics
from tests.llm.test_dedup_and_coding import ODD, documents

SECRETS = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def test_secrets_are_placed_by_code_points(spark):
    random.seed(3)
    parts = ["token", "=", ":", "token = \"", "abcdef", "0123456789abcdef01234567", "AKIA", "ABCDEFGH12345678", " ", "é", "😀", "API_KEY:", "'"]
    texts = [*ODD, *["".join(random.choices(parts, k=14)) for _ in range(300)]]
    docs = documents(spark, texts, findings=1)
    ledger = secret_ledger.scan_new_blobs(docs)
    for row in secret_ledger.findings_by_path(docs, ["doc_id"], ledger).select("doc_id", listed(F.col("findings")).alias("s")).collect():
        text = texts[row.doc_id] or ""
        found = [(m.start(), 0, "assign", m.end()) for m in SECRETS.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert row.s == ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def test_ledger_scans_only_new_contents_and_rule_versions(spark):
    first = documents(spark, ["token=abcdefgh", "plain"])
    ledger = secret_ledger.scan_new_blobs(first)
    later = documents(spark, ["plain", "token=abcdefgh", "password: hunter22"])
    assert secret_ledger.scan_new_blobs(first, ledger=ledger).count() == 0
    new = secret_ledger.scan_new_blobs(later, ledger=ledger)
    assert new.count() == 1
    raised = (secret_ledger.SecretRule("hex", "[0-9a-f]{24,}", version=2), *secret_ledger.RULES[:2])
    assert {tuple(r.rules) for r in secret_ledger.scan_new_blobs(first, ledger=ledger, rules=raised).collect()} == {("hex@2",)}
    assert [len(r.findings) for r in secret_ledger.findings_by_path(later, ["doc_id"], ledger.unionByName(new))
            .orderBy("doc_id").collect()] == [0, 1, 1]


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


PERSONAL = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
            "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
            "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= sum(map(str.isdigit, v)) <= 19 and luhn(v)),
            "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= sum(map(str.isdigit, v)) <= 15)}


def test_base_personal_spans(spark):
    random.seed(4)
    parts = ["a", "@", "b.com", ".", "x_y", "-", " ", "1", "255", "4111111111111111", "12", "+1 (555) 010-9999", "é", "0", "256", "%"]
    texts = [*ODD, "a@b" + ".c" * 20_000, "1" * 50_000, *["".join(random.choices(parts, k=16)) for _ in range(500)]]
    found = personal_data.candidates(documents(spark, texts, candidates=1), ["doc_id"])
    base = F.filter("candidates", lambda s: s["kind"].isin(list(PERSONAL)))
    for row in found.select("doc_id", listed(base).alias("s")).collect():
        text = texts[row.doc_id] or ""
        spans = [(m.start(), i, k, m.end()) for i, (k, (pattern, good)) in enumerate(PERSONAL.items())
                 for m in re.finditer(pattern, text) if good(m[0])]
        assert row.s == ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)), text[:200]


def test_classifier_adds_what_context_supports(spark):
    texts = ["please call (555) 201-3456 today"] * 20 + ["invoice 055-101-3456 is due"] * 20
    found = personal_data.candidates(documents(spark, texts), ["doc_id"]).cache()
    kept = found.select(F.size(personal_data.personal_spans(F.col("candidates"), personal_data.train(found))).alias("n"), "doc_id")
    assert {(r.doc_id < 20, r.n) for r in kept.collect()} == {(True, 1), (False, 0)}


def test_statistics_rules_and_scores(spark):
    random.seed(6)
    words = lambda n: [random.choice("the of and to house garden river stone light".split()) + str(random.randrange(99)) for _ in range(n)]
    good = [" ".join(words(60)) for _ in range(90)]
    bad = [" ".join(w + "***" for w in words(60)) for _ in range(60)]
    rows = documents(spark, [*ODD, *good, *bad])
    stats = with_statistics(rows, ["doc_id"]).cache()
    assert stats.where("n_words = 0").count() == 3
    labelled = stats.where(f"doc_id >= {len(ODD)}").withColumn("quality", (F.col("doc_id") < len(ODD) + 90).cast("int"))
    rule = quality_rules.decision(quality_rules.learn_rules(labelled, SHARES))
    assert labelled.where(rule.isNull() != (F.col("quality") == 1)).count() == 0
    score = quality_ranking.train(labelled, SHARES).score()
    assert labelled.where((score >= quality_ranking.THRESHOLD) != (F.col("quality") == 1)).count() == 0
    assert stats.where(score.between(0, 1)).count() == stats.count()
    assert quality_rules.learn_rules(labelled.where("false"), SHARES) == []


def varied_and_repetitive(spark):
    """Made-up prose of 60 to 600 words (quality 1), texts of few words (quality 0), and prose of 60,000 words (no quality)."""
    random.seed(7)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(random.choices(vocabulary, k=n))
    texts = [prose(random.randrange(60, 600)) for _ in range(90)]
    texts += [" ".join(random.choices(random.sample(vocabulary, 12), k=random.randrange(60, 600))) for _ in range(60)]
    stats = with_statistics(documents(spark, [*texts, prose(60_000)]), ["doc_id"]).cache()
    return stats.where("doc_id < 150").withColumn("quality", (F.col("doc_id") < 90).cast("int")), stats.where("doc_id = 150")


def test_rules_keep_long_clean_documents(spark):
    labelled, long = varied_and_repetitive(spark)
    rules = quality_rules.learn_rules(labelled, ["distinct_share"])
    assert rules and long.where(quality_rules.decision(rules).isNull()).count() == 1


def test_scores_of_long_clean_documents_are_good(spark):
    labelled, long = varied_and_repetitive(spark)
    score = quality_ranking.train(labelled, ["distinct_share"]).score()
    assert long.where(score >= quality_ranking.THRESHOLD).count() == 1


def test_every_labelled_row_counts_in_the_ranking(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(quality_ranking, "saved", lambda df, name: tables.setdefault(name, saved(df, name)))
    # Made-up scores: 25,000 rows of low quality below 25,000 good ones.
    rows = spark.range(50_000).select(F.col("id").alias("doc_id"), (F.col("id") / 50_000).alias("x"), (F.col("id") >= 25_000).cast("int").alias("quality"))
    ranking = quality_ranking.train(rows, ["x"])
    assert tables["ranking-rows"].count() == 50_000
    assert tables["preferences"].count() == 4 * 25_000
    low, high = [(place - ranking.centres[0]) * ranking.weights[0] for place in (0.475, 0.51)]
    assert abs(ranking.cutoff - (low + high) / 2) < 3e-4 * ranking.weights[0]


def test_distinct_share_covers_the_whole_text(spark):
    varied = [f"w{i}" for i in range(100)]
    texts = ["", "a b a b", " ".join(varied), " ".join([*varied, *["x"] * 25])]
    shares = [r.distinct_share for r in with_statistics(documents(spark, texts), ["doc_id"]).orderBy("doc_id").collect()]
    assert shares == pytest.approx([0, 0.5, 1, (50 + 50 + 26) / 150])


def test_repeated_windows(spark):
    phrase = "a b c d e f g h i"
    row = with_statistics(documents(spark, [f"{phrase} x {phrase}\nq\nq\n \n "]), ["doc_id"]).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (21, 18, 1)


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mix_meets_targets_and_interleaves(spark, least):
    sizes = [("a", 40)] * 100 + [("b", 7)] * 100 + [(None, 300)] * 3 + [("c", 0)] * 2
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes)], "doc_id long, source string, size long")
    placed = mixing.place_documents(docs).cache()
    targets = mixing.source_targets(mixing.cycled_weights(placed.groupBy("source").agg(F.sum("size").alias("source_size")),
                                                          [5, 2, 1]), least_passes=least).cache()
    mixed = mixing.mix(placed, targets, block_words=16).cache()
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    goals = {r.source: r.target for r in targets.collect()}
    assert sum(goals.values()) == pytest.approx(1.5 * 5600)
    assert all(abs(taken.get(s, 0) - t) <= 1 for s, t in goals.items())
    done = mixing.words_taken(placed, mixed)
    assert done.count() == len(sizes) and done.where("taken > 2 * size").count() == 0
    half = mixed.agg(F.max("slot")).first()[0] / 2
    early = {r.source: r.n for r in mixed.where(F.col("slot") < half).groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    assert all(abs(early[s] / sum(early.values()) - t / sum(goals.values())) < 0.1 for s, t in goals.items() if t)


def test_warc_records_refer_to_their_response(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>Caf\xe9 &amp; bar<script>x</script><p>two"
    responses = spark.createDataFrame([("<urn:a>", "http://x.example/", "2024-01-01T00:00:00Z", bytearray(page)), (None, None, None, None)],
                                      "record_id string, target_uri string, warc_date string, block binary")
    rows = {(r.refers_to, r.warc_type): r for r in warc.derive_records(responses).collect()}
    text, about = rows["<urn:a>", "conversion"], rows["<urn:a>", "metadata"]
    assert bytes(text.block).decode() == "Café & bar\ntwo"
    assert b"http-header-content-type: text/html" in about.block and warc.digest(page).encode() in about.block
    head, body = bytes(text.record).split(b"\r\n\r\n", 1)
    assert b"WARC-Refers-To: <urn:a>" in head and body == bytes(text.block) + b"\r\n\r\n"
    assert bytes(rows["", "conversion"].block) == b""


PAGE = "<p>Café</p><p>two</p>".encode() * 50


def chunked(body, size=100):
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(part), part) for part in (body[i:i + size] for i in range(0, len(body), size))) \
        + b"0\r\nExpires: 0\r\n\r\n"


@pytest.mark.parametrize("headers, body", [
    ("Transfer-Encoding: chunked", chunked(PAGE)),
    ("Content-Encoding: gzip", gzip.compress(PAGE)),
    ("Content-Encoding: gzip", gzip.compress(PAGE[:500]) + gzip.compress(PAGE[500:])),
    ("content-encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", zlib.compress(PAGE, wbits=-15)),
    ("Content-Encoding: br", pa.compress(PAGE, "brotli", asbytes=True)),
    ("Content-Encoding: zstd", pa.compress(PAGE, "zstd", asbytes=True)),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: X-GZIP", chunked(gzip.compress(PAGE), 7)),
    ("Transfer-Encoding: gzip, chunked", chunked(gzip.compress(PAGE), 7)),
    # Some crawlers store the decoded page under its old headers.
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", PAGE),
    ("Content-Encoding: deflate", PAGE), ("Content-Encoding: br", PAGE), ("Content-Encoding: utf-8", PAGE)])
def test_warc_text_of_encoded_responses(spark, headers, body):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    responses = spark.createDataFrame([("<urn:a>", "", "", bytearray(block))], "record_id string, target_uri string, warc_date string, block binary")
    rows = {r.warc_type: r for r in warc.derive_records(responses).collect()}
    assert bytes(rows["conversion"].block).decode() == "\n".join(["Café", "two"] * 50)
    assert rows["conversion"].source_digest == warc.digest(body) and warc.digest(block).encode() in rows["metadata"].block


def test_warc_text_of_cut_off_responses():
    headers = [("Transfer-Encoding", "chunked"), ("Content-Encoding", "gzip")]
    assert warc.undo_codings(chunked(PAGE)[:-16], headers[:1]) == PAGE
    assert warc.undo_codings(chunked(PAGE)[:60], headers[:1]) == PAGE[:60 - len("64;note=1\r\n")]
    part = warc.undo_codings(gzip.compress(os.urandom(9000).hex().encode())[:5000], headers[1:])
    assert len(part) > 8000


def test_stages_keep_columns_and_single_copies(spark):
    texts = ["the house and the garden by the river in the light of day"] * 2 + [None, "12", "a wholly different line of words here"]
    docs = documents(spark, texts, lang="en", source="s", _pass="mine", found="too", row=7)
    docs = docs.unionByName(docs.where("doc_id = 4"))
    for stage in (stages.keep_known_languages, stages.drop_exact_copies, stages.drop_near_copies):
        docs = stage(docs)
        assert docs.columns == ["doc_id", "text", "lang", "source", "_pass", "found", "row"]
    assert sorted(r.doc_id for r in docs.collect()) == [1, 4]
    mixed = stages.mix_sources(docs).collect()
    assert {r.doc_id for r in mixed} == {1, 4} and {(r._pass, r.found, r.row) for r in mixed} == {("mine", "too", 7)}
    assert stages.tokenize(docs).count() == 2


def test_documents_without_any_language_label_stay(spark):
    docs = documents(spark, ["the house", None, "12 !", "été", ""], source="s").withColumn("lang", F.lit(None).cast("string"))
    assert sorted((r.doc_id, r.lang) for r in stages.keep_known_languages(docs).collect()) == [(0, None), (3, None)]


@pytest.mark.parametrize("stage", [stages.drop_exact_copies, stages.drop_near_copies])
def test_other_texts_of_an_id_stay_when_one_is_a_copy(spark, stage):
    copied, own = "the house and the garden by the river", "a wholly different line of words here"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own), (3, own + " too"), (1, own + " as well"), (None, copied)],
                                 "doc_id long, text string")
    left = [r.text for r in stage(docs).where("doc_id is not null").collect()]
    assert sorted(left) == sorted([copied, own, own + " too", own + " as well"])


def test_texts_with_very_many_matches(spark):
    text = "a1 é22 " * 100_000
    row = documents(spark, [text]).select(spans.find_spans(F.col("text"), "[0-9]+").alias("s")).first()
    assert [(s.start, s.end, s.value) for s in row.s] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)]


def test_pages_with_tags_that_never_close():
    page = "<p>One</p><b>two</b> < 3 " + "<p <a " * 200_000
    assert warc.page_text(page) == "One\ntwo < 3 " + "<p <a " * 199_999 + "<p <a"
