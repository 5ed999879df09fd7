"""Copies, near copies, languages and token ids against plain versions of each rule. All texts are made up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoreline.llm import exact_dedup as X
from shoreline.llm import language_id as L
from shoreline.llm import near_dedup as N
from shoreline.llm import queries as Q
from shoreline.llm import sentencepiece_codec as S
from shoreline.llm.common import release_memory

ODD = [None, "", " \n\t", "A", "a", "é", "É", "a b", "x" * 200_000, "😀 漢字", "a b"]


def documents(spark, texts, **more):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({k: F.lit(v) for k, v in more.items()})


def test_fingerprints_combine_over_any_cut():
    text = os.urandom(3 * X.CHUNK_BYTES + 17)
    whole = X.fingerprint(text)
    for cut in (0, 1, X.CHUNK_BYTES, len(text) - 1):
        assert X.combine(X.fingerprint(text[:cut]), X.fingerprint(text[cut:]), cut) == whole


def test_parts_have_the_fingerprint_of_the_joined_text(spark):
    text = "Abc é " * 30_000
    parts = spark.createDataFrame([(1, k, text[k * 50_000:(k + 1) * 50_000]) for k in range(4)], "d long, k int, t string")
    whole = documents(spark, [text]).select(X.text_identity("text").alias("t")).first().t
    assert tuple(X.fingerprint_parts(parts, "d", "k", "t").first())[1:] == (whole.fingerprint, whole.n_bytes)


def test_exact_copies_of_odd_texts(spark):
    found = {r.doc_id: r for r in X.find_copies(documents(spark, ODD, kept="x", keep_id=1)).collect()}
    assert (found[0].keep_id, found[1].keep_id, found[1].kept, found[1].group_size) == (1, 1, True, 2)
    assert (found[3].keep_id, found[4].kept) == (4, True)
    assert found[5].kept and found[6].kept  # only A-Z are lower-cased
    assert X.find_copies(documents(spark, [])).count() == 0


def test_colliding_fingerprints_do_not_join_texts(spark, monkeypatch):
    monkeypatch.setattr(X, "text_identity", lambda text: F.struct(
        F.lit(1).cast("long").alias("fingerprint"), F.lit(1).cast("long").alias("n_bytes"),
        F.sha2(F.col(text).cast("binary"), 256).alias("text_sha256")))
    assert sorted((r.doc_id, r.keep_id) for r in X.find_copies(documents(spark, ["a", "b", "a"])).collect()) == [(0, 2), (1, 1), (2, 2)]


def plain_groups(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_groups_equal_comparing_all_pairs(spark):
    random.seed(5)
    texts = [*ODD[:8], "one two", "one two", "one"]
    for _ in range(6):
        base = [f"w{random.randrange(500)}" for _ in range(120)]
        for changes in range(0, 24, 2):
            words = list(base)
            for at in random.sample(range(120), changes):
                words[at] = f"n{random.randrange(10**6)}"
            texts.append(" ".join(words))
    found = {r.doc_id: r.component_id for r in N.near_groups(documents(spark, [t and t.lower() for t in texts], component=1),
                                                             width=3, percent=85).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups([t and t.lower() for t in texts], 3, 85)
    assert N.near_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n", [1, 3, 40, 5000])
def test_sketches_fill_and_estimate_similarity(n):
    random.seed(n)
    values = np.array(random.sample(range(10**12), 2 * n), np.uint64)
    a, b = N.sketch(values[:int(1.5 * n) or 1], 240), N.sketch(values[n // 2:], 240)
    assert (a != np.iinfo(np.uint64).max).all() and (b != np.iinfo(np.uint64).max).all()
    if n > 10:
        assert abs((a == b).mean() - 0.5) < 0.15


def test_languages(spark):
    rows = [(i, t, c) for i, (t, c) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = L.train(docs)
    asked = documents(spark, ["The garden", "Der Garten", None, "", "½ ² ①", "the " * 50_000])
    assert [r.p.lang_pred for r in asked.select("doc_id", L.identify("text", model, spark).alias("p")).orderBy("doc_id").collect()] \
        == ["en", "de", "und", "und", "und", "en"]
    none = L.train(docs.where("false"))
    assert asked.select(L.identify("text", none, spark).alias("p")).first().p.lang_pred == "und"


def test_chances_after_any_context_sum_to_one():
    counts = np.random.default_rng(1).integers(0, 3, (6, 6, 6)).astype(float)
    counts[2] = 0
    assert np.allclose(np.exp2(-L.code_lengths(counts)).sum(axis=-1), 1)


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random.seed(2)
    parts = ["a", "the", " ", "   ", "\n", "▁", "é", "漢", "😀", "<s>", "</s>", "tion", ".", "　", "\r", "0"]
    texts = [*ODD, *["".join(random.choices(parts, k=random.randrange(12))) for _ in range(400)]]
    rows = documents(spark, texts).select("doc_id", S.encode_text("text", path).alias("ids")) \
        .withColumn("back", S.decode_ids("ids", path)).collect()
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.ids, row.back) == (expected, library.decode(expected))


def test_packed_ids_and_decoded_text_come_from_one_pass(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = S.encode_documents(documents(spark, ODD), ["doc_id"], "text", path, packed=True).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        expected = library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.decoded) == (expected, library.decode(expected))


def test_token_digests_need_one_python_process_for_each_task(spark, tiny):
    plan = Q.token_digests(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_a_task_holds_the_shingle_sets_of_few_documents():
    texts = [f"some words of document {k}".encode() for k in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000), pa.int64()), pa.array(texts)], ["id", "text"])
    pieces = [(ids.to_pylist(), [len(s) for s in found]) for ids, found in N._shingle_sets(iter([batch]), 3)]
    assert max(len(ids) for ids, _ in pieces) <= 256
    assert [i for ids, _ in pieces for i in ids] == list(range(3000)) and {n for _, sizes in pieces for n in sizes} == {3}


def test_freed_memory_goes_back_to_the_system():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * 4096

    blocks = [bytearray(b"x" * 60_000) for _ in range(3000)]
    # The last block keeps the C library from shrinking its heap by itself.
    last, full = blocks[-1], resident()
    del blocks
    release_memory()
    assert len(last) == 60_000 and full - resident() > 100_000_000
