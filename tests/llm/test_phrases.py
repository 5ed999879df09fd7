"""Collocations against counting every phrase in one place. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from shoreline.llm import phrases as P
from shoreline.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows, longest=3):
    """Occurrences and smallest document id of each phrase, by (language, words)."""
    times, seen = Counter(), {}
    for key, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            times[lang or "und", ()] += len(words)
            for n in range(1, longest + 1):
                for k in range(len(words) - n + 1):
                    phrase = (lang or "und", tuple(words[k:k + n]))
                    times[phrase] += 1
                    seen[phrase] = min(seen.get(phrase, key), key)
    return times, seen


def plain_collocations(rows, top=2000, least=10):
    times, seen = plain_counts(rows)
    found = {p: a for p, a in times.items() if len(p[1]) > 1 and a >= least}
    hidden = {(lang, words[i:j]) for (lang, words), b in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
              if j - i < len(words) and 100 * b >= 50 * found[lang, words[i:j]]}
    scored = []
    for (lang, words), a in found.items():
        if (lang, words) not in hidden:
            cuts = [(1_000_000 * a * a // (times[lang, words[:k]] * times[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((lang, -score, -a, " ".join(words).encode(), times[lang, words[:k]], times[lang, words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            text = phrase.decode()
            out.append((lang, rank[lang], text, -a, left, right, times[lang, ()], -score, seen[lang, tuple(text.split(" "))]))
    return out


def found_rows(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_rows(n, seed=1):
    rng = random.Random(seed)
    words = ["a", "B", "b", "é", "É", "漢", "x" * 300, "y" * 300, "to", "be", "or", "\x01", "'s", "　"]
    gaps = [" ", " ", " ", "  ", "\t ", ". ", ",", "\n", "\r\n", " ! "]
    return [(k, rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for k in range(n)]


def test_collocations_equal_plain_counting(spark):
    rows = [*made_up_rows(300), (1000, "en", None), (1001, None, ""), (1002, "fr", " .\t"), (1003, "en", "to be " * 30_000), (1004, "en", "z" * 1_200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "'x' as phrase", "1 as a")
    assert found_rows(P.collocations(docs.repartition(6))) == sorted(plain_collocations(rows))
    assert found_rows(P.collocations(docs, top=3)) == sorted(plain_collocations(rows, top=3))
    assert P.collocations(docs.where("false")).count() == 0


def test_colliding_fingerprints_are_told_apart_by_their_text():
    """Here all phrases share one fingerprint."""
    texts = [b"one two one two one", b"two " * 9 + b"q" * 400 + b" " + b"q" * 399 + b"p"]
    found = P.Phrases(texts, ["en", "en"])
    words = [found.text(k, 1) for k in range(len(found.starts))]
    for k in range(len(words)):
        same = found.differs(P.np.full(len(words), k), P.np.arange(len(words)), 1)
        assert same.tolist() == [words[k] != w for w in words]


def test_a_task_holds_few_texts_at_once():
    texts = [b"ab " * 100_000] * 20
    batch = P.pa.RecordBatch.from_arrays([P.pa.array(range(20)), P.pa.array(["en"] * 20), P.pa.array(texts)], ["id", "lang", "text"])
    held = [(ids, sum(map(len, found))) for ids, _, found in P._slices(iter([batch]))]
    assert [k for ids, _ in held for k in ids] == list(range(20)) and max(size for _, size in held) < 2_500_000


def test_fingerprints_do_not_depend_on_the_place():
    word = b"w" * 70_000
    found = P.Phrases([b" ".join([b"ab cd", word, b"ab   cd", word] * 9)], ["en"])
    keys = [found.fingerprints(n) for n in (1, 2, 3)]
    for n, hashes in enumerate(keys, 1):
        by_text = {}
        for k, value in enumerate(hashes.tolist()):
            assert by_text.setdefault(found.text(k, n), value) == value
        assert len(set(by_text.values())) == len(by_text)


def test_packed_counts_take_few_bytes():
    rng = P.np.random.default_rng(1)
    keys = P.np.unique(rng.integers(0, 1 << 32, 1_000_000, P.np.uint32))
    times = rng.geometric(0.8, len(keys))
    size = 0
    for _, a, b in P._share_edges(keys >> P.np.uint32(22)):
        packed = P._pack_counts(keys[a:b], times[a:b])
        found = P._unpack_counts(packed)
        assert (found[0] == keys[a:b]).all() and (found[1] == times[a:b]).all()
        size += len(packed)
    assert size < 3 * len(keys)


def test_counts_handed_over_in_parts_add_up(spark, monkeypatch):
    rows = made_up_rows(200, seed=2)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    for name in ("_BYTES_AT_ONCE", "_PHRASES_AT_ONCE", "_TEXT_AT_ONCE"):
        monkeypatch.setattr(P, name, 1000)
    assert found_rows(P.collocations(docs)) == sorted(plain_collocations(rows))


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_021, 9_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(
        P.F.call_function("div", P.F.lit(1_000_000).cast("decimal(7,0)") * P._exact("a") * P._exact("a"), P._exact("l") * P._exact("r"))).first()
    assert row[0] == 1_000_000 * a * a // (left * right)


def test_query_equals_plain_counting(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "lang", "text").collect()]
    expected = sorted(plain_collocations(rows))
    assert found_rows(queries.document_collocations(spark, tiny)) == expected and len(expected) > 20
