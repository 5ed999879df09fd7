"""Token files against the tokenizer's own library. All texts are made up."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shoreline.llm import queries
from shoreline.llm import token_files as K

PARTS = ["a", "The", " ", "   ", "\n", "'s", "é", "é", "漢", "😀", "<|endoftext|>", "<|x|>", "tion", ".", "　", "\r", "\x1f", "\x85",
         "0", "12", "́", "Σ", "İ", "\x0b", "don't", "ß"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_files(texts, tokenizer_path, end_id=2):
    """(id, start, number, checksum) of texts in order of their id."""
    library, start, out = Tokenizer.from_file(tokenizer_path), 0, []
    for key, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def read_back(df):
    return [(r.doc_id, r.start, r.n_tokens, zlib.crc32(np.array(r.token_ids, "<u4").tobytes())) for r in df.orderBy("start").collect()]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_files_hold_what_the_library_encodes(spark, scratch, tokenizer_path, encoding):
    random.seed(4)
    texts = [None, "", " \n", "x" * 30_000, "word " * 50_000, *["".join(random.choices(PARTS, k=random.randrange(14))) for _ in range(600)]]
    rows = [(3 * k - 100, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(random.sample(rows, len(rows)), "doc_id long, text string").selectExpr("*", "1 as part", "2 as id")
    K.write_token_files(docs.repartition(7), f"{scratch}/t", tokenizer_path, 2, encoding=encoding)
    assert read_back(K.read_token_files(spark, f"{scratch}/t")) == plain_files(rows, tokenizer_path)


def test_repeated_and_missing_ids(spark, scratch, tokenizer_path):
    docs = spark.createDataFrame([(None, "b"), (1, "a a"), (1, "a a"), (1, "c"), (None, None)], "doc_id long, text string")
    K.write_token_files(docs, f"{scratch}/t", tokenizer_path, 2)
    found = read_back(K.read_token_files(spark, f"{scratch}/t"))
    assert [r[0] for r in found] == [None, None, 1, 1, 1] and [r[1] for r in found] == list(np.cumsum([0, *[r[2] for r in found]])[:-1])
    K.write_token_files(docs.where("false"), f"{scratch}/none", tokenizer_path, 2)
    assert K.read_token_files(spark, f"{scratch}/none").count() == 0


def test_tokenizers_that_encode_spaces_are_refused():
    with pytest.raises(ValueError):
        K.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_in_use_are_encoded_once(tokenizer_path, monkeypatch):
    library, texts = Tokenizer.from_file(tokenizer_path), ["The café, don't 12.5", "a <|x|> b\x01c »é.", "The café, b"]
    table, asked = K.WordIds(tokenizer_path), []
    monkeypatch.setattr(K, "_TABLE_CHARS", 16)
    encode = table._encode_parts
    monkeypatch.setattr(table, "_encode_parts", lambda parts: (asked.append(parts), encode(parts)))
    for text in texts:
        assert np.frombuffer(table.encode(text.encode()), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    # The second text began a new table; the words of the first are still known.
    assert asked[2] == {"b"}
    assert K.word_ids(tokenizer_path) is K.word_ids(tokenizer_path)


def test_letters_with_accents_go_straight_to_the_model(tokenizer_path, monkeypatch):
    library, table, asked, ids = Tokenizer.from_file(tokenizer_path), K.WordIds(tokenizer_path), [], K._ids
    monkeypatch.setattr(K, "_ids", lambda tokenizer, text: (asked.append(text), ids(tokenizer, text))[1])
    text = "Éclair ÀÖØÞ größer ÿ naïve, Ab"
    assert np.frombuffer(table.encode(text.encode()), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert asked == [","]


def test_files_allow_selective_reads(spark, scratch, tokenizer_path):
    docs = spark.range(40_000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> hash(id, i))) as text")
    K.write_token_files(docs.coalesce(2), f"{scratch}/t", tokenizer_path, 2, row_group_bytes=1 << 20, page_rows=500)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/t/*.parquet")]
    tokens = [m.row_group(g).column(4) for m in files for g in range(m.num_row_groups)]
    assert len(tokens) > len(files) and all(c.has_column_index and c.has_offset_index for c in tokens)
    assert all("RLE_DICTIONARY" in c.encodings or "PLAIN_DICTIONARY" in c.encodings for c in tokens)
    plan = K.read_token_files(spark, f"{scratch}/t").where("doc_id = 77").select("start", "n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,77)" in plan and "token_ids:array" not in plan.split("Physical Plan")[1]


def test_query_equals_the_library(spark, tiny, tokenizer_path):
    texts = sorted(tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect())
    found = queries.document_token_files(spark, tiny).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(tuple(r) for r in found.collect()) == plain_files(texts, tokenizer_path)
