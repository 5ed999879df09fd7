"""The whole pipeline on the smallest tables."""

import os

import corpus_pipeline
import sentencepiece

from shoreline.llm import exact_dedup


def test_pipeline_keeps_one_copy_of_each_text_and_tokenizes_it(spark, tiny):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = corpus_pipeline.run(spark, tiny).select("doc_id", "token_ids").collect()
    kept = {r.doc_id for r in found}
    assert len(found) > len(kept) > len(docs) / 2  # some documents are repeated for the mix
    assert all(r.token_ids == model.encode(docs[r.doc_id].text, add_bos=True, add_eos=True) for r in found)
    copies = {r.doc_id: r.keep_id for r in exact_dedup.find_copies(spark.read.parquet(f"{tiny}/documents.parquet")).collect()}
    assert len({copies[k] for k in kept}) == len(kept)
    assert all(any(map(str.isalpha, docs[k].text)) for k in kept)
