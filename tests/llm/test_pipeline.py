"""All stages of the corpus pipeline in order, on the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizer files")
def test_pipeline_keeps_one_of_each_text(spark, odd_folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = corpus_pipeline.run(spark, odd_folder).collect()
    ids = [r.doc_id for r in rows]
    assert 0 < len(ids) < len(docs) and set(ids) <= set(docs)
    kept = [docs[i] for i in set(ids)]
    assert len(kept) == len(set(kept)) and all(kept)
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)
