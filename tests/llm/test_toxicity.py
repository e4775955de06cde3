"""Toxicity scores on made-up words, odd rows included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from adoptlens.llm.toxicity import score_toxicity
from adoptlens.llm.words import word_hashes


def test_inflected_forms_are_known_by_their_beginning(spark):
    # Made up: "grumpf" with changing endings marks the toxic texts.
    text = lambda i, bad: " ".join([f"plain{(i * k) % 37} text" for k in range(1, 30)] + [f"grumpf{i}{k}" for k in range(4 * bad)])
    docs = [(i, text(i, i % 2), "x") for i in range(400)] + [(None, "a", "x"), (900, None, "x"), (901, "", "x"), (901, "", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels)
    assert got.columns == ["doc_id", "text", "toxic", "toxicity"]
    rows = got.collect()
    assert len(rows) == 404 and all(0 <= r.toxicity <= 1 for r in rows)
    assert all((r.toxicity >= 0.5) == bool(r.doc_id % 2) for r in rows if r.doc_id is not None and 300 <= r.doc_id < 400)


def test_no_labels_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_toxicity(docs, labels).first().toxicity == 0.5
    assert score_toxicity(docs.where("false"), labels).count() == 0


def test_words_are_no_evidence_for_unrelated_ones(spark):
    # Made up: "zorgle" marks the toxic texts.  Another word has the same last 20 bits of its hash,
    # and one more begins like it, but a single word doesn't make a beginning toxic.
    names = [f"{i}" for i in range(6_000_000)]
    last = lambda x: word_hashes(pa.array(x), lower=True)[0] & np.uint64((1 << 20) - 1)
    alike = names[np.flatnonzero(last(names) == last(["zorgle"]))[0]]
    plain = lambda i: " ".join(f"plain{(i * k) % 37} text" for k in range(1, 30))
    rows = [(i, plain(i) + " zorgle" * (10 * (i % 2))) for i in range(300)]
    rows += [(900 + k, plain(2) + f" {word}" * 10) for k, word in enumerate(["text", alike, "zorglx", "zorgle"])]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels).where("doc_id >= 900").collect()}
    assert got[900] == got[901] == got[902] < 0.5 < got[903]
