"""Ids by the best sum of scores against the tokenizer library on whole texts."""

from __future__ import annotations

import random

from tokenizers import Tokenizer, models

from adoptlens.llm.piece_lattice import encode_scored_pieces

# Stated for the test; scores are quarters, so that different paths often have equal sums.
PIECES = [("<unk>", 0.0), ("a", -1.0), ("aa", -2.0), ("aaa", -2.75), ("b", -1.5), ("ab", -2.25), ("ba", -2.5), ("abba", -4.0),
          ("▁", -1.0), ("▁a", -2.0), ("bab▁a", -5.0), ("é", -3.0), ("c", -6.0), ("bcbcb", -4.5)]


def test_chunks_give_the_ids_of_the_whole_text(spark):
    draw = random.Random(5)
    texts = ["", None, "a", "x", "xyx", "b" * 5, "a" * 5, "a" * 6, "aaabx🦄é▁", "<unk>"]
    texts += ["".join(draw.choices("aab▁cxé🦄", [9, 9, 9, 4, 2, 1, 1, 1], k=draw.randrange(80))) for _ in range(150)]
    texts += ["a" * 2001, "abba▁" * 700, "x" * 300, "bcbcb" * 400]
    rows = list(enumerate(texts)) + [(2, "a"), (None, "ab" * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS chunk", "'own' AS ids")
    whole = Tokenizer(models.Unigram(PIECES, 0, False))
    expected = {i: whole.encode(text or "").ids for i, text in rows}
    for size in (5, 64):
        got = encode_scored_pieces(docs, PIECES, size=size).collect()
        assert len(got) == len(expected) and all(r.n_tokens == len(r.ids) for r in got)
        assert {r.doc_id: r.ids for r in got} == expected


def test_an_empty_table_has_no_ids(spark):
    assert encode_scored_pieces(spark.createDataFrame([], "doc_id long, text string"), PIECES).collect() == []
