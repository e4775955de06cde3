"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adoptlens.llm import periods


def every_run(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + q
                shorter = any(all(words[k] == words[k + r] for k in range(start, at + q - r)) for r in range(1, q))
                if length >= max(6, 4 * q) and not shorter:
                    found.append((start, length, q))
                start = at + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=7), st.integers(1, 9)), max_size=6), st.integers(0, 40))
def test_all_runs_are_found(parts, cut):
    words = [w for part, times in parts for w in part * times]
    texts = [words[:cut], words[cut:]]
    text = np.repeat([0, 1], [len(x) for x in texts])
    got = list(zip(*(x.tolist() for x in periods.word_runs(np.array(words, np.uint64) + np.uint64(7), text))))
    assert got == every_run(texts[0]) + [(a + len(texts[0]), n, q) for a, n, q in every_run(texts[1])]


def test_odd_and_very_long_texts(spark):
    long = "x y " + "a b c " * 200_000 + "z"
    texts = {1: None, 2: "", 3: " \n\t ", 4: "la " * 5, 5: "la\tla\nla la  la la end", 6: long, 7: long}
    docs = spark.createDataFrame([(k, v, "en") for k, v in [*texts.items(), (5, texts[5])]], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periods.find_runs(docs).collect()}
    assert got == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "la la la la la"), 5: ([(0, 6, 1)], "la end"),
                   6: ([(2, 600_000, 3)], "x y a b c z"), 7: ([(2, 600_000, 3)], "x y a b c z")}
    assert periods.find_runs(docs).count() == 8
    assert periods.run_digest(periods.find_runs(docs.where("false"))).count() == 0
    digest = periods.run_digest(periods.find_runs(docs.where("doc_id in (1, 5)"))).orderBy("doc_id").collect()
    assert tuple(digest[0])[:6] == (1, 0, None, None, None, None) and tuple(digest[1])[:6] == (5, 1, 0, 6, 1, 6000)
