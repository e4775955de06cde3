"""Language identification on invented languages, whose texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa

from adoptlens.llm import languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "sé"], "bb": ["str", "ung", "ach", "ein", "tz"], "cc": ["ка", "то", "ми", "ра", "се"]}


def text(lang: str, words: int, seed: int) -> str:
    rand = random.Random(f"{lang}{seed}")
    return " ".join("".join(rand.choices(SYLLABLES[lang], k=rand.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_and_odd_texts(spark):
    labelled = spark.createDataFrame([(text(lang, 40, n), lang) for lang in SYLLABLES for n in range(60)]
                                     + [(None, "aa"), ("", "bb"), ("kato", None)], "text string, lang string")
    asked = [(i, text(lang, 12, 1000 + i), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, " 12 .. \n 3", "und"), (103, "ungachein " * 100_000, "bb"), (0, asked[0][1], "aa")]
    docs = spark.createDataFrame(asked + odd, "doc_id long, text string, language string")
    found = languages.identify_languages(docs.select("doc_id", "text", "language"), labelled, least_score=0.0).collect()
    want = {i: lang for i, _, lang in asked + odd}
    assert len(found) == len(asked) + len(odd)
    assert all(r.language == want[r.doc_id] and 0 <= r.score <= 1 for r in found)
    assert all(r.score == 0 for r in found if r.language == "und")
    # Letters of no language learned are no surer than chance.
    foreign = spark.createDataFrame([(1, "ωψξζ " * 30)], "doc_id long, text string")
    assert languages.identify_languages(foreign, labelled).first().language == "und"
    assert {r.language for r in languages.identify_languages(docs, labelled.where("false")).collect()} == {"und"}
    assert languages.identify_languages(docs.where("false"), labelled).count() == 0


def test_chances_of_all_next_characters_add_up_to_one():
    import numpy as np
    counts = {}
    for lang in ("aa", "bb"):
        keys, _ = languages.sequences(pa.array([text(lang, 200, 1)]))
        counts[lang] = np.unique(keys, return_counts=True)
    models = languages.Models(counts)
    letters = models.known[0]
    for context in [0, *models.contexts[-1][:20]]:
        total = np.exp(models.log_chances((context << languages.BITS) | letters)).sum(0)
        # What is missing belongs to characters never seen.
        assert (total <= 1 + 1e-9).all() and (total > 0.9).all()
