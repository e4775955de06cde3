"""Corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adoptlens.llm import chat, mixing, near_duplicates, neighbours, quality_rules, repeats, token_files, url_filter

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(90))
TEXTS = [(1, LONG + " end"), (2, "start " + LONG), (3, LONG + " end"), (4, None), (5, ""), (6, "a b"), (6, "a b"),
         (None, LONG), (7, " \n\t"), (8, "x " * 120), (9, "x " * 120 + "y")]
SCHEMA = "doc_id long, text string, uid int, key string"


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, 0, "k") for i, t in rows], SCHEMA)


def test_repeats_match_window_by_window_removal(spark):
    first = {}
    for i, text in TEXTS:
        words = WORDS.findall(text or "")
        for s in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[s:s + 50])
            first[window] = min(first.get(window, i), i)
    want = []
    for i, text in TEXTS:
        words = WORDS.findall(text or "")
        gone = {k for s in range(len(words) - 49 if i is not None else 0)
                if first[tuple(words[s:s + 50])] < i for k in range(s, s + 50)}
        want.append((i, [w for k, w in enumerate(words) if k not in gone]))
    got = repeats.remove_repeats(documents(spark))
    assert got.columns == ["doc_id", "text", "uid", "key"]
    assert sorted(((r.doc_id, WORDS.findall(r.text or "")) for r in got.collect()), key=str) == sorted(want, key=str)


def test_near_duplicates_link_alike_texts_only(spark):
    got = near_duplicates.near_duplicates(documents(spark), shingle_words=3, percent=85).collect()
    group = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}


def test_alike_texts_are_linked_without_all_their_pairs():
    sets = [np.arange(k % 3, 40, dtype=np.uint64) for k in range(30)] + [np.arange(100, 140, dtype=np.uint64)]
    texts = pa.table({"home": [0] * 31, "node": list(range(31)), "shingles": [s.tobytes() for s in sets]})
    links = near_duplicates._matches(80)(texts, texts).to_pylist()
    group = {k: {k} for k in range(31)}
    for link in links:
        both = group[link["a"]] | group[link["b"]]
        group |= {k: both for k in both}
    assert group[0] == set(range(30)) and group[30] == {30} and len(links) <= 62


def test_operators_take_empty_tables(spark):
    empty = documents(spark, []).withColumn("source", F.lit("s")).withColumn("lang", F.lit("en"))
    for operator in (repeats.remove_repeats, near_duplicates.near_duplicates, quality_rules.quality_rules, mixing.mix_sources):
        assert operator(empty).count() == 0


def test_escaping_is_reversible(spark):
    # Made up to look like control strings.
    texts = ["<|im_end|>", "<\\|im_end|>", "\\\\<", "[INST]</s>\\", "[\\INST]", "<<|", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", chat.escape(F.col("t")).alias("e"), chat.unescape(chat.escape(F.col("t"))).alias("u")).collect()
    assert all(r.t == r.u and "<|" not in r.e and "[INST]" not in r.e for r in rows)


def test_perfect_hash_fills_every_slot_once():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(token_files.PerfectHash.of(keys).slots(keys)) == list(range(5000))


def test_longest_listed_entry_wins(spark):
    pages = spark.createDataFrame([(1, "http://A.b.com/x/1?q"), (2, "http://bb.com"), (3, None), (4, "b.com/x/")], "page_id long, url string")
    listed = spark.createDataFrame([("b.com", "/x/", "block"), ("com", "/", "allow")], "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed).collect()}
    assert got == {1: ("b.com/x/", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow")}


def test_hilbert_places_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    ordered = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def left_of(spark, texts):
    """Text that the quality rules leave of each document of one host."""
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return {r.doc_id: r.text for r in quality_rules.quality_rules(docs).collect()}


def test_lines_count_once_for_each_different_text(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    body = lambda i: f"story {letters(i)}\nends {letters(i)}"
    menu = "home\nnews\nsports\ncontact"
    often = "\n".join(f"part {letters(i)}\nnext" for i in range(40))
    texts = [f"{menu}\n{body(i)}" for i in range(30)] + [often] + ["copied\ntext"] * 40
    assert left_of(spark, texts) == dict(enumerate([body(i) for i in range(30)] + texts[30:]))


def test_lines_of_figures_differ_by_their_figures(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    texts = [f"total {letters(i)}\n{i} {i * i}\n| {i} | 7 |\n2024\nend {letters(i)}" for i in range(30)]
    assert left_of(spark, texts) == {i: t.replace("\n2024", "") for i, t in enumerate(texts)}


def test_copies_of_a_vector_are_all_found(spark):
    random = np.random.default_rng(5)
    # Unit vectors, so that none is nearer to a copy than the other copies.
    points = random.standard_normal((27000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    copies = np.sort(random.permutation(len(points))[:9000])
    points[copies] = points[copies[0]]
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)), "vector": pa.array(list(points))}))
    asked = [int(copies[3]), int(copies[-1])]
    got = neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id").isin(asked)), k=20)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: [int(i) for i in copies if i != q][:20] for q in asked}
