"""Removal of long passages that repeat across documents.

Seed and extend, without comparing documents in pairs:

1. *Seeds.*  Every window of `min_words` words is represented by its smallest k-gram hash, so
   equal windows always share their seed.  Neighbouring windows with the same seed form a run.
2. *Extension.*  A run is extended both ways to all words its windows cover.  Where a document
   with a smaller id has the same extended run, the whole run repeats.
3. *Ends of repeats.*  Runs that share a seed but differ in their surroundings hold the ends of
   maximal repeats.  Only the first document of each distinct run is compared there, window by
   window: the first holder of any window always has a run that no earlier document has.

Rows grow with the text, never with the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm.lineage import apart, cut
from adoptlens.llm.words import (GAP_PATTERN, WORD_PATTERN, batches, span_hashes, word_hashes,
                                 word_starts)
from adoptlens.sources.tables import read_table

SEED_WORDS = 10

_RUNS = "uid long, doc_id long, seed long, run long, begin int, windows int"
_WINDOWS = "uid long, doc_id long, seed long, window long, begin int"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def _seed_runs(min_words: int):
    """Task function: the runs of windows that share a seed, for every text."""
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            hashes, first = word_hashes(batch.column("text"))
            if len(hashes) < min_words:
                continue
            at = np.arange(len(hashes) - SEED_WORDS + 1)
            seed = _rolling_min(span_hashes(hashes, at, at + SEED_WORDS), min_words - SEED_WORDS + 1)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))[:len(seed)]
            inside = np.arange(len(seed)) + min_words <= first[text + 1]
            new = np.ones(len(seed), bool)
            new[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
            begin = np.flatnonzero(new & inside)
            if not len(begin):
                continue
            # A run ends before the next one begins, or where the text's last window is.
            last = np.minimum(np.append(begin[1:], len(seed)), first[text[begin] + 1] - min_words + 1)
            row = text[begin]
            yield pa.RecordBatch.from_arrays(
                [batch.column("uid").take(pa.array(row)), batch.column("doc_id").take(pa.array(row)),
                 _signed(seed[begin]), _signed(span_hashes(hashes, begin, last + min_words - 1)),
                 pa.array((begin - first[row]).astype(np.int32)),
                 pa.array((last - begin).astype(np.int32))],
                ["uid", "doc_id", "seed", "run", "begin", "windows"])
    return run


def _single_windows(min_words: int):
    """Task function: every window of the given runs."""
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            hashes, first = word_hashes(batch.column("text"))
            runs = batch.column("runs")
            row = runs.value_parent_indices().to_numpy()
            runs = runs.flatten()
            seed, begin, windows = (runs.field(i).to_numpy() for i in range(3))
            of = np.repeat(np.arange(len(runs)), windows)
            at = begin[of] + np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = at + first[row[of]]
            for lo in range(0, len(of), 1 << 18):
                part = slice(lo, lo + (1 << 18))
                of_row = pa.array(row[of[part]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("uid").take(of_row), batch.column("doc_id").take(of_row),
                     pa.array(seed[of[part]]),
                     _signed(span_hashes(hashes, start[part], start[part] + min_words)),
                     pa.array(at[part].astype(np.int32))],
                    ["uid", "doc_id", "seed", "window", "begin"])
    return run


def _without(text: str, spans: list[dict]) -> str:
    """`text` without the given spans of words; the space around them stays as it is."""
    data = text.encode()
    starts = np.append(word_starts(data), len(data))
    kept, at = [], 0  # words before `at` are dealt with
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if begin > at:
            kept.append(data[starts[at] if at else 0:starts[begin]])
        at = max(at, end)
    kept.append(data[starts[at] if at else 0:])
    return b"".join(kept).decode()


def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([None if s is None else _without(t, s)
                     for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Word spans of each document that an earlier one also has.

    Takes `uid` (one value per distinct row), `doc_id` and `text`; returns `uid` and `spans`
    for the documents that have any.  A span is covered by windows of `min_words` words that
    also begin in a document with a smaller `doc_id`."""
    texts = docs.where("doc_id is not null and text is not null").select("uid", "doc_id", "text")
    runs = texts.mapInArrow(_seed_runs(min_words), _RUNS)
    common = (runs.groupBy("seed")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                   (F.min("run") != F.max("run")).alias("varied"))
              .where("low < high").select(apart("seed").alias("key"), "varied"))
    shared = cut(runs.withColumn("key", apart("seed")).join(common, "key").drop("key"))
    firsts = (shared.groupBy("seed", "run").agg(F.min("doc_id").alias("first_doc"))
              .select(apart("seed").alias("key"), "run", "first_doc"))
    marked = shared.withColumn("key", apart("seed")).join(firsts, ["key", "run"])
    whole = marked.where("doc_id > first_doc").select(
        "uid", "begin", (F.col("begin") + F.col("windows") + (min_words - 1)).alias("end"))

    ends = (marked.where("doc_id = first_doc and varied").groupBy("uid")
            .agg(F.collect_set(F.struct("seed", "begin", "windows")).alias("runs"))
            .select(apart("uid").alias("key"), "runs"))
    windows = cut(texts.withColumn("key", apart("uid")).join(ends, "key").drop("key")
                  .mapInArrow(_single_windows(min_words), _WINDOWS))
    earliest = (windows.groupBy("seed", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select(apart("seed").alias("key"), "window", "low"))
    parts = (windows.withColumn("key", apart("seed")).join(earliest, ["key", "window"])
             .where("doc_id > low").select("uid", "begin", (F.col("begin") + min_words).alias("end")))
    return (whole.unionByName(parts).distinct()
            .groupBy("uid").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def remove_repeats(docs: DataFrame, min_words: int = 50, into: str = "text") -> DataFrame:
    """Documents without the passages that documents with a smaller `doc_id` also have.

    A word goes if some window of `min_words` consecutive words that covers it also begins in
    a document with a smaller `doc_id`; windows are judged on the input.  The result has all
    columns of `docs` and the remaining text in column `into`; white space that isn't removed
    stays.  Null texts stay null.  Rows without a `doc_id` neither lose words nor make others
    lose any, and rows that repeat a `doc_id` don't count against each other."""
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text"), F.xxhash64("doc_id", "text").alias("uid"))
    spans = repeated_spans(packed, min_words).select(apart("uid").alias("key"), "spans")
    joined = packed.withColumn("key", apart("uid")).join(spans, "key", "left")
    left = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        F.arrow_udf(_cut_spans, "string")(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans")))
    return joined.select(F.col("row").withField(into, left).alias("row")).select("row.*")


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many repeat earlier documents, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = lambda name: F.coalesce(F.regexp_count(name, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    kept = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), GAP_PATTERN, " "))
    return (remove_repeats(docs, into="kept")
            .select("doc_id", words("text").alias("n_words"), words("kept").alias("n_left"),
                    F.sha2(kept, 256).alias("kept_sha256"))
            .select("doc_id", "n_words", (F.col("n_words") - F.col("n_left")).alias("n_removed"), "kept_sha256"))
