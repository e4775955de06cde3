"""Toxicity scores from the words of two classes, smoothed as in Kneser-Ney language models.

A word counts once per document.  What a class has seen too rarely falls back on the beginning of
the word, counted by how many different words continue it, and then on counts of the whole
corpus, which both classes share.  So an inflected form that no labelled text has is still known
by its stem.  A text's evidence is the sum of its clearly toxic log ratios, normalised by length;
it is calibrated to a probability on labelled texts that were not counted.

Words are known by their full hash.  For a word that no labelled text holds, the shared counts
cancel out of the ratio, so only words of labelled texts are counted in the corpus, and the
labelled sample bounds what goes to each executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm.lineage import apart
from adoptlens.llm.words import batches, mix, word_hashes
from adoptlens.sources.tables import read_table

#: Bytes of a word that count as its beginning.
STEM_BYTES = 5
#: Labelled documents per class that are counted, and those that calibrate the score.
TRAINING_DOCUMENTS, CALIBRATION_DOCUMENTS = 20_000, 20_000
#: Taken off every count of a class and given to what it falls back on.
DISCOUNT = 1.0
#: Least log ratio of a word that counts as evidence: below it, subject and language speak.
EVIDENCE = 3.0


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word and of its beginning, and each word's text."""
    words, first = word_hashes(texts, lower=True)
    stems, _ = word_hashes(texts, lower=True, stem=STEM_BYTES)
    return words.view(np.int64), stems.view(np.int64), np.repeat(np.arange(len(texts)), np.diff(first))


def _once(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `_grams`, with each different word of a text once."""
    words, stems, text = _grams(texts)
    _, at = np.unique(mix(words.view(np.uint64) + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    return words[at], stems[at], text[at]


def _find(known: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Place of each gram among the sorted `known`, or -1."""
    if not len(known):
        return np.full(len(grams), -1)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, at, -1)


def _class_counts(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that hold each word."""
    for batch in batches(table, "text", 32 << 20):
        words, stems, text = _once(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[text]
        held, first, at = np.unique(words, return_index=True, return_inverse=True)
        sums = [np.bincount(at[toxic == k], minlength=len(held)).astype(np.int64) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, stems[first], *sums)], ["word", "stem", "ordinary", "toxic"])


def _corpus_counts(known):
    """Task function: documents that hold each known word (kind 0), the same summed over all words
    of each known beginning (kind 1), and over all words (kind 2)."""
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(len(x), np.int64) for x in known.value] + [np.zeros(1, np.int64)]
        for batch in batches(table, "text", 32 << 20):
            *grams, _ = _once(batch.column("text"))
            for total, names, found in zip(sums, known.value, grams):
                at = _find(names, found)
                total += np.bincount(at[at >= 0], minlength=len(names))
            sums[2] += len(grams[0])
        for kind, total in enumerate(sums):
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), kind, np.int32)), pa.array(held), pa.array(total[held])],
                                             ["kind", "place", "documents"])
    return run


class Models:
    """Log-likelihood ratio of each word, toxic to ordinary.

    `words` and `stems` are sorted hashes, `stem_of` has each word's place in `stems`, `classes`
    the documents of each class that hold each word, and `everywhere` the counts of the corpus
    for words, for beginnings and in total."""

    def __init__(self, words: np.ndarray, stems: np.ndarray, stem_of: np.ndarray,
                 classes: list[np.ndarray], everywhere: list[np.ndarray]):
        def discounted(counts):
            kept = np.maximum(counts - DISCOUNT, 0) / max(1.0, counts.sum())
            return kept, 1 - kept.sum()

        all_words, all_stems, total = (np.maximum(x, 1) for x in everywhere)
        by_word, by_stem, by_none = [], [], []
        for counts in classes:
            kept, rest = discounted(np.bincount(stem_of, counts > 0, len(stems)))
            begins = kept + rest * all_stems / total
            seen, left = discounted(counts)
            by_word.append(np.log(seen + left * begins[stem_of] * all_words / all_stems[stem_of]))
            by_stem.append(np.log(left * begins))
            by_none.append(np.log(left * rest))
        self.words, self.stems = words, stems
        # The last value is for what isn't known.
        self.by_word = (by_word[1] - by_word[0]).astype(np.float32)
        self.by_stem = np.append(by_stem[1] - by_stem[0], by_none[1] - by_none[0]).astype(np.float32)

    def ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Evidence for toxicity (a sum of log ratios) and number of words of each text."""
        words, stems, text = _grams(texts)
        at = _find(self.words, words)
        ratio, new = np.zeros(len(words), np.float32), at < 0
        ratio[~new] = self.by_word[at[~new]]
        ratio[new] = self.by_stem[_find(self.stems, stems[new])]
        return (np.bincount(text, np.where(ratio > EVIDENCE, ratio, 0.0), len(texts)),
                np.bincount(text, minlength=len(texts)))


def features(ratio: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Mean ratio of a word, and the ratio in units of its usual scatter."""
    words = np.maximum(words, 1)
    return np.stack([ratio / words, ratio / np.sqrt(words), np.ones(len(words))], 1)


def calibrate(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, lightly held towards zero, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (label - p) - 1e-2 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights)), slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with `toxicity`, the probability that a text is toxic.

    `labels` has `doc_id` and `toxic` (0 or 1; null rows are left out).  At most
    TRAINING_DOCUMENTS of each class are counted, and a fifth of the labelled documents, up to
    CALIBRATION_DOCUMENTS, calibrate.
    Word counts shared by both classes come from all documents.  Null and empty texts get the
    score of a text without evidence; without labels of both classes every score is 0.5 or
    the only class's share."""
    spark = docs.sparkSession
    known = (labels.where("toxic in (0, 1)").groupBy(apart(F.col("doc_id").cast("long")).alias("key"))
             .agg(F.max("toxic").cast("int").alias("toxic")))
    draw = F.pmod(F.xxhash64("key", F.lit(5)), F.lit(1_000_000)) / F.lit(1e6)
    known = known.withColumn("calibrates", F.pmod(F.xxhash64("key"), F.lit(5)) == 0).withColumn("draw", draw)
    sizes = {(r[0], r[1]): r[2] for r in known.groupBy("calibrates", "toxic").count().collect()}
    share = [min(1.0, TRAINING_DOCUMENTS / sizes.get((False, k), 1)) for k in (0, 1)]
    counted = ~F.col("calibrates") & (F.col("draw") < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    texts = docs.select(apart(F.col("doc_id").cast("long")).alias("key"), "text")
    # Both samples have bounded numbers of rows of two numbers: no text moves to meet them.
    counts = (texts.join(F.broadcast(known.where(counted).select("key", "toxic")), "key").select("text", "toxic")
              .mapInArrow(_class_counts, "word long, stem long, ordinary long, toxic long")
              .groupBy("word", "stem").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    # At most the different words of the labelled sample.
    table = counts.toArrow().sort_by("word")
    words, stem, *classes = (table[c].to_numpy() for c in ("word", "stem", "ordinary", "toxic"))
    stems, stem_of = np.unique(stem, return_inverse=True)
    names = spark.sparkContext.broadcast((words, stems))
    found = (texts.select("text").mapInArrow(_corpus_counts(names), "kind int, place long, documents long")
             .groupBy("kind", "place").agg(F.sum("documents").alias("documents")).toArrow())
    kind, place, documents = (found[c].to_numpy() for c in ("kind", "place", "documents"))
    everywhere = [np.zeros(n) for n in (len(words), len(stems), 1)]
    for k, sums in enumerate(everywhere):
        sums[place[kind == k]] = documents[kind == k]
    models = spark.sparkContext.broadcast(Models(words, stems, stem_of, classes, everywhere))

    def ratios(texts: pa.Array) -> pa.Array:
        parts = [models.value.ratios(texts.slice(lo, 1000)) for lo in range(0, len(texts), 1000)]
        ratio, n = (np.concatenate(x) for x in zip(*parts))
        return pa.StructArray.from_arrays([pa.array(ratio), pa.array(n.astype(np.int64))], ["ratio", "words"])

    evidence = F.arrow_udf(ratios, "ratio double, words long")
    held = sum(v for k, v in sizes.items() if k[0])
    sample = known.where(F.col("calibrates") & (F.col("draw") < min(1.0, CALIBRATION_DOCUMENTS / max(1, held))))
    seen = (texts.join(F.broadcast(sample.select("key", "toxic")), "key").select("toxic", evidence("text").alias("e"))
            .select("toxic", "e.ratio", "e.words").toPandas())
    weights = [float(w) for w in calibrate(features(seen["ratio"].to_numpy(float), seen["words"].to_numpy(float)),
                                           seen["toxic"].to_numpy(float))]
    words = F.greatest(F.col("e.words"), F.lit(1))
    score = 1 / (1 + F.exp(-(weights[0] * F.col("e.ratio") / words + weights[1] * F.col("e.ratio") / F.sqrt(words) + weights[2])))
    return (docs.select(F.struct("*").alias("row"), evidence("text").alias("e"))
            .select(F.col("row").withField("toxicity", score).alias("row")).select("row.*"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    return (score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
