"""Language identification by interpolated Kneser-Ney models of characters, one per language.

A text is read as lower-case letters, with one space for whatever stands between words.  Each model
tells how likely the next character is after the three before it.  What a language has seen too
rarely falls back on shorter contexts, where a character counts by how many different ones it
follows.  The models lie side by side in sorted arrays of hashed character sequences.

The language with the lowest cross-entropy per character wins.  How sure that is comes from texts
kept back for calibration.  Random letters compete as one more language, so a text that fits none
of those learned gets a low score and can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm.lineage import cut
from adoptlens.llm.words import batches, text_buffers
from adoptlens.sources.tables import read_table

UNKNOWN = "und"
#: Characters in a sequence, and bits for each: letters up to U+7FFD keep numbers of their own.
ORDER, BITS = 4, 15
#: Sequences that the models may hold together.  All are counted; beyond this, the rarest are
#: left to their shorter contexts, so that the models always fit an executor.
MODEL_SEQUENCES = 1_000_000
#: Labelled texts that calibrate the score.
CALIBRATION_TEXTS = 20_000
#: Sequences that a task holds before it passes their counts on.
_HELD = 2_000_000
_SPACE = 1
_CODE_POINTS = 0x32000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Number of each character's lower-case letter; a space for everything else."""
    lower = ((ord(chr(x).lower()[0]) if chr(x).isalpha() else -1) for x in range(_CODE_POINTS))
    points = np.fromiter(lower, np.int64, _CODE_POINTS)
    return np.where(points < 0, _SPACE, 2 + points % ((1 << BITS) - 2)).astype(np.uint64)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each character with those before it, and the text that it is in.

    Texts without letters have none."""
    data, offsets = text_buffers(texts)
    data = data[int(offsets[0]):int(offsets[-1])]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = np.repeat(np.arange(len(texts)), np.diff(before[offsets - offsets[0]]))
    code = _letters()[np.minimum(points, _CODE_POINTS - 1)]
    kept = code != _SPACE
    kept[1:] |= kept[:-1] & (text[1:] == text[:-1])
    code, text = code[kept], text[kept]
    key = code.copy()
    for back in range(1, ORDER):
        key[back:] |= np.where(text[back:] == text[:-back], code[:-back], np.uint64(0)) << np.uint64(BITS * back)
    return key.view(np.int64), text


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of counts by key."""
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def _counts(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each sequence."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            keys, counts = _merge(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(keys), np.int64))), pa.array(keys), pa.array(counts)],
                                             ["lang", "sequence", "n"])
        held.clear()

    for batch in batches(table, "text"):
        keys, text = sequences(batch.column("text"))
        coded = batch.column("lang").dictionary_encode()
        lang = coded.indices.to_numpy()[text]
        for k, name in enumerate(coded.dictionary.to_pylist()):
            found = np.unique(keys[lang == k], return_counts=True)
            parts = held.setdefault(name, [])
            parts.append(found)
            if len(parts) > 1 and len(parts[-1][0]) * len(parts) > len(parts[0][0]):
                held[name] = [_merge(parts)]
        if sum(len(keys) for parts in held.values() for keys, _ in parts) > _HELD:
            yield from passed_on()
    yield from passed_on()


def _find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


class Models:
    """Log-probabilities of character sequences, one column per language.

    `known[k]` has the sorted sequences of k + 1 characters and `chance[k]` the last character's
    log-probability after the others; `contexts[k]` and `passes[k]` say what is left, after a
    context, for characters not seen there."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        levels = {lang: [counts[lang]] for lang in self.languages}
        for size in range(ORDER - 1, 0, -1):
            for lang in self.languages:
                shorter = levels[lang][0][0] & ((1 << BITS * size) - 1)
                levels[lang].insert(0, np.unique(shorter, return_counts=True))
        letters = np.unique(np.concatenate([levels[lang][0][0] for lang in self.languages]))
        self.random = -np.log(len(letters) + 1.0)
        self.known, self.chance, self.contexts, self.passes = [], [], [], []
        for k in range(ORDER):
            known = np.unique(np.concatenate([levels[lang][k][0] for lang in self.languages]))
            contexts = np.unique(known >> BITS)
            own, left = np.zeros((len(known), len(self.languages))), np.ones((len(contexts), len(self.languages)))
            for column, lang in enumerate(self.languages):
                keys, n = levels[lang][k]
                once, twice = (n == 1).sum(), (n == 2).sum()
                discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
                at = np.searchsorted(contexts, keys >> BITS)
                total = np.bincount(at, n, len(contexts))
                own[np.searchsorted(known, keys), column] = (n - discount) / total[at]
                seen = total > 0
                left[seen, column] = discount * np.bincount(at, minlength=len(contexts))[seen] / total[seen]
            shorter = (self.chance[-1][_find(self.known[-1], known & ((1 << BITS * k) - 1))] if k
                       else np.full((1, len(self.languages)), self.random))
            chance = np.log(own + left[np.searchsorted(contexts, known >> BITS)] * np.exp(shorter))
            for held, values in zip((self.known, self.chance, self.contexts, self.passes), (known, chance, contexts, np.log(left))):
                held.append(values)

    def log_chances(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each sequence's last character, per language."""
        out, open_ = np.zeros((len(keys), len(self.languages))), np.arange(len(keys))
        for k in range(ORDER - 1, -1, -1):
            keys = keys & ((1 << BITS * (k + 1)) - 1)
            at = _find(self.known[k], keys)
            out[open_[at >= 0]] += self.chance[k][at[at >= 0]]
            open_, keys = open_[at < 0], keys[at < 0]
            context = _find(self.contexts[k], keys >> BITS)
            out[open_[context >= 0]] += self.passes[k][context[context >= 0]]
        out[open_] += self.random
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, with random letters as
        the last column, and the number of characters."""
        keys, text = sequences(texts)
        distinct, at = np.unique(keys, return_inverse=True)
        chances = self.log_chances(distinct)
        n = np.bincount(text, minlength=len(texts))
        sums = [np.bincount(text, column[at], len(texts)) for column in np.ascontiguousarray(chances.T)]
        return np.stack([-s / np.maximum(n, 1) for s in sums] + [np.full(len(texts), -self.random)], 1), n


def shares(entropies: np.ndarray, n: np.ndarray, sharpness: float) -> np.ndarray:
    """Probability of each language.  Characters of one text depend on each other, so evidence
    grows with the root of their number."""
    x = -sharpness * np.sqrt(n)[:, None] * (entropies - entropies.min(1, keepdims=True))
    return np.exp(x) / np.exp(x).sum(1, keepdims=True)


def calibrate(entropies: np.ndarray, n: np.ndarray, right: np.ndarray) -> float:
    """The sharpness under which the right languages of labelled texts are likeliest."""
    grid = np.geomspace(0.01, 100, 81)
    picked = [np.log(shares(entropies, n, s)[np.arange(len(n)), right] + 1e-12).sum() for s in grid]
    return float(grid[int(np.argmax(picked))]) if len(n) else 1.0


def train(labelled: DataFrame) -> tuple[Models, float] | None:
    """Models of every `lang` in `labelled` (`text`, `lang`; rows with a null are left out), and
    their sharpness.  A tenth of the texts, CALIBRATION_TEXTS at most, calibrate and aren't
    counted; copies of a text stay on one side.  None without any letter to learn from."""
    usable = (labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
              .withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1_000_000))))
    counts = cut(usable.where("draw >= 100000").select("text", "lang").mapInArrow(_counts, "lang string, sequence long, n long")
                 .groupBy("lang", "sequence").agg(F.sum("n").alias("n")))
    # The number of sequences by their commonness tells how rare the rarest kept may be.
    common = F.floor(8 * F.log2("n"))
    sizes = dict(counts.groupBy(common).count().collect())
    least, kept = 0, sum(sizes.values())
    while kept > MODEL_SEQUENCES:
        kept -= sizes.get(least, 0)
        least += 1
    table = counts.where(common >= least).toPandas()
    if not len(table):
        return None
    models = Models({lang: (rows["sequence"].to_numpy()[order], rows["n"].to_numpy()[order])
                     for lang, rows in table.groupby("lang") for order in [np.argsort(rows["sequence"].to_numpy())]})
    aside = usable.where("draw < 100000")
    sample = aside.where(F.col("draw") < 100_000 * min(1.0, CALIBRATION_TEXTS / max(1, aside.count())))
    sent = labelled.sparkSession.sparkContext.broadcast(models)

    def entropies(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            found, n = sent.value.entropies(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(n), pa.array(found.tolist(), pa.list_(pa.float64()))], ["lang", "n", "found"])

    seen = sample.select("text", "lang").mapInArrow(entropies, "lang string, n long, found array<double>").where("n > 0").toPandas()
    seen = seen[seen["lang"].isin(models.languages)]
    right = np.array([models.languages.index(x) for x in seen["lang"]], int)
    found = np.array(seen["found"].tolist()).reshape(len(seen), len(models.languages) + 1)
    return models, calibrate(found, seen["n"].to_numpy(), right)


def identify_languages(docs: DataFrame, labelled: DataFrame, least_score: float = 0.5) -> DataFrame:
    """`doc_id`, `language` and `score` of every row of `docs` (`doc_id`, `text`).

    `score` is the probability that the language is right.  Below `least_score` the text is
    rejected: its language is `und`.  Null texts and those without letters are `und` with score 0,
    and so are all without labelled texts (see `train`).  Equally likely languages are decided by
    name, and repeated rows have equal results."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(train(labelled))

    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            language, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if sent.value:
                models, sharpness = sent.value
                entropies, n = models.entropies(batch.column("text"))
                chance = shares(entropies, n, sharpness)[:, :-1]
                best = entropies[:, :-1].argmin(1)
                score = np.where(n > 0, chance[np.arange(len(n)), best], 0.0)
                named = (n > 0) & (score >= least_score)
                language[named] = np.array(models.languages, object)[best[named]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score)], ["doc_id", "language", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, language string, score double")


def languages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out of training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return (identify_languages(docs, docs.where(~held_out), least_score=0.0)
            .select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"))
