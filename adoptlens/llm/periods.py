"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are the same), at least four
periods and six words long, that no neighbouring word extends.

Such a run holds a block of 2^k words, q <= 2^k < 2q, whose next occurrence begins exactly q words
later.  So for each k, blocks half their length apart ask for their next occurrence in the window
behind them; what comes back is a candidate period, which is extended both ways as far as it holds.

Every word of a run stands in it at least four times.  Stretches without a word that could be in a
run are therefore put aside first, which leaves next to nothing of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptlens.llm.suffixes import Suffixes
from adoptlens.llm.words import batches, mix, word_hashes

#: Least number of periods and of words in a run.
PERIODS, WORDS = 4, 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that a run may hold, and the stretch that each is in."""
    at, part = np.arange(len(words)), text
    while len(at):
        _, name, count = np.unique(mix(words[at] + mix(part.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
        kept = count[name] >= PERIODS
        fresh = np.diff(at[kept], prepend=-2) != 1
        fresh[1:] |= np.diff(part[kept]) != 0
        stretch = np.cumsum(fresh) - 1
        long = np.bincount(stretch)[stretch] >= WORDS if len(stretch) else np.zeros(0, bool)
        last, at, part = len(at), at[kept][long], stretch[long]
        if len(at) == last:
            break
    return at, part


def word_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a sequence of word hashes, by start and period.

    `text` numbers the text that each word is in; no run crosses from one to the next."""
    at, part = _stretches(words, text)
    if not len(at):
        return at, at, at
    # Between stretches, and at the end, stands a symbol of its own.
    _, symbols = np.unique(words[at], return_inverse=True)
    borders = np.append(np.flatnonzero(np.diff(part)) + 1, len(at))
    symbols = np.insert(symbols, borders, symbols.max() + 1 + np.arange(len(borders)))
    place = np.insert(at, borders, -1)
    suffixes = Suffixes(symbols)
    starts, periods = [], []
    for level in range(len(suffixes.ranks)):
        block = 1 << level
        asked = np.arange(0, len(symbols), max(1, block // 2))
        following = suffixes.next_occurrence(asked, level)
        near = (following > 0) & (following - asked <= block)
        starts.append(asked[near])
        periods.append((following - asked)[near])
    start, period = np.concatenate(starts), np.concatenate(periods)
    before, after = suffixes.common(start, start + period)
    found = np.stack([start - before, before + after + period, period], 1)
    found = found[found[:, 1] >= np.maximum(WORDS, PERIODS * period)]
    start, length, period = np.unique(found, axis=0).T
    order = np.lexsort((period, start))
    return place[start[order]], length[order], period[order]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text joined by spaces, without those that repeat a run's first period."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _runs(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(table, "text"):
        words, first = word_hashes(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        start, length, period = word_runs(words, text)
        bounds = np.searchsorted(start, first)
        runs = np.stack([start - first[text[start]], length, period], 1) if len(start) else np.zeros((0, 3), np.int64)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(x)) for x in runs.T], fields=list(_RUN)))
        collapsed = [_collapsed((x.as_py() or "").encode(), runs[a:b]) for x, a, b in zip(batch.column("text"), bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                         ["doc_id", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """`doc_id`, `runs` and `collapsed` of every row of `docs` (`doc_id`, `text`).

    `runs` lists start (a word's number, from 0), length and period of each run, by start and then
    period.  `collapsed` is the text with each run cut down to its first period, words joined by
    one space.  Null and empty texts have no runs and an empty `collapsed`; repeated rows each
    have their own result."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _runs, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run (ties: the first one) with the exponent in
    thousandths, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length"),
                    (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
