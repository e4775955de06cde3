"""Piece ids under a model that gives every piece a score and picks the best sum (Unigram).

The best path through a long text is found in chunks, side by side.  A piece can reach over the end of
its chunk, by less than the longest piece; how far is the state at a boundary.  For every state at its
start, each chunk works out the best sum to every state at its end: a matrix, where adding up stands for
multiplying and the maximum for adding.  Chained, these matrices give the best sums at all boundaries.
With them each chunk knows which start belongs to each end, and once the ends are followed back from
the last one, each chunk finds its own ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptlens.llm.lineage import cut

#: Characters of a chunk.
CHUNK = 1 << 14
#: Scores are whole multiples of 1 / UNIT, so sums are exact in any order and ties stay ties.
UNIT = 1 << 24
NEVER = -(1 << 61)
#: How much less likely than the rarest piece a character without a piece is.
UNKNOWN_PENALTY = 10
#: Entries of the arrays that one step works on.
WORK = 1 << 22
_PAD, _NO_PIECE = (1 << 21) - 1, -1
_KEY = ["doc_id", "text_key", "chunk"]


class PieceTable:
    """Scored pieces as a trie whose edges numpy follows from many places of a text at once.

    A piece's id is its place in `pieces`; `unknown` and empty pieces are never found in a text."""

    def __init__(self, pieces: list[tuple[str, float]], unknown: int):
        nodes, self.unknown = {"": 0}, unknown
        used = {text: i for i, (text, _) in enumerate(pieces) if text and i != unknown}
        for text in used:
            for k in range(1, len(text) + 1):
                nodes.setdefault(text[:k], len(nodes))
        edges = sorted((nodes[x[:-1]] << 21 | ord(x[-1]), node) for x, node in nodes.items() if x)
        self.edges, self.targets = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        self.piece = np.full(len(nodes), _NO_PIECE, np.int32)
        self.piece[[nodes[x] for x in used]] = list(used.values())
        self.longest = max(map(len, used), default=1)
        # The last two stand for a character without a piece and for the filling behind a text.
        scores = [score for _, score in pieces]
        self.scores = np.round(np.array([*scores, min(scores) - UNKNOWN_PENALTY, 0]) * UNIT).astype(np.int64)

    def find(self, texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Id and score of the piece of each length that begins at each of the first `n` characters."""
        codes = np.full((len(texts), n + self.longest), _PAD, np.int64)
        for row, text in zip(codes, texts):
            row[:len(text)] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ids = np.full((len(texts), n, self.longest), _NO_PIECE, np.int32)
        node = np.zeros((len(texts), n), np.int64)
        for length in range(self.longest if len(self.edges) else 0):
            key = node << 21 | codes[:, length:length + n]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            node = np.where(self.edges[at] == key, self.targets[at], -1)
            ids[:, :, length] = np.where(node >= 0, self.piece[node], _NO_PIECE)
        alone, size = ids[:, :, 0], len(self.scores)
        alone[alone == _NO_PIECE] = size - 2
        alone[codes[:, :n] == _PAD] = size - 1
        return ids, np.where(ids == _NO_PIECE, NEVER, self.scores[ids])


def best_sums(scores: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Best sums at each chunk's end states (rows) from each of its start states (columns)."""
    rows, n, longest = scores.shape
    best = np.full((rows, n + longest, start.shape[-1]), NEVER)
    best[:, :longest] = start
    for at in range(n):
        to = best[:, at + 1:at + longest + 1]
        np.maximum(to, best[:, at, None] + scores[:, at, :, None], out=to)
    return best[:, n:]


def best_paths(scores: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For known sums at the start: the length of the best last piece at each place of a chunk (0:
    begun before it), and the start state that the best path to each end state comes from.

    Among equal sums the piece that begins first wins."""
    rows, n, longest = scores.shape
    best = np.full((rows, n + longest), NEVER)
    length, origin = np.zeros(best.shape, np.int16), np.zeros(best.shape, np.int16)
    best[:, :longest], origin[:, :longest] = start, np.arange(longest)
    lengths = np.arange(1, longest + 1, dtype=np.int16)
    for at in range(n):
        to = slice(at + 1, at + longest + 1)
        found = best[:, at, None] + scores[:, at]
        better = found > best[:, to]
        np.copyto(best[:, to], found, where=better)
        np.copyto(length[:, to], lengths, where=better)
        np.copyto(origin[:, to], origin[:, at, None], where=better)
    return length, origin[:, n:]


def pieces_back(ids: np.ndarray, length: np.ndarray, end: int) -> list[int]:
    """Ids on one chunk's path, followed back from its end state."""
    at, found = len(ids) + end, []
    while length[at]:
        at, last = at - int(length[at]), int(length[at])
        found.append(int(ids[at, last - 1]))
    return found[::-1]


def _at_start(longest: int) -> np.ndarray:
    return np.where(np.arange(longest) == 0, 0, NEVER)


def _filled(frame: pd.DataFrame, name: str, table: PieceTable, compute: Callable) -> pd.DataFrame:
    """The keys of `frame` with a column from `compute`, which gets chunks of similar length together."""
    out, order, at = [None] * len(frame), np.argsort(-frame["n"].to_numpy(), kind="stable"), 0
    while at < len(order):
        n = int(frame["n"].iloc[order[at]])
        rows = order[at:at + max(1, WORK // ((n + table.longest) * table.longest))]
        part = frame.iloc[rows]
        for row, value in zip(rows, compute(part, *table.find(part["text"].tolist(), n))):
            out[row] = value
        at += len(rows)
    return frame[_KEY].assign(**{name: out})


def _chunks(docs: DataFrame, longest: int, size: int) -> DataFrame:
    """Distinct texts in chunks of `size` characters, dealt over all tasks.  Each brings the
    characters that a piece reaching over its end can need."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, key, text in frame.itertuples(index=False):
                count = max(1, -(-len(text) // size))
                for lo in range(0, count, 256):
                    at = range(lo, min(count, lo + 256))
                    yield pd.DataFrame({"doc_id": pd.array([doc_id] * len(at), "Int64"), "text_key": key, "chunk": at, "chunks": count,
                                        "n": [min(size, len(text) - i * size) for i in at],
                                        "text": [text[i * size:(i + 1) * size + longest - 1] for i in at]})
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(split, "doc_id long, text_key long, chunk int, chunks int, n int, text string").distinct())


def encode_scored_pieces(docs: DataFrame, pieces: list[tuple[str, float]], unknown: int = 0, size: int = CHUNK) -> DataFrame:
    """`doc_id`, `n_tokens` and `ids` of every distinct document, by the best sum of scores.

    `pieces` are the model's pieces with their scores, in the order of their ids.  Texts are taken as
    they are: where the pieces mark spaces with U+2581, the texts must, too.  Characters without a
    piece get the id `unknown`, once for a run of them.  Null and empty texts have no ids.  Texts of
    one chunk are encoded at once.  Of longer ones, matrices and states are gathered by document:
    some hundred numbers for every `size` characters."""
    table = PieceTable(pieces, unknown)
    longest = table.longest
    if size < longest:
        raise ValueError("a chunk must be as long as the longest piece")
    chunks = cut(_chunks(docs, longest, size))
    long = chunks.where("chunks > 1")
    keys = "doc_id long, text_key long, chunk int"

    def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        each = np.where(np.eye(longest, dtype=bool), 0, NEVER)
        for frame in frames:
            yield _filled(frame, "sums", table, lambda part, ids, scores: [x.ravel() for x in best_sums(scores, each)])

    def chained(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        states = [_at_start(longest)]
        for sums in frame["sums"].iloc[:-1]:
            states.append(np.maximum((np.reshape(sums, (longest, longest)) + states[-1]).max(axis=1), NEVER))
        return frame[_KEY].assign(start=states)

    def origins(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _filled(frame, "origin", table, lambda part, ids, scores: list(best_paths(scores, np.stack(part["start"]))[1]))

    def followed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk", ascending=False)
        ends = [0]
        for origin in frame["origin"].iloc[:-1]:
            ends.append(int(origin[ends[-1]]))
        return frame[_KEY].assign(end=ends)

    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compute(part: pd.DataFrame, ids: np.ndarray, scores: np.ndarray) -> Iterator[np.ndarray]:
            start = np.stack([_at_start(longest) if x is None else x for x in part["start"]])
            for found, length, end in zip(ids, best_paths(scores, start)[0], part["end"]):
                path = np.array(pieces_back(found, length, int(end)), np.int32)
                path = path[path != len(table.scores) - 1]
                yield np.where(path == len(table.scores) - 2, unknown, path)
        for frame in frames:
            yield _filled(frame, "ids", table, compute)

    by_text = ["doc_id", "text_key"]
    starts = cut(long.mapInPandas(matrices, f"{keys}, sums array<long>")
                 .groupBy(*by_text).applyInPandas(chained, f"{keys}, start array<long>"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in _KEY]
    begun = long.alias("a").join(starts.alias("b"), same).select("a.*", "b.start")
    ends = (begun.mapInPandas(origins, f"{keys}, origin array<int>")
            .groupBy(*by_text).applyInPandas(followed, f"{keys}, end int"))
    known = begun.alias("a").join(ends.alias("b"), same).select("a.*", "b.end")
    short = chunks.where("chunks = 1").select("*", F.lit(None).cast("array<long>").alias("start"), F.lit(0).alias("end"))
    ids = (known.unionByName(short).mapInPandas(coded, f"{keys}, ids array<int>").groupBy(*by_text)
           .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids")))
    once = F.filter("ids", lambda x, i: (x != unknown) | (i == 0) | (F.get("ids", i - 1) != unknown))
    return ids.withColumn("ids", once).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
