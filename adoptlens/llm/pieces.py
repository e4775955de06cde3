"""Tokenization of Arrow text columns by way of their distinct segments.

A text is cut where no token of the tokenizer can reach across, so segments can be encoded on
their own.  Words repeat, so a distinct segment is encoded once and its ids are then only copied.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from adoptlens.llm.words import text_buffers

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_MARK[48:58] = False
_MARK &= ~_LETTER


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer's pattern always begins a new match: white space after
    anything else, and marks after a letter.  After characters whose bytes could be those of
    other Unicode spaces, nothing is cut."""
    before = np.concatenate([np.zeros(3, np.uint8), data])
    last, second, third = before[2:-1], before[1:-2], before[:-3]
    unclear = (last >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    return (_SPACE[data] & ~_SPACE[last] & ~unclear) | (_MARK[data] & _LETTER[last])


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Before the first of several spaces: where pieces have a space at their start only."""
    return (data == 32) & (np.concatenate([[0], data[:-1]]) != 32)


def cuts_around(tokens: list[str], cuts: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """`cuts` without those inside or at the edge of `tokens`, which a tokenizer finds in a text
    before it applies its pattern; some of them depend on what stands beside them."""
    wanted = [x.encode() for x in tokens if x]

    def run(data: np.ndarray) -> np.ndarray:
        found, text = cuts(data), data.tobytes()
        for token in wanted:
            at = text.find(token)
            while at >= 0:
                found[at:at + len(token) + 1] = False
                at = text.find(token, at + 1)
        return found
    return run


def _taken(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs `values[ends[k]:ends[k + 1]]` for each k of `which` in order, and where each ends."""
    n = ends[which + 1] - ends[which]
    to = np.cumsum(n)
    at = np.repeat(ends[which] - to + n, n) + np.arange(to[-1] if len(to) else 0)
    return values[at], to


class SegmentEncoder:
    """Encodes texts with `encode`, which takes a list of segments and returns their ids.

    Up to `limit` segments of earlier calls stay known, their ids in one flat array.  When there
    are more, those that came back since are kept and the others forgotten."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]],
                 cuts: Callable[[np.ndarray], np.ndarray], limit: int = 300_000):
        self.encode, self.cuts, self.limit = encode, cuts, limit
        self.places: dict[str, int] = {}
        self.ids, self.ends, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _find(self, segments: list[str]) -> np.ndarray:
        return np.fromiter((self.places.get(x, -1) for x in segments), np.int64, len(segments))

    def _forget(self) -> None:
        """Keep the segments that were used in more than one call, half of the limit at most."""
        kept = np.flatnonzero(self.uses > 1)
        kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[:self.limit // 2]])
        names = list(self.places)
        self.places = {names[k]: i for i, k in enumerate(kept)}
        self.ids, ends = _taken(self.ids, self.ends, kept)
        self.ends, self.uses = np.append(0, ends), np.ones(len(kept), np.int64)

    def _places(self, segments: list[str]) -> np.ndarray:
        """Place of each of these distinct segments, once those not known yet are encoded."""
        if len(self.places) > self.limit:
            self._forget()
        at = self._find(segments)
        new = np.flatnonzero(at < 0)
        if len(new):
            names = [segments[k] for k in new]
            found = self.encode(names)
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(new)))
            at[new] = np.arange(len(self.places), len(self.places) + len(new))
            self.places.update(zip(names, at[new].tolist()))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.uses[at] += 1
        return at

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin."""
        data, offsets = text_buffers(texts)
        lo, hi = int(offsets[0]), int(offsets[-1])
        cut = np.append(self.cuts(data[lo:hi]), True)
        cut[offsets - lo] = True
        bounds = np.flatnonzero(cut) + lo
        if len(bounds) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        segments = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        coded = segments.dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ids, ends = _taken(self.ids, self.ends, place)
        first = np.concatenate([[0], ends])[np.searchsorted(bounds, offsets)]
        return ids, first
