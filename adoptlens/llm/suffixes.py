"""Occurrences of blocks inside one sequence: sorted suffixes under a wavelet tree.

All queries come as whole numpy arrays, so a sequence of millions of symbols takes a few dozen
array operations and no loop over its positions.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Range queries on an array of numbers from 0 to its length.

    Level by level, from the highest bit, the numbers are parted into those without and those
    with the bit, in stable order; the counts of the former lead a range down the levels."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            clear = (values >> bit) & 1 == 0
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(clear, out=before[1:])
            self.levels.append((bit, before))
            values = np.concatenate([values[clear], values[~clear]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value of at least `least` among places `low` to `high` (exclusive), or -1."""
        smaller, lo, hi = np.zeros(len(low), np.int64), low, high
        for bit, before in self.levels:
            zero_lo, zero_hi = before[lo], before[hi]
            one = (least >> bit) & 1 == 1
            smaller += np.where(one, zero_hi - zero_lo, 0)
            lo = np.where(one, before[-1] + lo - zero_lo, zero_lo)
            hi = np.where(one, before[-1] + hi - zero_hi, zero_hi)
        found, rank, lo, hi = np.zeros(len(low), np.int64), smaller, low, high
        for bit, before in self.levels:
            zero_lo, zero_hi = before[lo], before[hi]
            one = rank >= zero_hi - zero_lo
            rank = np.where(one, rank - (zero_hi - zero_lo), rank)
            found |= one.astype(np.int64) << bit
            lo = np.where(one, before[-1] + lo - zero_lo, zero_lo)
            hi = np.where(one, before[-1] + hi - zero_hi, zero_hi)
        return np.where(smaller < high - low, found, -1)


class Suffixes:
    """Sorted suffixes of a sequence whose last symbol stands nowhere else.

    `ranks[k][i]` names the block of 2^k symbols at i by the first place, in suffix order, of a
    suffix that begins with it: equal blocks have equal names."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.ranks: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        order = self._name(symbols.astype(np.int64))
        while (self.ends[-1][self.ranks[-1]] - self.ranks[-1]).max() > 1:
            rank, step = self.ranks[-1].astype(np.int64), 1 << (len(self.ranks) - 1)
            second = np.zeros(self.size, np.int64)
            second[:-step] = rank[step:] + 1
            order = self._name(rank * (self.size + 1) + second)
        self.tree = WaveletTree(order)

    def _name(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1))
        length = np.diff(first, append=self.size)
        rank, end = np.empty(self.size, np.int32), np.zeros(self.size, np.int32)
        rank[order] = np.repeat(first, length)
        end[first] = first + length
        self.ranks.append(rank)
        self.ends.append(end)
        return order

    def next_occurrence(self, at: np.ndarray, level: int) -> np.ndarray:
        """Where the block of 2^level symbols at each place begins again, or -1."""
        low = self.ranks[level][at]
        return self.tree.successor(low.astype(np.int64), self.ends[level][low].astype(np.int64), at + 1)

    def common(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols before and from places `a` and `b` (a < b) on are the same."""
        left, right = a.copy(), a.copy()
        apart = b - a
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, step = self.ranks[level], 1 << level
            right += np.where(rank[right] == rank[right + apart], step, 0)
            to = np.maximum(left - step, 0)
            left = np.where((left >= step) & (rank[to] == rank[to + apart]), left - step, left)
        return a - left, right - a
