"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space and the control characters tab to carriage
return; in UTF-8 those bytes never occur inside another character.  Every word gets a 64-bit
polynomial hash from one running sum over the bytes, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words as Spark's own functions see them.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"

#: Bytes hashed at once: the working arrays take about forty times as much.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    up = _powers(_BASE, 1)
    down = up

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        return cls.up, cls.down


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its values; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def _cuts(data: np.ndarray, lo: int, hi: int) -> Iterator[tuple[int, int]]:
    """Pieces of about CHUNK_BYTES that end before a gap, so no word is cut."""
    while lo < hi:
        end = min(hi, lo + CHUNK_BYTES)
        while end < hi:
            gaps = np.flatnonzero(_GAP[data[end:end + CHUNK_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(hi, end + CHUNK_BYTES)
        yield lo, end
        lo = end


def word_hashes(texts: pa.Array, lower: bool = False, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and where each text's words begin.

    Text i has the words `hashes[first[i]:first[i + 1]]`.  With `lower`, A-Z count as a-z; with
    `stem`, only the first so many bytes of a word count."""
    data, offsets = text_buffers(texts)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _cuts(data, int(offsets[0]), int(offsets[-1])):
        piece = data[lo:hi]
        begins = np.zeros(hi - lo + 1, bool)  # a text begins here
        inside = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi, "right")]
        begins[inside - lo] = True
        begins[0] = begins[-1] = True
        word = ~_GAP[piece]
        start = word & begins[:-1]
        start[1:] |= word[1:] & ~word[:-1]
        end = word & begins[1:]
        end[:-1] |= word[:-1] & ~word[1:]
        start, end = np.flatnonzero(start), np.flatnonzero(end)
        if stem:
            end = np.minimum(end, start + stem - 1)
        up, down = _Powers.upto(len(piece) + 1)
        running = np.cumsum(values[piece] * up[:len(piece)], dtype=np.uint64)
        total = running[end]
        total[start > 0] -= running[start[start > 0] - 1]
        hashes.append(mix(total * down[start]))
        starts.append(start + lo)
    hashes, starts = np.concatenate(hashes), np.concatenate(starts)
    return hashes, np.searchsorted(starts, offsets)


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word sequence `hashes[start:end]`, the same wherever it stands."""
    up, down = _Powers.upto(len(hashes) + 1)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)])
    return mix((running[end] - running[start]) * down[start] + (end - start).astype(np.uint64))


def batches(table: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes of text, or one longer text."""
    for batch in table:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def word_starts(text: bytes) -> np.ndarray:
    """Byte position at which each word of one text begins."""
    gap = np.concatenate([[True], _GAP[np.frombuffer(text, np.uint8)]])
    return np.flatnonzero(gap[:-1] & ~gap[1:])
