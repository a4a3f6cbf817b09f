"""Text columns of Arrow batches as numpy arrays: bytes, words and word hashes.

Every function works on whole batches of texts at once.  Texts are UTF-8
bytes; a null text counts as an empty one.  Words are runs of characters
other than space, tab, line feed, vertical tab, form feed and carriage
return, which are single bytes in UTF-8, so byte arrays are enough to find
them in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into arrays at once (one longer text is taken alone).
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_VALUES = _RANDOM.integers(1, 1 << 63, 1 << 12, dtype=np.uint64) | np.uint64(1)
_NEXT_WORD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array, and the offsets between them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of a batch in text order: their text's row, byte range and 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: For each row, the place of its first word; one more entry than rows.
    first: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Find and hash all words; ``lower`` ignores the case of A-Z."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    if not len(start):
        return Words(rows, start, end, np.zeros(0, np.uint64), first)
    length = end - start
    letters = data[inside]
    if lower:
        letters = _LOWER[letters]
    head = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(head, length)
    values = _BYTE_VALUES[letters] * _PLACE_VALUES[place & (len(_PLACE_VALUES) - 1)]
    # Places repeat after 4,096 bytes; in longer words each repeat has a factor of its own.
    if length.max() > len(_PLACE_VALUES):
        values *= mix((place >> 12).astype(np.uint64)) | np.uint64(1)
    values ^= values >> np.uint64(29)
    return Words(rows, start, end, mix(np.add.reduceat(values, head) + length.astype(np.uint64)), first)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, with the place of each run's first word."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hash[:n - size + 1].copy()
    for k in range(1, size):
        total = total * _NEXT_WORD + words.hash[k:n - size + 1 + k]
    at = np.flatnonzero(words.row[:n - size + 1] == words.row[size - 1:])
    return mix(total[at]), at
