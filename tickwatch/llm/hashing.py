"""Vectorized 64-bit hashes of the words of an Arrow text column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickwatch.llm.corpus import BLANKS

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[list(BLANKS.encode())] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices holding about max_bytes of text; a longer row stands alone."""
    sizes = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset + 1:sizes.offset + 1 + len(sizes)]
    first = 0
    start = ends[0] * 0 + (np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset] if len(sizes) else 0)
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, start + max_bytes, side="right")))
        yield first, sizes.slice(first, last - first)
        start, first = ends[last - 1], last


class Words:
    """Words of consecutive texts: `hashes` in order, and the span starts[i]:starts[i + 1] of text i.

    `data` holds the texts' bytes; word w covers data[begin[w]:end[w]].
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        lo, hi = int(offsets[0]), int(offsets[-1])
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, dtype=np.uint8)[lo:hi] if raw is not None else np.zeros(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        self.offsets = offsets - lo
        inside = ~_BLANK[self.data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.begin = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.starts = np.searchsorted(self.begin, self.offsets)
        self.hashes = self._hash(inside)

    def _hash(self, inside: np.ndarray) -> np.ndarray:
        if not len(self.begin):
            return np.zeros(0, dtype=np.uint64)
        sizes = self.end - self.begin
        powers = np.empty(int(sizes.max()), dtype=np.uint64)
        powers[0] = 1
        powers[1:] = _BASE
        powers = np.multiply.accumulate(powers)
        letters = np.flatnonzero(inside)
        first = np.cumsum(sizes) - sizes
        places = np.arange(len(letters)) - np.repeat(first, sizes)
        return mix(np.add.reduceat(_BYTE_CODES[self.data[letters]] * powers[places], first) + sizes.astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:i + n]
    return mix(total)
