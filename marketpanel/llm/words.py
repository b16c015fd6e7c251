"""Words of whole text columns as numpy arrays, for functions that run on Arrow batches.

A word is a run of bytes outside a set of separators, by default the six ASCII
white-space characters. Words are hashed straight from the column's UTF-8
buffer, without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Words(NamedTuple):
    """Words of some texts in order: byte spans, hashes, and where each text's words begin."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits before."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordReader:
    """Reads the words of a text column, some hundred kilobytes of whole texts at a time.

    ``lower`` folds the letters A to Z. A null text counts as empty. Memory
    follows the longest single text, about 50 bytes for each of its bytes.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False, chunk_bytes: int = 1 << 19):
        self.is_gap = np.zeros(256, bool)
        self.is_gap[list(separators)] = True
        self.codes = np.arange(1, 257, dtype=np.uint64)
        if lower:
            self.codes[ord("A") : ord("Z") + 1] = self.codes[ord("a") : ord("z") + 1]
        self.chunk_bytes = chunk_bytes
        self._powers(chunk_bytes)

    def _powers(self, n: int) -> None:
        steps = np.full(n + 1, self.BASE, np.uint64)
        steps[0] = 1
        self.up = np.cumprod(steps)
        steps[1:] = pow(self.BASE, -1, 1 << 64)
        self.down = np.cumprod(steps)

    def chunks(self, column: pa.Array) -> Iterator[Words]:
        """The words of all texts in the column, in order."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.fill_null("").cast(pa.large_string())
        if not len(column):
            return
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        lo = 0
        while lo < len(column):
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + self.chunk_bytes, "right")) - 1)
            yield self._read(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
            lo = hi

    def _read(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        n = len(data)
        if n >= len(self.up):
            self._powers(2 * n)
        inside = ~self.is_gap[data]
        edge = np.zeros(n + 1, bool)
        edge[bounds] = True
        opens, closes = edge[:-1].copy(), edge[1:].copy()
        opens[1:] |= ~inside[:-1]
        closes[:-1] |= ~inside[1:]
        starts = np.flatnonzero(inside & opens)
        ends = np.flatnonzero(inside & closes) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return Words(data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words, at its first word, and a mask of the words where a run begins."""
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    begins = np.zeros(n, bool)
    if n >= size:
        total = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            total = (total + words.hashes[k : n - size + 1 + k]) * np.uint64(0xD6E8FEB86659FD93)
        out[: n - size + 1] = mix(total)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        begins[: n - size + 1] = text[: n - size + 1] == text[size - 1 :]
    return out, begins


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, sorted; fewer words count as one run, no word as none."""
    hashes, begins = shingles(words, size)
    out = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if hi - lo >= size:
            out.append(np.unique(hashes[lo : hi - size + 1]))
        elif hi > lo:
            whole = np.uint64(hi - lo)
            for h in words.hashes[lo:hi]:
                whole = np.uint64((int(whole) + int(h)) * 0xD6E8FEB86659FD93 % (1 << 64))
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
