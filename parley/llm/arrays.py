"""Words, lines and their 64-bit hashes for many texts at once, as numpy arrays over UTF-8 bytes.

Used inside Spark tasks on Arrow batches.  A slice of texts is held as one byte array; hashes of
any byte range come from one running sum, so hashing costs the same for short and long ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base, and of its inverse modulo 2**64."""
    if n > len(_powers.get("up", ())):
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    up, down = _powers["up"], _powers["down"]
    if len(up) > 4 * (SLICE_BYTES + 1):  # after one huge text, do not keep its tables
        _powers.clear()
    return up[:n], down[:n]


class Texts:
    """Some texts as bytes, with the range of every word: a maximal run of non-space bytes."""

    def __init__(self, column: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACE):
        column = column.cast(pa.large_string()).fill_null("")
        self.n = len(column)
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + self.n + 1]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        if lower:
            self.data = _LOWER[self.data]
        solid = ~breaks[self.data]
        self.solid = solid
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        inner = self.bounds[1:-1]
        inner = inner[(inner > 0) & (inner < len(solid))]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.word_bounds)
        self.doc = np.repeat(np.arange(self.n), self.n_words)
        self._sums = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range; equal ranges have equal hashes."""
        up, down = _power(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[:-1], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a per-byte mark or number over each text."""
        return running(marks)[self.bounds[1:]] - running(marks)[self.bounds[:-1]] if self.n else np.zeros(0, np.int64)


class RangeHash:
    """Hashes of any ranges of a sequence of numbers, from one running sum; equal ranges have equal hashes."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix((values.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)) * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    out = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=out[1:])
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words that begins at each word (also across text ends)."""
    n = max(0, len(words) - size + 1)
    out = words[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + words[k : n + k]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``limit`` bytes of text, or one longer text alone."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
