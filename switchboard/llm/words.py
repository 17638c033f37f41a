"""Words of a batch of texts as numpy arrays.

Splitting and hashing work on an Arrow string array's bytes at once, so a task spends a few
nanoseconds per byte instead of a Python call per word. Words are the runs of characters other
than space, tab, line feed, vertical tab, form feed and carriage return; a null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, after which every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, SLICE_BYTES + 2), _powers(_INVERSE, SLICE_BYTES + 2)


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse.

    Those for a slice of usual size, 4 MB, stay in memory; longer ones, for a single long text, don't.
    """
    if n > SLICE_BYTES + 2:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    up, down = _usual_powers()
    return up[:n], down[:n]


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes ``data[start:end]``: a polynomial over its bytes, by differences of running sums."""
    up, down = power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    data: np.ndarray       # the texts' bytes
    start: np.ndarray      # first byte of each word in data
    end: np.ndarray        # byte after each word
    hash: np.ndarray       # 64-bit hash of each word
    first: np.ndarray      # for text i, words first[i] to first[i + 1]

    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; nulls count as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if texts.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have at most ``size`` bytes together, or one longer text."""
    ends = text_bytes(texts)[1][1:]
    row, begun = 0, 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, begun + size, side="right")))
        yield row, stop
        row, begun = stop, int(ends[stop - 1])


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of ``texts``; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    space = _IS_SPACE[data]
    after = np.empty(n + 1, dtype=bool)      # a word may begin here
    after[0] = True
    after[1:] = space
    after[offsets[:-1]] = True
    before = np.empty(n + 1, dtype=bool)     # a word must end before here
    before[:-1] = space
    before[offsets] = True
    start = np.flatnonzero(~space & after[:-1])
    end = np.flatnonzero(~space & before[1:]) + 1
    return Words(data, start, end, run_hashes(data, start, end), np.searchsorted(start, offsets))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its two halves."""
    return mix(left * np.uint64(_BASE) + right)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count]
    for k in range(1, length):
        out = join_hashes(out, hashes[k:k + count])
    return out


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(hashes).view(np.int64)
