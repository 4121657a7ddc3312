"""Words of a batch of texts as numpy arrays, without a Python loop per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts come as Arrow string columns; NULL reads as an
empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = 1 << 18


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text i; word j is
    ``data[starts[j]:ends[j]]``; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text (one row at
    least), so that the arrays made from a batch stay small."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(at):
        at = np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    n = len(data)
    space = _SPACE[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < n]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all output bits depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, 2 * _STEP)
_DOWN = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), 2 * _STEP)


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit key of each span of bytes: equal spans have equal keys.

    The spans come in ascending order without overlaps.  A key is a polynomial
    in the span's bytes, taken from running sums over pieces of the data.
    """
    letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
    keys = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + _STEP, side="right")))
        n = int(ends[j - 1] - a)
        up, down = (_UP, _DOWN) if n <= len(_UP) else (
            _powers(_BASE, n), _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(letters[data[a:a + n]] * up[:n], out=sums[1:])
        s = starts[i:j] - a
        keys[i:j] = (sums[ends[i:j] - a] - sums[s]) * down[np.minimum(s, n - 1)]
        i = j
    return mix(keys ^ (ends - starts).astype(np.uint64))


def rolling_keys(data: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """A key of every ``n`` consecutive bytes, by where they start; the low bits are
    weak.  For pieces of data of up to ``2 * _STEP`` bytes."""
    letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * _UP[:len(data)], out=sums[1:])
    return (sums[n:] - sums[:-n]) * _DOWN[:len(data) - n + 1]


def run_keys(keys: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """A key of every ``n`` consecutive keys, by where they start."""
    if len(keys) < n:
        return np.zeros(0, np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93 + 2 * seed)
    out = np.zeros(len(keys) - n + 1, np.uint64)
    for j in range(n):
        out *= factor
        out += keys[j:len(keys) - n + 1 + j]
    return mix(out)


def seen_twice(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a stretch of ``length`` from a start."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:n]) > 0
