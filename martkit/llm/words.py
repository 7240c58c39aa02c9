"""Words of text columns as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; the letters A-Z count as a-z. Equal words have equal hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_SLOT_BITS = 20
_STEP = np.uint64(0x5851F42D4C957F2D)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = np.where(_BLANK, np.uint64(0), mixed(_LOWER.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        ones = np.full(size, _STEP), np.full(size, _BACK)
        for x in ones:
            x[0] = 1
        _powers = tuple(np.cumprod(x, dtype=np.uint64) for x in ones)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row starts and ends in them (NULL: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batch: pa.RecordBatch, name: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` of a few MB of text each (or one longer row), with their bytes and bounds."""
    data, bounds = text_bytes(batch.column(batch.schema.get_field_index(name)))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of each word, and each row's range in the list of words."""
    inked = ~_BLANK[data]
    begins = inked.copy()
    begins[1:] &= ~inked[:-1]
    edge = bounds[:-1][bounds[:-1] < len(data)]
    begins[edge] = inked[edge]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and each row's range in the list of words."""
    starts, rows = word_starts(data, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    up, back = power_tables(len(data))
    sums = np.add.reduceat(_VALUE[data] * up[:len(data)], starts)
    return mixed(sums * back[starts]), rows


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct runs of ``words`` words; the whole text if it has fewer; empty without words."""
    hashes, rows = word_hashes(data, bounds)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs[:len(hashes) - k] += hashes[k:] * np.uint64(2 * 0x2545F4914F6CDD1D * k + 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    runs = mixed(runs)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mixed(whole * _STEP + hashes[k:k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


class WordList:
    """Index of each word hash in a sorted list, -1 if it isn't there; a bit table answers most of them."""

    def __init__(self, words: np.ndarray):
        self.words = np.sort(words)
        self.table = np.zeros(1 << _SLOT_BITS, bool)
        self.table[self._slot(self.words)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a listed word, and which word."""
        at = np.flatnonzero(self.table[self._slot(hashes)])
        index = np.minimum(np.searchsorted(self.words, hashes[at]), max(len(self.words) - 1, 0))
        real = self.words[index] == hashes[at] if len(self.words) else np.zeros(0, bool)
        return at[real], index[real]
