"""64-bit hashes of words and byte windows for whole columns of texts at once.

A text's bytes are read as digits of a polynomial over 64-bit integers, whose
running sums give the hash of any stretch of bytes from two of its values.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes hashed at a time, unless a single text is longer.
PART_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def byte_values() -> np.ndarray:
    """A random digit for each byte value."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Hasher:
    """Hashes stretches of bytes; keeps the powers it has needed."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def running(self, digits: np.ndarray) -> np.ndarray:
        """Sums whose differences hold the hash of a stretch; one more than there are digits."""
        if len(self.up) <= len(digits):
            size = max(len(digits) + 1, PART_BYTES + 1)
            self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        sums = np.zeros(len(digits) + 1, np.uint64)
        np.cumsum(digits * self.up[:len(digits)], out=sums[1:])
        return sums

    def stretches(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of the stretches from ``start`` up to ``end``, wherever they stand."""
        return mixed((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def parts(texts: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in parts of bounded size: first row, bytes, and where each text starts and ends in them.

    A NULL text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + part_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def word_hashes(hasher: Hasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a part in order, and where each text's words start and end among them.

    Words are separated by ASCII white space; A-Z count as lower case.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACES[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    bounds = offsets[:-1][offsets[:-1] < len(data)]
    first[bounds] = inside[bounds]
    last = inside[1:].copy()
    last = inside[:-1] & ~last
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = inside[:-1][ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = hasher.running(byte_values()[LOWER][data])
    return hasher.stretches(sums, start, end), np.searchsorted(start, offsets)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
