"""Vectorised tokenising and hashing of text columns inside Arrow tasks.

Texts are handled as UTF-8 bytes. A batch is cut into blocks of whole rows of
64 kB, so the temporary arrays of a task stay small whatever the
batch size; only a single longer text makes a longer block. Hashes are
polynomial over random byte values modulo 2**64 with a final mix, so the hash
of any span follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16

#: Bytes that separate tokens of raw text: space, tab, line breaks, \v and \f.
_SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of a plain word: digits, letters and every byte of a non-ASCII character.
_PLAIN = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])

RAW = ~_SPACES
PLAIN = _PLAIN
LOWER = np.array([c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)], dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.full(length, _BASE), np.full(length, _INVERSE)
    for x in ones:
        x[0] = 1
        np.cumprod(x, out=x)
    return ones


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse (lengths are rounded up
    so that blocks of similar size share one table)."""
    length = 1 << max(16, int(n).bit_length())
    a, b = _powers(length)
    return a[:n], b[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Spans:
    """Hashes of any span of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        up, self._down = powers(n + 1)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * up[:n], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]``, wherever the span lies."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` values."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])


@dataclass
class Block:
    """Some whole texts: their bytes, and where each text starts (one more
    entry than texts; the last is the total length)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    n = len(texts)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
        end = min(end, n)
        yield Block(row, raw[at[row]:at[end]], at[row:end + 1] - at[row])
        row = end


@dataclass
class Words:
    """The words of a block: byte spans, hashes, and the first word of each
    text (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words(block: Block, kind: np.ndarray, lower: bool = False) -> Words:
    """Split texts into maximal runs of the bytes marked in ``kind``."""
    data = LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(starts, ends, Spans(_VALUES[data]).hash(starts, ends), np.searchsorted(starts, block.offsets))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random odd 64-bit value for each byte, for hashing byte sequences."""
    return _VALUES[data]


def word_hash(word: str) -> int:
    """The hash that ``words`` gives to this (already lower-cased) word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(Spans(_VALUES[data]).hash(np.array([0]), np.array([len(data)]))[0])
