"""Find stretches of text that repeat the same few words over and over.

A run is a stretch of words with period p (words p apart are equal) that holds
at least two periods and that no neighbouring word extends. Runs are found
online, as words are appended. Every completed block of 1, 2, 4, 8 ... words
that starts at a multiple of its size is a catcher: when the latest words of
the text equal the block, the distance between the two is a candidate period.
The words before and after both are compared as far as they agree; two whole
periods make a square, and squares with one period that overlap are one run.
Comparisons that reach the end of the text go on with the next words.

A block of size b waits for periods from 2b-1 to 4b-2. One half of a square
with such a period always holds a whole aligned block, so each square is
caught, and there are only two catchers of each size to ask for each new word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.tables import rows_and_text
from tillstar.llm.tokens import mix, powers

#: Texts are searched together until they have so many words.
TOGETHER = 1 << 14

_NONE = np.zeros((0, 3), dtype=np.int64)


class SquareCatcher:
    """Runs of a growing sequence of numbered words."""

    def __init__(self, longest_period: int | None = None):
        self._longest = longest_period
        self._n = 0
        self._sums = np.zeros(1, dtype=np.uint64)  # of word values times powers of a base
        self._closed = _NONE  # start, end, period of runs that can't grow any more
        self._open = _NONE  # stretches that reach the end of the text, squares or not yet

    # -- equal spans ---------------------------------------------------------
    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the ``size`` words from ``a`` equal those from ``b``, the later place."""
        up = powers(self._n + 1)[0]
        return (self._sums[a + size] - self._sums[a]) * up[b - a] == self._sums[b + size] - self._sums[b]

    def _agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` onwards (``step`` 1), or before both (-1)."""
        low = np.zeros(len(a), dtype=np.int64)
        high = self._n - b if step > 0 else a.copy()
        while (low < high).any():
            size = (low + high + 1) // 2
            same = self._same(a, b, size) if step > 0 else self._same(a - size, b - size, size)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low

    # -- appending -------------------------------------------------------------
    def append(self, words: np.ndarray) -> None:
        """Add words, given as numbers that are equal for equal words."""
        old, self._n = self._n, self._n + len(words)
        values = mix(words.astype(np.uint64) + np.uint64(1)) * powers(self._n)[0][old:]
        self._sums = np.concatenate([self._sums, self._sums[-1] + np.cumsum(values, dtype=np.uint64)])
        start, end, period = self._open.T
        self._settle(start, end + self._agree(end - period, end, 1), period)
        size = 1
        while 2 * size - 1 <= min(self._n - size, self._longest or self._n):
            self._catch(size, max(old - size + 1, 2 * size - 1))
            size *= 2

    def _catch(self, size: int, first: int) -> None:
        """Hold the ``size`` words from each place since ``first`` against the
        two catchers of that size in reach."""
        late = np.arange(first, self._n - size + 1)
        block = (late - 2 * size + 1) // size * size
        hit = self._same(block, late, size)
        other = late[block >= size]
        early = block[block >= size] - size
        hit_early = self._same(early, other, size)
        block = np.concatenate([block[hit], early[hit_early]])
        late = np.concatenate([late[hit], other[hit_early]])
        if not len(late):
            return
        # Neighbouring blocks with one distance are parts of one stretch.
        order = np.lexsort((block, late - block))
        block, period = block[order], (late - block)[order]
        opens = np.ones(len(block), dtype=bool)
        opens[1:] = (period[1:] != period[:-1]) | (block[1:] != block[:-1] + size)
        block, period = block[opens], period[opens]
        new = ~self._known(block, block + period + size, period)
        block, period = block[new], period[new]
        self._settle(block - self._agree(block, block + period, -1),
                     block + period + self._agree(block, block + period, 1), period)

    def _known(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether a span lies in a run of which its period is a multiple."""
        runs = np.concatenate([self._closed, self._open[self._open[:, 1] - self._open[:, 0] >= 2 * self._open[:, 2]]])
        if not len(runs):
            return np.zeros(len(start), dtype=bool)
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        reach = np.maximum.accumulate(runs[:, 1])
        widest = np.maximum.accumulate(np.where(runs[:, 1] == reach, np.arange(len(runs)), 0))
        at = np.searchsorted(runs[:, 0], start, side="right") - 1
        run = runs[widest[at]]
        return (at >= 0) & (run[:, 1] >= end) & (period % run[:, 2] == 0)

    def _settle(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """File stretches as open or closed. Of squares with one extent the
        smallest period counts: the others are its multiples."""
        found = np.stack([start, end, period], axis=1)
        if self._longest:
            found = found[period <= self._longest]
        still = self._open[self._open[:, 1] == self._n]
        square = found[:, 1] - found[:, 0] >= 2 * found[:, 2]
        at_end = found[:, 1] == self._n
        self._closed = _smallest(np.concatenate([self._closed, found[square & ~at_end]]))
        still = np.concatenate([still, found[at_end]])
        square = still[:, 1] - still[:, 0] >= 2 * still[:, 2]
        self._open = np.concatenate([_smallest(still[square]), np.unique(still[~square], axis=0)])

    def runs(self) -> np.ndarray:
        """The runs so far: rows of start, length and smallest period, in this order."""
        found = np.concatenate([self._closed, self._open[self._open[:, 1] - self._open[:, 0] >= 2 * self._open[:, 2]]])
        found = found[np.lexsort((found[:, 2], found[:, 0]))]
        return np.stack([found[:, 0], found[:, 1] - found[:, 0], found[:, 2]], axis=1)


def _smallest(runs: np.ndarray) -> np.ndarray:
    """One run for each start and end: that with the smallest period."""
    if len(runs) < 2:
        return runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def periodic_runs(texts: list[list[bytes]], periods: int = 4, shortest: int = 6) -> list[np.ndarray]:
    """Start, length and period of each run of at least ``periods`` periods and
    ``shortest`` words, for each text. The texts are laid end to end; a number
    that stands for no word and occurs once keeps them apart."""
    numbers: dict[bytes | int, int] = {}
    laid = [w for i, text in enumerate(texts) for w in (*text, i)]
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in laid])
    first = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
    longest = max(map(len, texts)) // periods
    if longest == 0 or len(numbers) == len(laid):
        return [_NONE] * len(texts)
    catcher = SquareCatcher(longest)
    catcher.append(codes)
    runs = catcher.runs()
    runs = runs[runs[:, 1] >= np.maximum(shortest, periods * runs[:, 2])]
    parts = np.split(runs, np.searchsorted(runs[:, 0], first[1:-1]))
    return [part - [start, 0, 0] for part, start in zip(parts, first[:-1], strict=True)]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return [w for w, g in zip(words, gone.tolist(), strict=True) if not g]


def collapse_periodic_runs(docs: DataFrame, periods: int = 4, shortest: int = 6) -> DataFrame:
    """Find the runs in the ``text`` of each document and keep one period of each.

    Returns one row per input row: ``row`` (all columns but the text), ``runs``
    (``start``, ``length`` and ``period`` in words, by start, then period) and
    ``kept``, the words left, joined by one space. Words stand between ASCII
    white space. ``periods`` is 2 or more. Null, empty and blank texts have no
    runs and an empty ``kept``."""
    if periods < 2:
        raise ValueError("a run has at least two periods")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, group, size = batch.column(1).cast(pa.binary()), 0, [], 0
            for i in range(len(texts)):
                group.append((texts[i].as_py() or b"").split())
                size += len(group[-1])
                if size >= TOGETHER or i + 1 == len(texts):
                    found = periodic_runs(group, periods, shortest)
                    kept = [b" ".join(collapse(x, r) if len(r) else x) for x, r in zip(group, found, strict=True)]
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                    items = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found).T], fields=list(run))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(kept)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items),
                         pa.array(kept, pa.binary()).cast(pa.string())], names=["row", "runs", "kept"])
                    start, group, size = i + 1, [], 0

    docs = rows_and_text(docs)
    schema = docs.selectExpr("row", "array(struct(0L as start, 0L as length, 0L as period)) as runs", "text as kept").schema
    return docs.mapInArrow(scan, schema)
