"""Anchored segments: meeting points for equal windows of any two texts.

A window is ``size`` consecutive tokens. Its anchor is the ``gram``-token run
inside it with the smallest hash (the leftmost of equals), so equal windows
always have equal anchors, wherever they stand. Consecutive windows with one
anchor position form a segment. Texts therefore need one row per segment
instead of one per window, and windows only ever have to be compared between
segments with the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstar.llm.tokens import Spans


@dataclass
class Segments:
    """Parallel arrays: anchor hash, first window, number of windows."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def only(self, keep: np.ndarray) -> Segments:
        return Segments(self.anchor[keep], self.start[keep], self.windows[keep])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def segments(spans: Spans, first: np.ndarray, size: int, gram: int) -> Segments:
    """The segments of texts laid end to end; ``first`` holds where each text
    starts in the token sequence (one more entry than texts)."""
    grams = spans.grams(gram)
    total = int(first[-1])
    empty = np.zeros(0, np.int64)
    if total < size:
        return Segments(np.zeros(0, np.uint64), empty, empty)
    bits = np.uint64(max(1, int(total).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    places = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_min((grams & ~low) | places, size - gram + 1)
    at = (least & low).astype(np.int64)
    inside = np.zeros(len(at) + 1, dtype=np.int32)  # windows within one text
    lengths = np.diff(first)
    long = lengths >= size
    np.add.at(inside, first[:-1][long], 1)
    np.add.at(inside, first[1:][long] - size + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    opens = inside.copy()
    opens[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    edge = np.zeros(len(at) + 1, dtype=bool)
    edge[first[:-1][long]] = True
    opens |= edge[:-1] & inside
    start = np.flatnonzero(opens)
    total_inside = np.concatenate([[0], np.cumsum(inside)])
    windows = np.diff(np.append(total_inside[start], total_inside[-1]))
    return Segments(grams[at[start]], start, windows)
