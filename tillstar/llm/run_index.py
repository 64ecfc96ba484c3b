"""A run-length compressed Burrows-Wheeler index over a set of byte strings.

The transform of repetitive text falls into few runs of equal bytes. Only at
the first entry of a run is the match length with the preceding suffix stored
(with that suffix's position): inside a run both suffixes step one byte
together, so every other length follows by counting down. Streaming the text
once past these samples gives its matching statistics: for each position, how
long a string starts there that also starts elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstar.llm.tokens import Spans, byte_values


def suffix_order(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All positions sorted by the bytes from there to the end of their
    string; equal rests keep text order.

    The ranked prefixes grow each round by joining the ranks of two or three
    shorter ones, as many as one integer holds. Only positions that still
    share their rank are sorted again."""
    n = len(data)
    bits = n.bit_length()
    joined = min(3, 63 // bits)
    rest = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)  # bytes left in the string
    depth = 8
    key = np.zeros(n + depth, dtype=np.uint64)
    key[:n] = data
    for span in (1, 2, 4):
        key[:n] = key[:n] << np.uint64(8 * span) | key[span:n + span]
    # What lies past the end of the string counts as zero bytes.
    key = key[:n]
    near = np.flatnonzero(rest < depth)
    key[near] &= ~np.uint64(0) << (np.uint64(8) * (depth - rest[near]).astype(np.uint64))
    order = np.argsort(key)
    rank = np.empty(n, dtype=np.int64)  # 1 + the place of the first position of equal rank
    result, active, place = order.copy(), order, np.arange(n)
    sorted_key = key[order]
    longest = int(np.diff(bounds).max(initial=0))
    while True:
        opens = np.ones(len(active), dtype=bool)
        opens[1:] = sorted_key[1:] != sorted_key[:-1]
        heads = np.maximum.accumulate(np.where(opens, np.arange(len(active)), 0))
        rank[active] = place[heads] + 1
        shared = ~opens
        shared[:-1] |= ~opens[1:]
        active, place = active[shared], place[shared]
        if not len(active) or depth >= longest:
            break
        key = rank[active]
        left = rest[active]
        for step in range(1, joined):
            after = np.minimum(active + step * depth, n - 1)
            key = key << bits | np.where(left > step * depth, rank[after], 0)
        order = np.argsort(key)
        active, sorted_key = active[order], key[order]
        result[place] = active
        depth *= joined
    if len(active):  # equal rests of different strings
        result[place] = active[np.argsort(rank[active] << bits | active)]
    return result


@dataclass
class RunIndex:
    """Samples at the run heads of the transform, in text order: where a run
    head's suffix starts, where the suffix before it starts, and the length of
    their match (zero where it is below the length asked for)."""

    position: np.ndarray
    partner: np.ndarray
    match: np.ndarray
    runs: int


def build(data: np.ndarray, bounds: np.ndarray, length: int) -> RunIndex:
    """Index the strings ``data[bounds[i]:bounds[i + 1]]``, storing matches of
    at least ``length`` bytes."""
    order = suffix_order(data, bounds)
    before = data[order - 1].astype(np.int16)
    first = np.zeros(len(data), dtype=bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    before[first[order]] = -1  # the start of a string has no byte before it and always opens a run
    heads = np.ones(len(order), dtype=bool)
    heads[1:] = (before[1:] != before[:-1]) | (before[1:] < 0)
    at = np.flatnonzero(heads[1:]) + 1
    position, partner = order[at], order[at - 1]
    ends = np.repeat(bounds[1:], np.diff(bounds))
    most = np.minimum(ends[position] - position, ends[partner] - partner)
    match = np.zeros(len(at), dtype=np.int64)
    spans = Spans(byte_values(data))
    long = np.flatnonzero(most >= length)
    long = long[spans.hash(position[long], position[long] + length) == spans.hash(partner[long], partner[long] + length)]
    low, high = np.full(len(long), length), most[long]
    while (low < high).any():  # the longest equal length, by halving
        middle = (low + high + 1) // 2
        same = spans.hash(position[long], position[long] + middle) == spans.hash(partner[long], partner[long] + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    match[long] = low
    by_text = np.argsort(position)
    return RunIndex(position[by_text], partner[by_text], match[by_text], int(heads.sum()))


def repeated_starts(index: RunIndex, size: int, length: int) -> np.ndarray:
    """Stream the indexed text of ``size`` bytes past the samples: True where
    a string of ``length`` bytes starts that also starts elsewhere."""
    change = np.zeros(size + 1, dtype=np.int64)
    until_next = np.diff(np.append(index.position, size))
    steps = np.minimum(index.match - length + 1, until_next)
    hit = index.match >= length
    for side in (index.position, index.partner):
        np.add.at(change, side[hit], 1)
        np.add.at(change, side[hit] + steps[hit], -1)
    return np.cumsum(change[:-1]) > 0
