"""Find passages of benchmark items in a corpus by Wu-Manber search.

The patterns are the windows of ``size`` consecutive words of each item. For
each pattern length a shift table tells from the last two words of a position
how far the search may skip before a pattern can end; where it may not skip,
the bucket of patterns with the same last (and first) words is compared with
the text word by word. The search advances many stretches of the text at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.repeats import covered, runs_of
from tillstar.llm.tables import rows_and_text, stored
from tillstar.llm.tokens import PLAIN, Block, Spans, Words, blocks, words

#: Benchmark text that is compiled into one table and broadcast. A larger
#: benchmark is searched for in several passes.
TABLE_BYTES = 32 << 20
#: Words that one stretch of the search covers.
STRETCH = 256


@dataclass
class PatternTable:
    """The patterns of one length, sorted by the hash of their outer blocks."""

    length: int
    block: int
    bits: int
    shift: np.ndarray
    outer: np.ndarray
    hashes: np.ndarray
    texts: list[bytes]
    items: list[list[str]]


def _outer(spans: Spans, starts: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    return spans.hash(starts, starts + block) * np.uint64(3) + spans.hash(ends - block, ends)


def _plain(block: Block, found: Words, start: int, end: int) -> bytes:
    data = block.data
    return b" ".join([data[a:b].tobytes() for a, b in zip(found.starts[start:end], found.ends[start:end], strict=True)]) \
        .lower()  # lower() of bytes changes A-Z only


def compile_patterns(items: list[tuple[str | None, str | None]], size: int) -> list[PatternTable]:
    """One table per pattern length from (item id, text) pairs. An item of
    fewer than ``size`` words is one pattern; one without words is none."""
    patterns: dict[int, dict[bytes, tuple[np.ndarray, set[str]]]] = defaultdict(dict)
    for block in blocks(pa.array([text for _, text in items], pa.string())):
        found = words(block, PLAIN, lower=True)
        for i in range(len(block)):
            item = items[block.first_row + i][0]
            start, end = int(found.first[i]), int(found.first[i + 1])
            length = min(size, end - start)
            for at in range(start, end - length + 1) if length else ():
                entry = patterns[length].setdefault(_plain(block, found, at, at + length),
                                                    (found.hashes[at:at + length], set()))
                if item is not None:
                    entry[1].add(item)
    tables = []
    for length, own in sorted(patterns.items()):
        texts = list(own)
        hashes = np.array([own[x][0] for x in texts], dtype=np.uint64).reshape(-1, length)
        spans, firsts = Spans(hashes.ravel()), np.arange(len(texts)) * length
        block = min(2, length)
        bits = max(10, (4 * hashes.size).bit_length())
        shift = np.full(1 << bits, length - block + 1, dtype=np.int64)
        for end in range(block, length + 1):
            cell = (spans.hash(firsts + end - block, firsts + end) >> np.uint64(64 - bits)).astype(np.int64)
            np.minimum.at(shift, cell, length - end)
        outer = _outer(spans, firsts, firsts + length, block)
        order = np.argsort(outer, kind="stable")
        tables.append(PatternTable(length, block, bits, shift, outer[order], hashes[order],
                                   [texts[i] for i in order], [sorted(own[texts[i]][1]) for i in order]))
    return tables


def search(table: PatternTable, block: Block, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences in a block of texts: first word and pattern number."""
    n, length = len(found.hashes), table.length
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none
    spans = Spans(found.hashes)
    shift = table.shift[(spans.grams(table.block) >> np.uint64(64 - table.bits)).astype(np.int64)]
    at = np.arange(length, n + 1, STRETCH)  # the end of the window under the search, for each stretch
    stop = np.minimum(at + STRETCH, n + 1)
    ends = []
    while len(at):
        skip = shift[at - table.block]
        ends.append(at[skip == 0])
        at = at + np.maximum(skip, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    end = np.concatenate(ends)
    start = end - length
    outer = _outer(spans, start, end, table.block)
    low, high = np.searchsorted(table.outer, outer), np.searchsorted(table.outer, outer, side="right")
    starts, patterns = [none], [none]
    while (open_ := low < high).any():
        start, low, high = start[open_], low[open_], high[open_]
        same = np.ones(len(start), dtype=bool)
        for k in range(length):
            same &= found.hashes[start + k] == table.hashes[low, k]
        starts.append(start[same])
        patterns.append(low[same])
        low = low + 1
    start, pattern = np.concatenate(starts), np.concatenate(patterns)
    text = np.searchsorted(found.first, start, side="right")
    ok = start + length <= found.first[text]  # not across two texts
    ok[ok] = [_plain(block, found, s, s + length) == table.texts[p]
              for s, p in zip(start[ok].tolist(), pattern[ok].tolist(), strict=True)]
    return start[ok], pattern[ok]


def _scan(batches: Iterator[pa.RecordBatch], tables: list[PatternTable]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        earlier_spans, earlier_items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
        for block in blocks(batch.column(1)):
            found = words(block, PLAIN, lower=True)
            counts = found.counts()
            spans = [list(x) for x in earlier_spans[block.first_row:block.first_row + len(block)]]
            items = [set(x) for x in earlier_items[block.first_row:block.first_row + len(block)]]
            for table in tables:
                start, pattern = search(table, block, found)
                text = np.searchsorted(found.first, start, side="right") - 1
                for i, s, p in zip(text.tolist(), (start - found.first[text]).tolist(), pattern.tolist(), strict=True):
                    spans[i] += (s, s + table.length)
                    items[i].update(table.items[p])
            for i, x in enumerate(spans):
                if x:
                    spans[i] = runs_of(covered(np.array(x), int(counts[i])), 1)
            rows = slice(block.first_row, block.first_row + len(block))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows], pa.array(counts.astype(np.int64)),
                 pa.array(spans, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                names=["row", "text", "n_words", "hits", "items"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Search every text of ``docs`` for the word windows of ``benchmark``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Returns one row per row of ``docs``: ``row`` (its other columns),
    ``text``, ``n_words``, ``hits`` (the maximal runs of words inside any
    occurrence, as first and end word in turn) and ``items`` (the ids, as text
    and sorted as such, of the items that a window of occurs).

    Words are runs of digits, letters and non-ASCII characters; A-Z equal a-z.
    Null and empty texts have no words and no hits. An item with a null id
    still marks its words but is not listed; repeated items count once."""
    schema = rows_and_text(docs).select("row", "text", F.lit(0).cast("long").alias("n_words"),
                                        F.array().cast("array<int>").alias("hits"),
                                        F.array().cast("array<string>").alias("items"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // TABLE_BYTES) or 1
    scanned = schema
    for k in range(passes):
        if k:
            scanned = stored(scanned, "benchmark-pass")
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        tables = docs.sparkSession.sparkContext.broadcast(
            compile_patterns([(r["item"], r["text"]) for r in part.toLocalIterator()], size))
        scanned = scanned.mapInArrow(lambda batches, t=tables: _scan(batches, t.value), schema.schema)
    return scanned
