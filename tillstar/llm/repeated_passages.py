"""Remove word passages that occur more than once in a corpus.

A first pass counts in a count-min sketch; its cells can only overestimate. A
second pass takes the windows estimated to be repeated, groups those exactly
and removes the words that a repeated window covers. The sketch counts the
anchor of a window (see ``segments``), which occurs at least as often as the
window itself, so no repeated window is lost at any width of the sketch; a
narrow one only sends more windows to the exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import repeats
from tillstar.llm.repeats import DOCUMENT, SEGMENT, signed
from tillstar.llm.segments import segments
from tillstar.llm.tables import rows_and_text, stored
from tillstar.llm.tokens import RAW, Block, Spans, blocks, words

#: Words of an anchor.
GRAM = 12
#: Rows of the sketch; an anchor counts as repeated if its cell is in each.
DEPTH = 2
#: Cells of a sketch row that are merged by one task, as a power of two.
SHARD_BITS = 20


def _words(block: Block) -> tuple[Spans, np.ndarray]:
    found = words(block, RAW)
    return Spans(found.hashes), found.first


def _cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The cell of each anchor, for each row of the sketch."""
    for row in range(DEPTH):
        yield (anchors >> np.uint64(row * (64 - bits))) & np.uint64((1 << bits) - 1)


def repeated_cells(docs: DataFrame, size: int, bits: int) -> list[np.ndarray]:
    """Sketch the anchors of all texts: for each sketch row a bit per cell,
    set if the merged count is at least two.

    Each task sketches its partition. It sends the cells that it counted, once
    or twice, to the task that merges their part of the sketch. What reaches
    the driver is ``DEPTH * 2**bits`` bits, whatever the corpus holds."""
    part = min(bits, SHARD_BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments(*_words(block), size, GRAM).anchor for block in blocks(batch.column(0))]
            anchors = np.concatenate([*found, np.zeros(0, np.uint64)])
            if not len(anchors):
                continue
            for row, cells in enumerate(_cells(anchors, bits)):
                cells = np.sort(cells)
                third = np.zeros(len(cells), dtype=bool)  # a third count adds nothing to "at least two"
                third[2:] = cells[2:] == cells[:-2]
                cells = cells[~third]
                shards, starts = np.unique(cells >> np.uint64(part), return_index=True)
                own = (cells & np.uint64((1 << part) - 1)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((shards + np.uint64(row << (bits - part))).astype(np.int32)),
                     pa.array([x.tobytes() for x in np.split(own, starts[1:])], pa.binary())], names=["shard", "cells"])

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << part, dtype=np.uint8)
        for batch in parts:
            for x in batch.column("cells"):
                cells = np.frombuffer(x.as_buffer(), dtype=np.uint32)
                again = np.zeros(len(cells), dtype=bool)
                again[1:] = cells[1:] == cells[:-1]
                for once in (cells[~again], cells[again]):  # each cell is in either at most once
                    counts[once] = np.minimum(counts[once] + 1, 2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([np.packbits(counts > 1).tobytes()], pa.binary())],
                                         names=["shard", "bits"])

    merged = docs.select("text").mapInArrow(sketch, "shard int, cells binary") \
        .groupBy("shard").applyInArrow(merge, "shard int, bits binary").collect()
    rows = [np.zeros(1 << max(0, bits - 3), dtype=np.uint8) for _ in range(DEPTH)]
    for shard, found in merged:
        row, place = divmod(shard, 1 << (bits - part))
        rows[row][place * len(found):(place + 1) * len(found)] = np.frombuffer(found, dtype=np.uint8)
    return rows


def _estimated(sketch, bits: int) -> Callable[[np.ndarray], np.ndarray]:
    def keep(anchors: np.ndarray) -> np.ndarray:
        repeated = np.ones(len(anchors), dtype=bool)
        for row, cells in zip(sketch.value, _cells(anchors, bits), strict=True):
            at = cells.astype(np.int64)
            repeated &= (row[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return repeated
    return keep


def _window_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row for each window of the listed segments."""
    for batch in batches:
        places = batch.column(1)
        firsts = np.asarray(places.offsets)
        firsts = firsts - firsts[0]
        flat = places.flatten()
        anchor, content, copies, start, windows = (flat.field(i).to_numpy() for i in range(5))
        for block in blocks(batch.column(0)):
            spans, first = _words(block)
            rows = firsts[block.first_row:block.first_row + len(block) + 1]
            of = np.arange(rows[0], rows[-1])
            at = np.repeat(first[:-1], np.diff(rows)) + start[of]
            count = windows[of].astype(np.int64)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(at, count) + offset
            of = np.repeat(of, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[of]) for x in (anchor, content, copies)]
                + [pa.array(offset.astype(np.int32)), signed(spans.hash(begin, begin + size))],
                names=[*SEGMENT, "copies", "offset", "window"])


def _keep_words(batches: Iterator[pa.RecordBatch], keep_layout: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2)
        for block in blocks(batch.column(1)):
            found = words(block, RAW)
            counts = found.counts()
            gone = np.zeros(len(found.starts), dtype=bool)
            for i in range(len(block)):
                x = spans[block.first_row + i]
                if x.is_valid:
                    gone[found.first[i]:found.first[i + 1]] = repeats.covered(np.asarray(x.values), int(counts[i]))
            # Bytes of kept words, each with a space before it unless it is the first of its text.
            kept = np.flatnonzero(~gone)
            text = np.searchsorted(found.first, kept, side="right") - 1
            length = found.ends[kept] - found.starts[kept] + 1
            ends = np.cumsum(length)
            begin = ends - length
            out = np.full(int(ends[-1]) if len(ends) else 0, 0x20, dtype=np.uint8)
            inside = np.ones(len(out), dtype=bool)
            inside[begin] = False
            change = np.zeros(len(block.data) + 1, dtype=np.int8)
            change[found.starts[kept]] += 1
            change[found.ends[kept]] -= 1
            out[inside] = block.data[np.cumsum(change[:-1], dtype=np.int8) > 0]
            per_text = np.concatenate([[0], np.cumsum(np.bincount(text, length, len(block)).astype(np.int64))])
            data = out.tobytes()
            joined = [data[a + 1:b].decode("utf-8", "replace")
                      for a, b in zip(per_text[:-1].tolist(), per_text[1:].tolist(), strict=True)]
            if keep_layout:
                for i in np.flatnonzero(np.bincount(text, minlength=len(block)) == counts).tolist():
                    joined[i] = batch.column(1)[block.first_row + i].as_py()
            removed = counts - np.bincount(text, minlength=len(block))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first_row, len(block)), pa.array(joined, pa.string()),
                 pa.array(counts.astype(np.int64)), pa.array(removed.astype(np.int64))],
                names=["row", "kept", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, size: int = 35, sketch_bits: int = 26,
                             keep_layout: bool = False) -> DataFrame:
    """Cut every repeated passage of ``size`` words out of ``docs``.

    Needs the columns ``doc_id`` and ``text``. Returns one row per input row:
    ``row`` (its other columns), ``kept`` (the remaining words, joined by one
    space; with ``keep_layout``, a text that loses nothing stays as it is),
    ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space and are compared as they
    are. A null or blank text has no words and stays as an empty one; a text
    of fewer than ``size`` words loses nothing. Rows with equal texts count as
    copies of each other, even with one id. ``size`` has to be over 12;
    ``sketch_bits`` is the width of a sketch row as a power of two and changes
    only the cost."""
    docs = repeats.keyed(rows_and_text(docs))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size, sketch_bits))
    found = stored(repeats.occurrences(docs, _words, size, GRAM, _estimated(sketch, sketch_bits)), "word-segments")
    repeated = stored(repeats.repeated_segments(found), "repeated-word-segments")
    windows = repeats.with_places(docs, repeated.where("variants > 1")).select("text", "places").mapInArrow(
        lambda batches: _window_rows(batches, size), "anchor long, content long, copies long, offset int, window long")
    hits = repeats.whole(repeated.where("variants = 1"), size) \
        .unionByName(repeats.repeated_windows(stored(windows, "word-windows"), size))
    schema = docs.select("row", F.lit(None).cast("string").alias("kept"), F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema
    return repeats.with_spans(docs, found, hits).select("row", "text", "spans").mapInArrow(
        lambda batches: _keep_words(batches, keep_layout), schema)
