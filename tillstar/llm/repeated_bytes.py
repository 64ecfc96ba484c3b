"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that starts at two places of the corpus, in
one document or two, is removed wherever it stands. Anchored segments bring
equal strings together; a run-length compressed Burrows-Wheeler index over the
distinct segments of a group of anchors, with samples at the run heads, gives
the matching statistics that mark the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import repeats
from tillstar.llm.repeats import DOCUMENT, SEGMENT, signed
from tillstar.llm.run_index import build, repeated_starts
from tillstar.llm.tables import rows_and_text, stored
from tillstar.llm.tokens import Block, Spans, blocks, byte_values

#: Bytes of an anchor; shorter ones would occur by chance.
GRAM = 32
#: An index covers the segments of whole anchors, about this many bytes of them.
INDEX_BYTES = 1 << 17
#: An anchor with more bytes of distinct segments has its windows counted by
#: Spark instead, so that no task has to index them together (which takes
#: about a hundred times their size in memory).
GROUP_BYTES = 3 << 20


def _bytes(block: Block) -> tuple[Spans, np.ndarray]:
    return Spans(byte_values(block.data)), block.offsets


def _segment_bytes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments."""
    for batch in batches:
        places = batch.column(1)
        firsts = np.asarray(places.offsets)
        flat = places.flatten()
        anchor, content, copies, start, windows = (flat.field(i).to_numpy() for i in range(5))
        for block in blocks(batch.column(0)):
            data = block.data.tobytes()
            rows = slice(block.first_row, block.first_row + len(block) + 1)
            mine = slice(firsts[rows][0] - firsts[0], firsts[rows][-1] - firsts[0])
            at = np.repeat(block.offsets[:-1], np.diff(firsts[rows])) + start[mine]
            cut = [data[a:b] for a, b in zip(at.tolist(), (at + windows[mine] + length - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[mine]) for x in (anchor, content, copies)] + [pa.array(cut, pa.binary())],
                names=[*SEGMENT, "copies", "data"])


def _index_hits(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Index whole groups of anchors, as they come sorted, and give each
    segment its repeated spans."""
    anchors: list[int] = []
    contents: list[int] = []
    copies: list[int] = []
    data: list[bytes] = []
    held = 0

    def marked() -> pa.RecordBatch:
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in data])])
        text = np.frombuffer(b"".join(data), dtype=np.uint8)
        hit = repeated_starts(build(text, bounds, length), len(text), length)
        spans = []
        for i, n in enumerate(copies):
            if n > 1:  # the index holds one of several copies, which all match to their end
                spans.append([0, len(data[i])])
            else:
                spans.append(repeats.runs_of(hit[bounds[i]:bounds[i + 1]], length))
        return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(contents, pa.int64()),
                                           pa.array(spans, pa.list_(pa.int32()))], names=[*SEGMENT, "spans"])

    for batch in batches:
        for anchor, content, n, x in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if held >= INDEX_BYTES and anchor != anchors[-1]:
                yield marked()
                anchors, contents, copies, data, held = [], [], [], [], 0
            anchors.append(anchor)
            contents.append(content)
            copies.append(n)
            data.append(x)
            held += len(x)
    if data:
        yield marked()


def _window_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each window of the segments."""
    for batch in batches:
        anchor, content, copies = (batch.column(i).to_numpy() for i in range(3))
        for block in blocks(batch.column(3)):
            grams = Spans(byte_values(block.data)).grams(length)
            count = np.diff(block.offsets) - length + 1
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            of = np.repeat(np.arange(len(block)), count)
            row = block.first_row + of
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[row]), pa.array(content[row]), pa.array(copies[row]), pa.array(offset.astype(np.int32)),
                 signed(grams[block.offsets[of] + offset])], names=[*SEGMENT, "copies", "offset", "window"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        texts = batch.column(1).cast(pa.binary())
        for text, spans in zip(texts, batch.column(2), strict=True):
            data = text.as_py() or b""
            if not spans.is_valid:
                removed.append([])
                kept.append(data)
                continue
            gone = repeats.covered(np.asarray(spans.values), len(data))
            removed.append(repeats.runs_of(gone, 1))
            kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()),
                                          pa.array(removed, pa.list_(pa.int32()))], names=["row", "kept", "removed"])


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every repeated string of ``length`` bytes out of ``docs``.

    Needs the columns ``doc_id`` and ``text``. Returns one row per input row:
    ``row`` (its other columns), ``kept`` (the remaining bytes, joined) and
    ``removed`` (the maximal removed runs as first and end byte in turn).

    A null text counts as empty. An empty or short text keeps all its bytes.
    Rows with equal texts count as copies of each other, even with one id.
    ``length`` has to be over 32."""
    docs = repeats.keyed(rows_and_text(docs))
    found = stored(repeats.occurrences(docs, _bytes, length, GRAM), "byte-segments")
    repeated = stored(repeats.repeated_segments(found), "repeated-byte-segments")
    size = F.col("group_windows") + F.col("variants") * F.lit(length - 1)
    alone, varied = repeated.where("variants = 1"), repeated.where("variants > 1")

    def content(places: DataFrame) -> DataFrame:
        return repeats.with_places(docs, places).select("text", "places").mapInArrow(
            lambda batches: _segment_bytes(batches, length), "anchor long, content long, copies long, data binary")

    indexed = content(varied.where(size <= GROUP_BYTES)).repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(lambda batches: _index_hits(batches, length), "anchor long, content long, spans array<int>")
    counted = stored(content(varied.where(size > GROUP_BYTES)).mapInArrow(
        lambda batches: _window_rows(batches, length),
        "anchor long, content long, copies long, offset int, window long"), "byte-windows")
    hits = repeats.whole(alone, length).unionByName(indexed.where(F.size("spans") > 0)) \
        .unionByName(repeats.repeated_windows(counted, length))
    schema = docs.select("row").withColumn("kept", F.lit(b"")).withColumn("removed", F.array(F.lit(0))).schema
    return repeats.with_spans(docs, found, hits).select("row", "text", "spans").mapInArrow(_cut_out, schema)
