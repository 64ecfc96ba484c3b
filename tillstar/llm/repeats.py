"""Finding windows of tokens that occur more than once in a corpus.

The steps shared by the removal of repeated byte strings and of repeated word
passages. Texts are reduced to anchored segments (see ``segments``); copies of
a segment are counted once with their number, so a text that thousands of
documents share costs one row from there on. Segments with one anchor are the
only ones that can hold equal windows. How windows are compared inside such a
group is up to the caller.

Documents are told apart by two hashes, of ``doc_id`` and of the text. Rows
that agree in both have the same text and so the same result; null and
repeated ids are therefore harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.segments import segments
from tillstar.llm.tokens import Block, Spans, blocks

DOCUMENT = ["row_id", "text_id"]
SEGMENT = ["anchor", "content"]

#: Turns a block of texts into the hashes of its token spans and the first token of each text.
Tokeniser = Callable[[Block], tuple[Spans, np.ndarray]]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``row`` and ``text``) and the two hashes of each row."""
    return docs.withColumn("row_id", F.xxhash64(F.col("row").getField("doc_id"))) \
        .withColumn("text_id", F.xxhash64("text"))


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def occurrences(docs: DataFrame, tokenise: Tokeniser, size: int, gram: int,
                keep: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """One row per segment of each text: its document, anchor, content hash,
    first token and number of windows. ``keep`` may drop segments by anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [batch.column(i).to_numpy() for i in (0, 1)]
            for block in blocks(batch.column(2)):
                spans, first = tokenise(block)
                found = segments(spans, first, size, gram)
                if keep is not None:
                    found = found.only(keep(found.anchor))
                if not len(found.start):
                    continue
                of = np.searchsorted(first, found.start, side="right") - 1
                content = spans.hash(found.start, found.start + found.windows + size - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[block.first_row + of]) for x in ids]
                    + [signed(found.anchor), signed(content), pa.array((found.start - first[of]).astype(np.int32)),
                       pa.array(found.windows.astype(np.int32))],
                    names=[*DOCUMENT, *SEGMENT, "start", "windows"])

    return docs.select(*DOCUMENT, "text").mapInArrow(
        cut, "row_id long, text_id long, anchor long, content long, start int, windows int")


def repeated_segments(found: DataFrame) -> DataFrame:
    """Each distinct segment whose anchor occurs more than once: the number of
    its ``copies``, one place where it stands, and of its anchor the number of
    distinct segments (``variants``) and of their windows (``group_windows``)."""
    distinct = found.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in (*DOCUMENT, "start", "windows")])
    groups = distinct.groupBy("anchor").agg(
        F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("variants"),
        F.sum("windows").alias("group_windows")).where("_copies > 1").drop("_copies")
    return distinct.join(groups, "anchor")


def with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The texts in which ``places`` (segments) stand, each with the list of them."""
    listed = places.groupBy(*DOCUMENT).agg(F.collect_list(
        F.struct(*SEGMENT, "copies", "start", "windows")).alias("places"))
    return docs.select(*DOCUMENT, "text").join(listed, DOCUMENT)


def runs_of(hit: np.ndarray, size: int) -> list[int]:
    """Token spans covered by the windows that start where ``hit`` is true, as
    first and end in turn."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    edges[1::2] += size - 1
    return edges.tolist()


def repeated_windows(windows: DataFrame, size: int) -> DataFrame:
    """Count windows exactly by anchor and hash over all distinct segments.

    ``windows`` has one row per window of a distinct segment: the segment, its
    ``copies``, the ``offset`` in it and the ``window`` hash. Returns the
    covered ``spans`` of each segment that holds a window found twice."""
    key = ["anchor", "window"]
    twice = windows.groupBy(*key).agg(F.sum("copies").alias("n")).where("n > 1").select(*key)
    offsets = windows.join(twice, key).groupBy(*SEGMENT).agg(F.collect_set("offset").alias("offsets"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for offset in batch.column(2).to_pylist():
                hit = np.zeros(max(offset) + 1, dtype=bool)
                hit[offset] = True
                spans.append(runs_of(hit, size))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.int32()))],
                                             names=[*SEGMENT, "spans"])

    return offsets.mapInArrow(joined, "anchor long, content long, spans array<int>")


def whole(segments_: DataFrame, size: int) -> DataFrame:
    """Segments that are repeated from end to end, as one span each."""
    return segments_.select(*SEGMENT, F.array(F.lit(0), (F.col("windows") + F.lit(size - 1)).cast("int")).alias("spans"))


def with_spans(docs: DataFrame, found: DataFrame, hits: DataFrame) -> DataFrame:
    """All of ``docs`` with ``spans``: the covered token spans, as first and
    end in turn, unsorted and overlapping; null where nothing is repeated."""
    moved = found.join(hits, SEGMENT).select(
        *DOCUMENT, F.transform("spans", lambda x: x + F.col("start")).alias("moved"))
    spans = moved.groupBy(*DOCUMENT).agg(F.flatten(F.collect_set("moved")).alias("spans"))
    return docs.join(spans, DOCUMENT, "left")


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` tokens that lies in a span."""
    change = np.bincount(spans[::2], minlength=size + 1) - np.bincount(spans[1::2], minlength=size + 1)
    return np.cumsum(change[:size]) > 0
