"""Mine hard negatives: vectors of other classes nearly as close to an anchor
as its own positives.

All vectors are laid out by class and length and cut into parts, and every
block of anchors meets every part that can hold an answer, one task for each
such pair. In a part, buckets of vectors of similar length keep a sorted list
of the values of each coordinate. The least score that an anchor still needs
bounds the angle to a useful vector, and so a range for each of its
coordinates; the anchor looks up the ranges of its own largest ones, and only
vectors that lie in all of them are scored. Longer vectors come first, so the
score needed rises early, and the search stops at a bucket whose vectors are
all too short. Every score is exact, whatever the ranges leave.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import stored
from tillstar.operators.keys import dense_sequence

#: Rows of a part, and anchors of a block on average.
PART, BLOCK = 1 << 13, 1 << 12
#: Vectors in one length bucket.
BUCKET = 1 << 10
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 3

_PAIR = ["part", "block"]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros. Doubles
    hold the scores exactly unless the numbers are very large."""
    array = vectors.combine_chunks()
    sizes = np.diff(array.offsets.to_numpy())
    flat = array.flatten().to_numpy()
    out = np.zeros((len(array), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    largest = float(np.abs(flat.astype(float)).max(initial=0))
    return out if width * largest * largest >= 2.0 ** 53 else out.astype(float)


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.lengths = ids, labels, vectors, lengths

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        unit = (self.vectors / np.maximum(self.lengths, 1e-300)[:, None]).T.copy()
        order = np.argsort(unit, axis=1)
        return order, np.take_along_axis(unit, order, axis=1)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
        """The vectors that can lie as close to ``unit`` as ``cosine``."""
        if cosine <= 0:
            return slice(None)
        order, values = self._lists
        reach, hits, asked = np.arccos(min(cosine, 1.0)), np.zeros(len(self.ids), dtype=np.int8), 0
        for f in focus:
            angle = np.arccos(np.clip(unit[f], -1, 1))
            low = np.cos(min(angle + reach, np.pi)) - 1e-9
            high = np.cos(max(angle - reach, 0.0)) + 1e-9
            start, end = np.searchsorted(values[f], [low, high])
            if end - start < len(hits):
                hits[order[f][start:end]] += 1
                asked += 1
        return np.flatnonzero(hits == asked) if asked else slice(None)


def _search(rows: pa.Table, anchors: pa.Table, best: int, same_label: bool) -> pa.Table:
    """For each anchor and each of its score ranges (``least`` to ``most``),
    the ``best`` highest scores of vectors with the same or another label."""
    if not len(rows) or not len(anchors):
        return _answers([])
    width = max([int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (rows, anchors)])
    vectors, asked = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    buckets = [Bucket(ids[x], labels[x], vectors[x], lengths[x])
               for x in (order[i:i + BUCKET] for i in range(0, len(order), BUCKET))]
    out = []
    for anchor, label, vector, ranges in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), asked,
                                             anchors["ranges"].to_pylist(), strict=True):
        length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        unit = vector / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        most = np.array([r["most"] for r in ranges])
        need = np.array([r["least"] for r in ranges])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ranges)
        for bucket in buckets:
            near = need.min() / max(length * bucket.lengths[0], 1e-300)
            if near > 1 + 1e-9:
                break
            at = bucket.candidates(unit, focus, near)
            scores = (bucket.vectors[at] @ vector).astype(np.int64)
            others = bucket.ids[at]
            fit = (bucket.labels[at] == label) == same_label
            fit &= (scores >= need.min()) & (others != anchor)
            scores, others = scores[fit], others[fit]
            for k in range(len(ranges) if len(scores) else 0):
                mine = (scores >= need[k]) & (scores <= most[k])
                if mine.any():
                    s, o = np.append(found[k][0], scores[mine]), np.append(found[k][1], others[mine])
                    first = np.lexsort((o, -s))[:best]
                    found[k] = s[first], o[first]
                    if len(first) == best:
                        need[k] = s[first[-1]]
        out += [(anchor, r["of"], o, s) for r, (ss, oo) in zip(ranges, found, strict=True)
                for s, o in zip(ss.tolist(), oo.tolist(), strict=True)]
    return _answers(out)


def _answers(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "of", "vec_id", "score"])


def _best(rows: DataFrame, anchors: DataFrame, best: int, same_label: bool) -> DataFrame:
    """The ``best`` answers over all parts, with their ``rank`` from 1."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, right, best, same_label)

    anchors = anchors.toDF(*anchors.columns)  # columns of their own, though both stem from one table
    found = rows.groupBy(*_PAIR).cogroup(anchors.groupBy(*_PAIR)).applyInArrow(
        search, "anchor_id long, of long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def usable_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component times ``scale``
    rounded down. Rows with a null id or label, a null vector or a component
    that is null or not finite are left out."""
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~wrong).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows marked by ``is_anchor`` (over ``vec_id``).

    A score is the inner product of two vectors in whole steps of 1/``scale``.
    The positives of an anchor are its ``positives`` best other rows of the
    same label. For each, the ``negatives`` best rows of other labels count
    that score from ``least_percent`` to ``most_percent`` of the positive's
    score. Ties go to the smaller id. Needs ``vec_id``, ``embedding`` and
    ``label``; see ``usable_vectors`` for rows left out. Vectors of different
    size are compared as if the shorter one ended in zeros.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; no row for a positive without
    such negatives."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = usable_vectors(embeddings, scale).withColumn("shortness", -length)
    rows = dense_sequence(usable, ["label", "shortness", "vec_id"], "place")
    rows = stored(rows.select("vec_id", "label", "vector", F.expr(f"(place - 1) div {PART}").cast("int").alias("part"),
                              is_anchor.alias("is_anchor")), "vectors")
    last, count = rows.agg(F.max("part"), F.count_if("is_anchor")).first()
    blocks = -(-count // BLOCK) or 1
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    anchors = rows.where("is_anchor").select(
        "vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    rows = rows.select("vec_id", "label", "vector", "part", every_block)

    span = rows.groupBy("label", "block").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    whole = F.array(F.struct(F.lit(None).cast("long").alias("of"), F.lit(-2 ** 63).alias("least"), F.lit(2 ** 63 - 1).alias("most")))
    own = anchors.join(span, ["label", "block"]).select(
        "vec_id", "label", "vector", "block", whole.alias("ranges"), F.explode(F.sequence("first", "last")).alias("part"))
    positive = stored(_best(rows, own, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    ranges = positive.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("of"), F.expr(f"(positive_score * {least_percent} + 99) div 100").alias("least"),
        F.expr(f"(positive_score * {most_percent}) div 100").alias("most"))).alias("ranges"))
    asking = anchors.join(ranges, "vec_id").select(
        "vec_id", "label", "vector", "block", "ranges", F.explode(F.sequence(F.lit(0), F.lit(last or 0))).alias("part"))
    negative = _best(rows, asking, negatives, False).select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return negative.join(positive, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
