"""Toxicity scores from subword embeddings.

Each character n-gram of a word has an embedding. The embeddings of a text are
averaged and a linear softmax turns the average into a score; both are trained
together. A misspelt or inflected word shares most n-grams with the word it
comes from, so words that no training text held are understood as well.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import rows_and_text
from tillstar.llm.tokens import LOWER, PLAIN, Block, Spans, blocks, byte_values, words

log = logging.getLogger("tillstar.toxicity")

#: Lengths of the n-grams in bytes; the space before and after a word counts.
GRAMS = (4, 6, 8)
#: Embeddings, as a power of two; n-grams are hashed to them.
TABLE_BITS = 20
#: N-grams in fewer training texts than this are left out.
LEAST_TEXTS = 3
_SPACE = 0x20


@dataclass
class Grams:
    """The n-grams of a block: for each length the cell at every byte and
    whether an n-gram begins there, and the first byte of each text (one more
    entry than texts)."""

    cells: list[np.ndarray]
    valid: list[np.ndarray]
    first: np.ndarray

    def per_text(self, values: list[np.ndarray]) -> np.ndarray:
        """Sums by text of one value for each n-gram of each length."""
        total = np.zeros(int(self.first[-1]) + 1)
        for x, valid in zip(values, self.valid, strict=True):
            total[1:len(x) + 1] += np.where(valid, x, 0)
        return np.diff(np.cumsum(total)[self.first])


def grams(block: Block) -> Grams:
    found = words(block, PLAIN, lower=True)
    # Each word with a space on both sides, so that n-grams see where it begins and ends.
    lengths = found.ends - found.starts
    ends = np.concatenate([[0], np.cumsum(lengths + 1)])
    data = np.full(int(ends[-1]) + 1, _SPACE, dtype=np.uint8)
    inside = np.ones(len(data), dtype=bool)
    inside[ends] = False
    letters = np.arange(lengths.sum()) + np.repeat(found.starts - (np.cumsum(lengths) - lengths), lengths)
    data[inside] = LOWER[block.data[letters]]
    spans = Spans(byte_values(data))
    spaces = np.cumsum(~inside)
    cells, valid = [], []
    for size in GRAMS:
        cells.append((spans.grams(size) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
        n = len(cells[-1])
        valid.append(spaces[size - 2:size - 2 + n] == spaces[:n])  # no space but at its ends
    return Grams(cells, valid, ends[found.first])


@dataclass
class Model:
    """``embeddings`` (cells by dimensions), ``weights`` (dimensions by the two
    classes) and ``bias``."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def worth(self) -> np.ndarray:
        """What each cell adds to the log-odds, before the average."""
        return (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)


def log_odds(found: Grams, worth: np.ndarray, bias: float) -> np.ndarray:
    """The log-odds of each text; minus infinity for one without n-grams."""
    total = found.per_text([worth[x] for x in found.cells])
    number = found.per_text([np.ones(len(x)) for x in found.cells])
    return np.where(number > 0, total / np.maximum(number, 1) + bias, -np.inf)


def train(texts: list[str], labels: list[int], steps: int = 150, dimensions: int = 8, rate: float = 8.0,
          seed: int = 1) -> Model:
    """Fit embeddings and softmax together by gradient descent with momentum
    on the log loss; both classes weigh the same."""
    random = np.random.default_rng(seed)
    truth = np.array(labels, dtype=float)
    size = 1 << TABLE_BITS
    model = Model(np.zeros((size, dimensions), np.float32), np.zeros((dimensions, 2)), np.zeros(2))
    if not 0 < truth.sum() < len(truth):
        raise ValueError("toxicity is learnt from texts of both classes")
    cells, parts, counts = [], [], []
    for block in blocks(pa.array(texts, pa.string()), 1):  # text by text
        found = grams(block)
        own, number = np.unique(np.concatenate([c[v] for c, v in zip(found.cells, found.valid, strict=True)]),
                                return_counts=True)
        cells.append(own)
        parts.append((number / max(1, number.sum())).astype(np.float32))
        counts.append(len(own))
    cell, part = np.concatenate(cells), np.concatenate(parts)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    common = np.bincount(cell, minlength=size) >= LEAST_TEXTS
    seen = common[cell]
    used, cell = np.unique(cell[seen], return_inverse=True)
    part, text = part[seen], text[seen]
    weight = np.where(truth == 1, 0.5 / truth.sum(), 0.5 / (len(truth) - truth.sum()))
    embeddings = random.normal(0, 1e-3, (len(used), dimensions))
    direction = random.normal(0, 1, dimensions)
    direction /= np.linalg.norm(direction)
    scale = rate / np.average(np.bincount(text, part ** 2, len(texts)), weights=weight)
    bias, moved, turned, shifted = 0.0, np.zeros_like(embeddings), np.zeros(dimensions), 0.0
    for _ in range(steps):
        odds = np.bincount(text, part * (embeddings @ direction)[cell], len(texts)) + bias
        error = weight * (1 / (1 + np.exp(-odds)) - truth)
        slope = np.bincount(cell, part * error[text], len(used))
        moved = 0.9 * moved - scale * slope[:, None] * direction
        turned = 0.9 * turned - 1e-3 * (slope @ embeddings)
        shifted = 0.9 * shifted - rate * error.sum()
        embeddings += moved
        direction += turned
        bias += shifted
    model.embeddings[used] = embeddings
    model.weights[:] = np.stack([-direction / 2, direction / 2], axis=1)
    model.bias[:] = -bias / 2, bias / 2
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 1500, most_chars: int = 20_000) -> Model:
    """Train on at most ``sample_rows`` labelled texts of each class, of at
    most ``most_chars`` characters. ``labels`` has ``doc_id`` and ``toxic``.

    Unless both classes have texts nothing is known to be toxic: a warning is
    logged, and the model gives every text the score 0."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)") \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.length("text") <= most_chars)
    chosen = texts.select("doc_id").join(known, "doc_id")
    rows = []
    for label in (0, 1):
        order = chosen.where(F.col("toxic") == label).select("doc_id").distinct() \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        rows += [(r["text"], label) for r in texts.join(F.broadcast(order), "doc_id").groupBy("doc_id").agg(
            F.min("text").alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    if len({label for _, label in rows}) < 2:
        log.warning("no labelled texts of both classes: no text will count as toxic")
        return Model(np.zeros((1 << TABLE_BITS, 1), np.float32), np.zeros((1, 2)), np.array([np.inf, 0.0]))
    return train([text for text, _ in rows], [label for _, label in rows])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``row`` (all columns but the text), ``text``
    and ``score`` from 0 to 1. A null, empty or wordless text scores 0."""
    context = docs.sparkSession.sparkContext
    known = context.broadcast((model.worth, float(model.bias[1] - model.bias[0])))  # 4 bytes for each cell

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [log_odds(grams(block), *known.value) for block in blocks(batch.column(1))]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([*odds, np.zeros(0)]), -700, 60)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)],
                                             names=["row", "text", "score"])

    docs = rows_and_text(docs)
    return docs.mapInArrow(scan, docs.withColumn("score", F.lit(0.0)).schema)
