"""Hard negatives against a plain search, on vectors made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.test_operators import same
from tillstar.llm import hard_negatives
from tillstar.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, part string"


def vectors() -> list[tuple]:
    """Clusters of different lengths, many copies of one vector, and odd rows."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        centre = random.Random(i % 9)
        length = 2.0 ** (i % 5 - 2)
        rows.append((i, [length * (centre.gauss(0, 1) + rng.gauss(0, 0.3)) for _ in range(8)], i % 4))
    rows += [(1000 + i, [0.5] * 8, i % 3) for i in range(60)]
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")] * 8, 1), (2030, [float("inf")] * 8, 2),
             (2040, [0.5] * 8, None), (2050, [], 1), (2060, [0.0] * 8, 1), (2070, [0.5] * 3, 2), (2080, [1.0] * 8, 77)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "other", "other") for r in rows], SCHEMA)


@pytest.mark.parametrize(("part", "block", "bucket"), [(1 << 13, 1 << 12, 1 << 10), (50, 7, 16)])
def test_equals_plain_search(spark, monkeypatch, part, block, bucket):
    """In one part and in many."""
    for name, value in (("PART", part), ("BLOCK", block), ("BUCKET", bucket)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors()
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    same(mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0), plain.hard_negatives(exact, 10, 5, 3))


def test_pruning_leaves_few_candidates():
    """Clustered vectors: a close match is found among a small part of them."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(50, 16))
    data = centres[np.arange(1000) % 50] + rng.normal(scale=0.05, size=(1000, 16))
    lengths = np.sqrt((data ** 2).sum(axis=1))
    bucket = hard_negatives.Bucket(np.arange(1000), np.zeros(1000), data, lengths)
    unit = data[0] / lengths[0]
    left = bucket.candidates(unit, np.argsort(-np.abs(unit))[:3], 0.98)
    close = np.flatnonzero(data @ unit / lengths >= 0.98)
    assert set(close) <= set(left) and len(left) < 200


def test_no_rows_or_no_anchors(spark):
    df = frame(spark, vectors())
    assert mine_hard_negatives(df.where("false"), F.col("vec_id") % 10 == 0).collect() == []
    assert mine_hard_negatives(df, F.lit(False)).collect() == []
