"""Runs of repeated words against a plain search, on words made up here."""

import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.test_operators import corpus, frame, same
from tillstar.llm.periodic_runs import SquareCatcher, collapse_periodic_runs, periodic_runs


def sequences(count: int) -> list[list[int]]:
    """Few different words, and stretches that repeat up to nine of them."""
    rng = random.Random(3)
    out = []
    for _ in range(count):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 60))]
        start, period = rng.randint(0, 30), rng.randint(1, 9)
        for i in range(start + period, min(len(words), start + period * rng.randint(2, 8))):
            words[i] = words[i - period]
        out.append(words)
    return out


@pytest.mark.parametrize("periods", [2, 3, 4])
def test_runs_of_many_texts_at_once(periods):
    texts = sequences(300)
    got = periodic_runs([[b"%d" % w for w in words] for words in texts], periods, 2)
    assert [[tuple(r) for r in runs.tolist()] for runs in got] == [plain.periodic_runs(w, periods, 2) for w in texts]


def test_words_may_arrive_one_by_one_or_in_any_portions():
    rng = random.Random(4)
    for words in sequences(60):
        catcher, at = SquareCatcher(), 0
        while at < len(words):
            size = rng.choice([1, 1, 2, 9])
            catcher.append(np.array(words[at:at + size]))
            at += size
            assert [tuple(r) for r in catcher.runs().tolist()] == plain.periodic_runs(words[:at], 2, 2)


def test_collapsed_documents(spark):
    """Nulls, blanks, long texts, repeated rows and clashing column names."""
    docs = corpus() + [(600, "x y z " * 9 + "x end"), (601, "a b a b a b a"), (602, "go go go go go"), (603, "go " * 30_000)]
    want = []
    for doc_id, text in docs:
        words = plain.RAW.findall(text or "")
        runs = [(0, 30_000, 1)] if doc_id == 603 else [] if doc_id == 500 else plain.periodic_runs(words, 4, 6)
        want.append((doc_id, str(runs), " ".join(plain.collapsed(words, runs))))
    got = collapse_periodic_runs(frame(spark, docs)).select("row.doc_id", "runs", "kept")
    same(got.rdd.map(lambda r: (r[0], str([tuple(x) for x in r[1]]), r[2])).toDF("doc_id long, runs string, kept string"), want)


def test_no_documents(spark):
    assert collapse_periodic_runs(frame(spark, corpus()).where("false")).collect() == []


def test_a_single_period_is_no_run(spark):
    with pytest.raises(ValueError):
        collapse_periodic_runs(frame(spark, corpus()), periods=1)
