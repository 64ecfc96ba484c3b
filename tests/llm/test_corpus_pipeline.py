"""The whole pipeline over a small corpus made up here."""

import random

import corpus_pipeline
from tests.llm.test_operators import text


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_what_stays(spark, scratch):
    """Toxic texts ("zorkvex" stands for an insult), near copies, repeated
    passages and benchmark texts go; clean, blank and null ones don't."""
    rng = random.Random(12)
    clean = {i: text(rng, 60) for i in range(40)}
    toxic = {100 + i: f"{text(rng, 20)} zorkvex {text(rng, 20)} zorkvexes zorkvex" for i in range(40)}
    long = text(rng, 400)
    copies = {200: long, 201: long, 202: long + " more"}
    passage = text(rng, 50)
    cut = {300: f"{text(rng, 30)} {passage}", 301: f"{passage} {text(rng, 30)}"}
    item = text(rng, 15)
    leaks = {400: f"{text(rng, 30)} {item} {text(rng, 30)}"}
    docs = clean | toxic | copies | cut | leaks | {500: None, 501: "one"}
    write(spark, scratch, "documents", [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in docs.items()],
          "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, scratch, "labels", [(i, 1, int(i in toxic)) for i in [*clean, *toxic] if i % 4], "doc_id long, quality int, toxic int")
    write(spark, scratch, "benchmark", [(1, item)], "item_id long, text string")
    left = {r["doc_id"]: r["size"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(left) == {*clean, 200, *cut, 500, 501}
    assert left[300] == left[301] == 30 and left[500] == 0


def test_empty_tables(spark, scratch):
    write(spark, scratch, "documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, scratch, "labels", [], "doc_id long, quality int, toxic int")
    write(spark, scratch, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, scratch).count() == 0
