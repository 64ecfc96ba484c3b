"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
repeated passages are cut out, documents that hold benchmark passages go, and
the sources are mixed to their target weights. Each stage is written as
Parquet before the next one reads it, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import find_benchmark_passages
from tillstar.llm.mixing import mix_sources
from tillstar.llm.near_duplicates import one_per_group
from tillstar.llm.repeated_passages import remove_repeated_passages
from tillstar.llm.tables import read_table, stored, unpacked
from tillstar.llm.toxicity import fit, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under one half, by a model of the labelled ones."""
    model = fit(docs, read_table(spark, sf_dir, "labels"))
    return unpacked(score_toxicity(docs, model).where("score < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs, shingle=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words that repeat; those that held
    nothing else go. ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs, size=35, keep_layout=True).where("n_removed = 0 or n_removed < n_words")
    left = unpacked(cut.withColumnRenamed("kept", "text"), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), size=10)
    return unpacked(found.where(F.size("hits") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the final mix takes."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
