"""The corpus operators applied to whole tables, with a digest of each result.

Functions take the session and the folder that holds the tables as Parquet, or
the documents themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.byte_tokens import decode_texts, encode_texts, read_vocabulary, vocabulary_path
from tillstar.llm.decontamination import find_benchmark_passages
from tillstar.llm.language_model import score_texts
from tillstar.llm.licenses import detect_licenses
from tillstar.llm.mixing import mix_sources
from tillstar.llm.near_duplicates import near_duplicate_groups
from tillstar.llm.periodic_runs import collapse_periodic_runs
from tillstar.llm.quality_rules import apply_quality_rules
from tillstar.llm.repeated_bytes import remove_repeated_strings
from tillstar.llm.repeated_passages import remove_repeated_passages
from tillstar.llm.tables import read_table
from tillstar.llm.toxicity import fit, score_toxicity
from tillstar.llm.web_archives import archive_pages


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left of each document without strings of 400 bytes that repeat."""
    cut = remove_repeated_strings(read_table(spark, folder, "documents"), length=400)
    runs = F.size("removed") / 2
    removed = F.aggregate(F.transform("removed", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"),
                          lambda a, b: a + b)
    return cut.select(
        "row.doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        runs.cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside a ten-word window of a benchmark item."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), size=10)
    hit = F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"),
                      lambda a, b: a + b)
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return detect_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from four of five folds."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(fold(5) != 0), read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a class-based model of nine of
    ten folds, beside that of a unigram model."""
    return score_texts(read_table(spark, folder, "documents").withColumn("held_out", fold(10) == 0))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from the web archives they were written to."""
    return archive_pages(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mix_sources(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document without passages of 35 words that repeat."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"), size=35)
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document and whether it is kept."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and its group of near duplicates."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def periodic_run_figures(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the longest one,
    and digests of all runs and of the text with one period of each."""
    found = collapse_periodic_runs(docs, periods=4, shortest=6)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, and the bytes that they decode to."""
    vocabulary = read_vocabulary(vocabulary_path())
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary)
    figures = F.struct(F.col("row.doc_id").alias("doc_id"), F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"))
    decoded = decode_texts(encoded.select(figures.alias("row"), "ids"), vocabulary)
    return decoded.select("row.*", F.sha2("decoded", 256).alias("decoded_sha256"))
