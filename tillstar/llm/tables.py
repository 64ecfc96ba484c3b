"""Reading corpus tables, cutting lineage and keeping rows apart from results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import stored

__all__ = ["read_table", "rows_and_text", "stored", "unpacked"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rows_and_text(docs: DataFrame) -> DataFrame:
    """``row`` (all columns but the text, as one struct, so that no name can
    clash with a result) and ``text``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
                       F.col("text").cast("string").alias("text"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """Documents again: the columns of ``row`` and the ``text``, in the order
    of ``columns``."""
    return df.select([F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])
