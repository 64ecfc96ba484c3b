"""Streaming reads of the extract tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar import schemas


def table_stream(spark: SparkSession, folder: str, stem: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``stem`` under ``folder`` with its declared schema.

    A table is a single ``<stem>.parquet`` file or a folder of files, named
    ``<stem>`` or ``<stem>.parquet`` and searched recursively, in any storage
    that Spark reads; new files arriving in the folder become new micro-batches.
    A column with a declared default that the files lack takes that value."""
    path = f"{folder.rstrip('/')}/{stem}{{,.parquet}}"
    defaults = schemas.COLUMN_DEFAULTS.get(stem, {})
    absent = [c for c in defaults if c not in _columns(spark, path, schema)]
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).withColumns({c: F.lit(defaults[c]) for c in absent})


def _columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Columns of the files there are; the declared ones before the first file."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path).columns
    except AnalysisException:
        return schema.names


def extract_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one named extract (customers, products, orders, order_items)."""
    stem, schema, _key = schemas.SOURCES[name]
    return table_stream(spark, folder, stem, schema, max_files_per_trigger)
