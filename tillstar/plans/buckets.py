"""Tables kept in buckets and published together.

Each table is cut into buckets, which are ranges of an id. An update either
replaces the buckets it touches or appends rows to them; whatever else they and
the other buckets hold is carried over by reference.

Storage under a root folder (any Hadoop-compatible path)::

    root/data/<version>/<table>/bucket=<n>   what a version wrote of a bucket
    root/manifests/<version>                 the folders of each bucket of the version
    root/_published                          one row per published version

A version is published by one appended row after everything else is written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.plans.warehouse import publish, published_version

#: Ids of one bucket. Choose it so that a bucket of the largest table has some hundred megabytes.
SPAN = 1 << 22


class Version:
    """One state of all tables: the folders of every bucket, up to when source
    rows were ``applied``, and its ``number``, which counts from 1.

    A published version never changes. ``draft`` starts the next one."""

    def __init__(self, store: BucketStore, name: str, folders: dict[tuple[str, int], tuple[str, ...]],
                 applied: dt.datetime | None, number: int):
        self.store, self.spark, self.root = store, store.spark, store.root
        self.name, self.folders, self.applied, self.number = name, folders, applied, number

    def bucket(self, key: str) -> Column:
        return F.expr(f"`{key}` div {self.store.span}").alias("bucket")

    def buckets(self, df: DataFrame, key: str) -> list[int]:
        """The buckets that the ids in ``df`` belong to."""
        return sorted(r[0] for r in df.where(F.col(key).isNotNull()).select(self.bucket(key)).distinct().collect())

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """A table, or some buckets of it."""
        paths = [f"{self.root}/data/{folder}" for (name, bucket), folders in sorted(self.folders.items())
                 if name == table and (buckets is None or bucket in buckets) for folder in folders]
        schema = self.store.layout[table][0]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")

    def draft(self) -> Version:
        return Version(self.store, uuid.uuid4().hex, dict(self.folders), self.applied, self.number + 1)

    def replace(self, table: str, buckets: list[int], rows: DataFrame) -> None:
        """Write ``rows`` as the new content of ``buckets``. Rows are dealt by
        bucket; adaptive execution splits a bucket that is much too large."""
        if not buckets:
            return
        written = self._write(table, rows, dealt=True)
        for bucket in buckets:
            self.folders.pop((table, bucket), None)
        self.folders |= {(table, bucket): (folder,) for bucket, folder in written.items()}

    def append(self, table: str, rows: DataFrame) -> None:
        """Add ``rows`` to their buckets, whose other rows are neither read nor
        written. Each task writes what it holds, so nothing is shuffled for it.
        A version can append to a table once."""
        for bucket, folder in self._write(table, rows, dealt=False).items():
            self.folders[table, bucket] = tuple(sorted((*self.folders.get((table, bucket), ()), folder)))

    def _write(self, table: str, rows: DataFrame, dealt: bool) -> dict[int, str]:
        """Write ``rows`` and return the folder of each bucket that has any."""
        folder = f"{self.name}/{table}"
        path = f"{self.root}/data/{folder}"
        marked = rows.select("*", self.bucket(self.store.layout[table][1]))
        (marked.hint("rebalance", "bucket") if dealt else marked).write.mode("errorifexists").partitionBy("bucket") \
            .parquet(path, compression="zstd")
        filled = self.spark.read.schema(marked.schema).parquet(path).select("bucket").distinct().collect()
        return {r.bucket: f"{folder}/bucket={r.bucket}" for r in filled}

    def publish(self, applied: dt.datetime | None) -> None:
        """Make this version the one that readers see."""
        self.applied = applied
        rows = [(table, bucket, list(folders), applied, self.number) for (table, bucket), folders in self.folders.items()]
        self.spark.createDataFrame(
            rows, "table_name string, bucket long, folders array<string>, applied timestamp, number long") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/manifests/{self.name}")
        publish(self.spark, self.root, self.name)


class BucketStore:
    """The tables under ``root``: for each its schema and the id that it is cut by."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[T.StructType | str, str]],
                 span: int = SPAN):
        self.spark, self.root, self.layout, self.span = spark, root.rstrip("/"), tables, span

    def version(self, name: str | None = None) -> Version:
        """A published version, by default the latest; an empty one before the first."""
        name = name or published_version(self.spark, self.root)
        rows = [] if name is None else self.spark.read.parquet(f"{self.root}/manifests/{name}").collect()
        return Version(self, name or "", {(r.table_name, r.bucket): tuple(r.folders) for r in rows},
                       rows[0].applied if rows else None, rows[0].number if rows else 0)
