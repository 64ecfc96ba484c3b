"""Source-row deduplication and last-row-wins versioning.

Both are hash aggregations with map-side partial aggregation, so a key or a
group of re-sent copies holding a large share of the rows is collapsed on
the map side before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_ORDER = ("extracted_at", "row_no")


def distinct_source_rows(df: DataFrame) -> DataFrame:
    """One row per source position.

    Re-sent copies are identical in every column, so a plain ``distinct``
    keeps exactly one row per ``row_no``. It plans as a hash aggregate with
    map-side combine (``dropDuplicates`` on one column would need a sort-based
    aggregate to carry the text columns).
    """
    return df.distinct()


def latest_version(df: DataFrame, key: str, order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """The last row of each ``key`` in source order (last row wins).

    Copies of one row are identical, so ties on the full source order cannot
    change the result. Implemented as ``max_by`` over a struct of all columns.
    """
    others = [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*others), F.struct(*order)).alias("_latest")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def first_version(df: DataFrame, key: str, order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """The first row of each ``key`` in source order."""
    others = [c for c in df.columns if c != key]
    picked = F.min_by(F.struct(*others), F.struct(*order)).alias("_first")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def insert_if_absent(existing: DataFrame, seeds: DataFrame, key: str) -> DataFrame:
    """``existing`` plus the ``seeds`` whose ``key`` it does not hold yet, so
    seeding a table twice changes nothing."""
    return existing.unionByName(seeds.join(existing.select(key), key, "left_anti"))
