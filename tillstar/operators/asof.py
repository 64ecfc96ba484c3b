"""Joins to the version that was in force on a day.

A key has at most one interval for each day on which a version of it was
extracted, so the versions of one key are sorted in memory whatever their
number. Aggregate the other side by key and day first: a best-seller or a
large account then meets its intervals with one row for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import utc_date


def validity(versions: DataFrame, key: str, values: list[str], since: str = "extracted_at",
             order: tuple[str, ...] = ("extracted_at", "row_no")) -> DataFrame:
    """``key``, ``values`` and the days [``valid_from``, ``valid_to``) on which
    they held: those of the last version of each day until the next day with
    one, and those of the very first version (``valid_from`` null) before."""
    value, place = F.struct(*values), F.struct(*order)
    daily = versions.groupBy(key, utc_date(since).alias("_day")).agg(
        F.max_by(value, place).alias("_last"), F.min_by(value, place).alias("_first"))
    days = Window.partitionBy(key).orderBy("_day")
    spans = daily.select(key, "_day", "_last", "_first", F.lead("_day").over(days).alias("_next"),
                         F.lag("_day").over(days).isNull().alias("_opens"))
    held = F.struct(F.col("_last").alias("v"), F.col("_day").alias("valid_from"), F.col("_next").alias("valid_to"))
    before = F.struct(F.col("_first").alias("v"), F.lit(None).cast("date").alias("valid_from"), F.col("_day").alias("valid_to"))
    return spans.select(key, F.explode(F.when(F.col("_opens"), F.array(before, held)).otherwise(F.array(held))).alias("_s")) \
        .select(key, "_s.v.*", "_s.valid_from", "_s.valid_to")


def in_force(day: str, spans: str) -> Column:
    """Whether ``day`` lies in the validity of a row of the table aliased ``spans``."""
    start, end = F.col(f"{spans}.valid_from"), F.col(f"{spans}.valid_to")
    return (start.isNull() | (F.col(day) >= start)) & (end.isNull() | (F.col(day) < end))


def join_in_force(events: DataFrame, day: str, spans: DataFrame, key: str) -> DataFrame:
    """``events`` with the values that held on their ``day`` (null for unknown keys)."""
    values = [c for c in spans.columns if c not in (key, "valid_from", "valid_to")]
    met = events.alias("_e").join(spans.alias("_v"), (F.col(f"_e.{key}") == F.col(f"_v.{key}")) & in_force(f"_e.{day}", "_v"), "left")
    return met.select("_e.*", *[F.col(f"_v.{c}") for c in values])
