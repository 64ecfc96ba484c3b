"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` window moves every row to one task. Instead the
rows are range-partitioned on the full (unique) ordering key, which keeps
partitions balanced even when one leading value is hot, sorted within each
partition, and numbered locally; a tiny table of per-partition counts (one
row per partition, so bounded by the partition count) gives each partition
its starting offset.

The range bounds come from sampling, so two evaluations of the same plan may
split rows differently. The rows are therefore stored once with their
partition and position (as Parquet in the session's shared checkpoint folder)
and both the counts and the numbering read that copy; a lost executor re-reads
it instead of recomputing a different split.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _placed(df: DataFrame, order_cols: list, num_partitions: int | None) -> DataFrame:
    """``df`` stored in ranges of ``order_cols``, with the number of the range
    as ``_part`` and the place within it, from 0, as ``_pos``."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols) \
        .withColumn("_mid", F.monotonically_increasing_id())
    return stored(ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                  .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)).drop("_mid"), "ordered-rows")


def dense_sequence(df: DataFrame, order_cols: list[str], name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order_cols`` (which must be unique)."""
    ordered = _placed(df, order_cols, num_partitions)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")) \
        .drop("_part", "_pos", "_offset")


def range_sequence(df: DataFrame, order_cols: list[str], name: str, num_partitions: int | None = None,
                   source: DataFrame | None = None) -> DataFrame:
    """What :func:`dense_sequence` adds, without storing the rows once more, for
    rows that are cheap to read again and whose first order column is a number
    that few rows share.

    The ranges are cut at quantiles of that column and their rows counted before
    any row is moved, so each row is shuffled once, straight to its place. The
    quantiles are those of ``source``, if given: rows with that column that are
    quicker to read and spread alike."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = float("-inf")
    key = F.coalesce(F.col(order_cols[0]).cast("double"), F.lit(lowest)).alias("_key")
    keyed = df.select("*", key)
    quantiles = (df if source is None else source).select(key).agg(F.percentile_approx("_key", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    cuts = [lowest, *sorted({*quantiles} - {lowest}), float("inf")]
    ranged = Bucketizer(splits=cuts if len(cuts) > 2 else [lowest, 0.0, float("inf")], inputCol="_key", outputCol="_part") \
        .transform(keyed).withColumn("_part", F.col("_part").cast("int")).drop("_key")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = ranged.repartitionById(len(cuts), "_part").sortWithinPartitions(*order_cols) \
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND((1 << _LOCAL_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_part") \
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop("_part", "_pos", "_offset")


def running_total(df: DataFrame, order_cols: list, value: str, position: str, total: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1..n in ``order_cols`` order, which must be unique) and
    ``total`` = running sum of ``value`` up to and including the row.

    Rows are range-partitioned, sorted and stored once (see above); each partition's running sum is
    a window over that partition alone, and per-partition offsets come from
    a table with one row per partition.
    """
    ordered = _placed(df, order_cols, num_partitions)
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_noff"),
        F.sum("_s").over(before).alias("_soff"))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.withColumn("_local", F.sum(value).over(within))
    out = local.join(F.broadcast(offsets), "_part")
    value_type = df.schema[value].dataType
    return (out.withColumn(position, (F.col("_noff") + F.col("_pos") + 1).cast("bigint"))
            .withColumn(total, (F.coalesce(F.col("_soff"), F.lit(0)) + F.col("_local")).cast(value_type))
            .drop("_part", "_pos", "_noff", "_soff", "_local"))


def consecutive_pairs(df: DataFrame, key: str, order_cols: list[str], value: str) -> DataFrame:
    """For every row after the first of its ``key``, the previous row's
    ``value`` as ``from_<value>`` next to its own ``value``.

    Rows are numbered 1..n over (key, order) with :func:`dense_sequence` and
    each row is matched to the row numbered just before it by an equi-join,
    so a key with very many rows is spread over many tasks."""
    numbered = dense_sequence(df.select(key, value, *order_cols), [key, *order_cols], "_seq")
    previous = numbered.select((F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_prev_key"),
                               F.col(value).alias(f"from_{value}"))
    return numbered.join(previous, "_seq").where(F.col("_prev_key") == F.col(key)) \
        .select(key, *order_cols, f"from_{value}", value)
