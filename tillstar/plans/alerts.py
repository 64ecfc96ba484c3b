"""Days on which sales are far from what the days around them suggest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.money import SUM_TYPE
from tillstar.plans.model import Star


def _steadied(count: str) -> Column:
    """A count on a scale where chance moves small and large ones alike."""
    return 2 * F.sqrt(F.col(count) + 0.375)


def daily_lines(star: Star) -> DataFrame:
    """Lines and net revenue of any status per sale date and channel, with
    zeros for days without sales between the first and the last."""
    sold = star.sales_lines.groupBy("channel_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").cast(SUM_TYPE).alias("net_revenue")).checkpoint(eager=True)
    first, last = sold.agg(F.min("order_date"), F.max("order_date")).first()
    days = sold.select("channel_id").distinct().select(
        "channel_id", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("order_date"))
    return days.join(sold, ["channel_id", "order_date"], "left").fillna(0, ["lines"]) \
        .withColumn("net_revenue", F.coalesce("net_revenue", F.lit(0)).cast(SUM_TYPE))


def _median(values: Column) -> Column:
    """The median of a short list; null if it is empty."""
    ordered, count = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((count - 1) / 2).cast("int")) + F.get(ordered, F.floor(count / 2).cast("int"))) / 2


def unusual_days(daily: DataFrame, weeks: int = 3, limit: float = 5.0) -> DataFrame:
    """Days and channels with far fewer or more lines than expected.

    A day is held against the median of the same weekday in the ``weeks``
    before and in those after, and the nearer one is what was expected: that
    follows weekday, trend and the start or end of a season, while a missing or
    doubled day is far from both and moves neither. ``score`` is the distance
    in units of the channel's usual distance (at least that of pure chance);
    days beyond ``limit`` are reported. The input has one row per day and channel."""
    same_weekday = Window.partitionBy("channel_id", F.weekday("order_date")).orderBy("order_date")
    sides = [_median(F.collect_list("lines").over(same_weekday.rowsBetween(*span))) for span in ((-weeks, -1), (1, weeks))]
    near = daily.withColumn("_before", sides[0]).withColumn("_after", sides[1]).withColumn(
        "expected_lines", F.when(F.abs(_steadied("lines") - _steadied("_before")) <= F.abs(_steadied("lines") - _steadied("_after")),
                                 F.col("_before")).otherwise(F.coalesce("_after", "_before"))) \
        .where("expected_lines is not null").withColumn("_distance", _steadied("lines") - _steadied("expected_lines"))
    usual = near.groupBy("channel_id").agg((F.median(F.abs("_distance")) * 1.4826).alias("_usual"))
    scored = near.join(F.broadcast(usual), "channel_id").withColumn(  # one row for each channel
        "score", F.col("_distance") / F.greatest("_usual", F.lit(1.0)))
    names = F.create_map(*[F.lit(x) for number, name, _type in schemas.CHANNELS for x in (number, name)])
    return scored.where(F.abs("score") > limit).select(
        F.col("order_date").alias("full_date"), names[F.col("channel_id")].alias("channel_name"), "lines", "expected_lines",
        "net_revenue", F.round("score", 2).alias("score"),
        F.when(F.col("score") < 0, "too few").otherwise("too many").alias("finding")).orderBy("full_date", "channel_name")


def sales_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days and channels whose extracts may be missing or doubled."""
    return unusual_days(daily_lines(Star.load(spark, folder)))
