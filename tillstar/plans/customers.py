"""Customer analyses: lifetime value, cohorts, activity, RFM, Pareto, contact
and city quality.

Per-customer aggregates are computed on the fact first (the large trade
account is collapsed map-side) and joined to the customer dimension after.
Global orderings (RFM positions, Pareto ranks) use the range-partitioned
running total of :mod:`tillstar.operators.keys`, never a single-partition
window.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.money import SUM_TYPE, pct
from tillstar.functions.values import ascii_trim
from tillstar.operators.dedup import distinct_source_rows
from tillstar.operators.keys import consecutive_pairs, dense_sequence, running_total
from tillstar.plans.model import Star
from tillstar.session import stored


def _sum(c: str, alias: str | None = None):
    return F.sum(c).cast(SUM_TYPE).alias(alias or c)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension customer's orders, completed orders, completed net
    revenue (0 when none) and first and last completed purchase dates."""
    star = Star.load(spark, folder)
    per_order = star.sales_lines.groupBy("customer_id", "order_id").agg(
        F.max("status").alias("status"), F.sum("net_revenue").alias("_net"), F.max("order_date").alias("_date"))
    done = F.col("status") == "completed"
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, F.col("_net"))).alias("_completed_net"),
        F.min(F.when(done, F.col("_date"))).alias("first_purchase"),
        F.max(F.when(done, F.col("_date"))).alias("last_purchase"))
    joined = star.dim_customer.select("customer_id", "segment").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "segment", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("completed_orders", F.lit(0)).alias("completed_orders"),
        F.coalesce("_completed_net", F.lit(0)).cast(SUM_TYPE).alias("completed_net_revenue"),
        "first_purchase", "last_purchase").orderBy("customer_id")


def _active_months(star: Star) -> DataFrame:
    """Distinct (customer, first day of month) with completed sales."""
    return star.completed.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many members buy in later months."""
    active = _active_months(Star.load(spark, folder))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohorts, "customer_id")
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = j.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers").orderBy("cohort_month", "months_since")


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per month, split into new and returning."""
    active = _active_months(Star.load(spark, folder))
    first = active.groupBy("customer_id").agg(F.min("month").alias("_first"))
    j = active.join(first, "customer_id")
    agg = j.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"),
                                 F.count_if(F.col("month") == F.col("_first")).alias("new_customers"))
    return agg.select(F.year("month").alias("year"), F.month("month").alias("month"), "active_customers",
                      "new_customers", (F.col("active_customers") - F.col("new_customers")).alias("returning_customers")
                      ).orderBy("year", "month")


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buying customers with two or more completed orders, per year
    and (year null) over all years."""
    s = Star.load(spark, folder).completed
    per_year = s.select("customer_id", F.year("order_date").alias("year"), "order_id").distinct() \
        .groupBy("customer_id", "year").agg(F.count(F.lit(1)).alias("_orders"))
    yearly = per_year.groupBy("year").agg(F.count(F.lit(1)).alias("buyers"),
                                          F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
    overall = per_year.groupBy("customer_id").agg(F.sum("_orders").alias("_orders")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers")) \
        .select(F.lit(None).cast("int").alias("year"), "buyers", "repeat_buyers")
    both = yearly.unionByName(overall)
    return both.withColumn("repeat_rate_pct", pct("repeat_buyers", "buyers")).orderBy(F.asc_nulls_last("year"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every buying customer.

    Each score is ``1 + floor(5 * (i - 1) / n)`` for the customer's position
    ``i`` of ``n`` with the best last; positions come from a distributed
    dense numbering, not a global window."""
    s = Star.load(spark, folder).completed
    per = s.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        _sum("net_revenue", "monetary"))
    per = stored(per, "customer-sales")
    overall_last = per.agg(F.max("_last")).first()[0]
    per = per.withColumn("recency_days", F.datediff(F.lit(overall_last), "_last").cast("int")).drop("_last")
    n = F.lit(per.count())

    def score(frame: DataFrame, order: list, name: str) -> DataFrame:
        numbered = dense_sequence(frame, order, "_i")
        return numbered.withColumn(name, (F.lit(1) + F.floor(F.lit(5) * (F.col("_i") - 1) / n)).cast("int")) \
            .drop("_i")

    scored = score(per, [F.desc("recency_days"), "customer_id"], "r_score")
    scored = score(scored, ["frequency", "customer_id"], "f_score")
    scored = score(scored, ["monetary", "customer_id"], "m_score")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm")).orderBy("customer_id")


def revenue_pareto_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by completed net revenue with their cumulative share."""
    s = Star.load(spark, folder).completed
    per = stored(s.groupBy("customer_id").agg(_sum("net_revenue")), "customer-sales")
    total = per.agg(F.sum("net_revenue").cast(SUM_TYPE)).first()[0]
    ranked = running_total(per, [F.desc("net_revenue"), "customer_id"], "net_revenue", "rank", "_cum")
    return ranked.select("customer_id", "rank", "net_revenue",
                         pct("_cum", F.lit(total)).alias("cumulative_share_pct")).orderBy("rank")


def customers_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension customers with no fact line of any status."""
    star = Star.load(spark, folder)
    buyers = star.sales_lines.select("customer_id")
    return star.dim_customer.join(buyers, "customer_id", "left_anti") \
        .select("customer_id", "segment", "city").orderBy("customer_id")


def email_key(email) -> F.Column:
    """E-mail compared without case and surrounding white space."""
    return F.lower(ascii_trim(email))


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail keys held by two or more customers, with their ids ascending."""
    dim = Star.load(spark, folder).dim_customer
    keyed = dim.select(email_key("email").alias("email_key"), "customer_id") \
        .where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    groups = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("customers"),
                                            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return groups.where(F.col("customers") >= 2).orderBy("email_key")


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (null stays null)."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def city_key(city) -> F.Column:
    """City compared in NFC form, trimmed and lower-cased."""
    return F.lower(ascii_trim(nfc(city)))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed net revenue per city with spelling variants merged."""
    return city_revenue_of(Star.load(spark, folder))


def city_revenue_of(star: Star) -> DataFrame:
    """Completed net revenue per city key (NFC, trimmed, lower-cased).

    The key is computed once per distinct city text, not per sales line."""
    cities = star.dim_customer.select("city").distinct().withColumn("city_key", city_key("city"))
    customers = star.dim_customer.select("customer_id", "city").join(cities, "city", "left") \
        .select("customer_id", "city_key")
    per_customer = star.completed.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("_orders"), F.sum("net_revenue").alias("_net"))
    j = per_customer.join(customers, "customer_id")
    return j.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_net").cast(SUM_TYPE).alias("net_revenue")).orderBy(F.desc("net_revenue"))


def customer_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Segment changes between consecutive versions of each customer (exact
    compare, null a value of its own): customers and changes per (from, to)."""
    rows = distinct_source_rows(Star.load(spark, folder).extracts.customers)
    steps = consecutive_pairs(rows.select("customer_id", "segment", "extracted_at", "row_no"),
                              "customer_id", ["extracted_at", "row_no"], "segment")
    changes = steps.where(~F.col("from_segment").eqNullSafe(F.col("segment")))
    return changes.groupBy("from_segment", F.col("segment").alias("to_segment")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("changes")
    ).orderBy(F.desc("changes"))


def reactivations(star: Star, gap_days: int = 180) -> DataFrame:
    """Customers who bought again more than ``gap_days`` days after their last
    purchase date, per month of return, with what they bought on that day.
    Purchases of a day are summed first, so a customer has one row a day."""
    days = star.completed.groupBy("customer_id", "order_date").agg(F.sum("net_revenue").alias("net"))
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    returns = days.withColumn("_gap", F.datediff("order_date", before)).where(F.col("_gap") > gap_days)
    return returns.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("reactivated_customers"), _sum("net", "net_revenue")).orderBy("year", "month")


def customer_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers won back after 180 days without a completed purchase."""
    return reactivations(Star.load(spark, folder))
