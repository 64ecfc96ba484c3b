"""Sales analyses over the fact: calendar roll-ups, products, channels, baskets.

All work starts from :attr:`Star.sales_lines` (or its completed slice).
Product and customer attributes are joined after aggregating per key when the
grouping allows it, so the hot best-selling product is collapsed map-side.
Calendar attributes come straight from the order date (every fact line's date
is in the date dimension by construction), so no join to it is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions import calendar as cal
from tillstar.functions.money import SUM_TYPE, pct, rounded_mean, rounded_ratio
from tillstar.functions.values import ascii_trim, parse_money
from tillstar.operators.keys import consecutive_pairs
from tillstar.operators.dedup import distinct_source_rows, latest_version
from tillstar.plans.model import Star
from tillstar.session import stored


def _sum(c: str, alias: str | None = None):
    return F.sum(c).cast(SUM_TYPE).alias(alias or c)


def _units():
    return F.sum("quantity").cast("bigint").alias("units_sold")


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders, units, net revenue and margin per month and category."""
    star = Star.load(spark, folder)
    s = star.sales_of_products("completed", ["category"])
    return s.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category").agg(
        F.count_distinct("order_id").alias("orders"), _units(), _sum("net_revenue"), _sum("gross_margin")
    ).orderBy("year", "month", "category")


def revenue_rollup_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Completed net revenue by month, quarter and year, with subtotals and a
    grand total. ``orders`` is an exact distinct count at each level."""
    s = Star.load(spark, folder).completed.select(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
        F.month("order_date").alias("month"), "order_id", "net_revenue")
    agg = s.rollup("year", "quarter", "month").agg(
        F.count_distinct("order_id").alias("orders"), _sum("net_revenue"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return agg.select(level.alias("level"), "year", "quarter", "month", "orders", "net_revenue") \
        .orderBy("year", "quarter", "month")


def top_products_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products by completed net revenue per category.

    The ``row_number() <= n`` filter lets Spark keep only the top rows per
    category on the map side before the shuffle."""
    star = Star.load(spark, folder)
    per_product = star.completed.groupBy("product_id").agg(_units(), _sum("net_revenue"))
    joined = per_product.join(star.dim_product.select("product_id", "product_name", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("net_revenue"), "product_id")
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
                         "units_sold", "net_revenue").orderBy("category", "rank")


def _daily(star: Star) -> DataFrame:
    return star.completed.groupBy(F.col("order_date").alias("full_date")).agg(_sum("net_revenue"))


def running_revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily completed net revenue with a year-to-date running total."""
    daily = _daily(Star.load(spark, folder))
    ytd = Window.partitionBy(F.year("full_date")).orderBy("full_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("ytd_net_revenue", F.sum("net_revenue").over(ytd).cast(SUM_TYPE)) \
        .orderBy("full_date")


def daily_revenue_moving_average(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Completed net revenue per calendar day, zero-filled, with a trailing
    ``days``-day average (days before the first date count as 0).

    The trailing sum is computed without a global window: each day's total is
    sent to the ``days`` dates it contributes to and summed per date."""
    daily = _daily(Star.load(spark, folder))
    span = daily.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    calendar_days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    spread = daily.select(F.explode(F.sequence(F.col("full_date"), F.date_add("full_date", days - 1)))
                          .alias("full_date"), "net_revenue")
    trailing = spread.groupBy("full_date").agg(F.sum("net_revenue").alias("_window"))
    out = calendar_days.join(daily, "full_date", "left").join(trailing, "full_date", "left")
    return out.select(
        "full_date", F.coalesce("net_revenue", F.lit(0)).cast(SUM_TYPE).alias("net_revenue"),
        rounded_ratio(F.coalesce("_window", F.lit(0)), F.lit(days), 1, 4, SUM_TYPE).alias("avg_7d"),
    ).orderBy("full_date")


def iso_week_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders and net revenue per ISO week (ISO week-based year)."""
    s = Star.load(spark, folder).completed
    return s.groupBy(cal.iso_year("order_date").alias("iso_year"), cal.iso_week("order_date").alias("iso_week"),
                     cal.iso_week_start("order_date").alias("week_start")).agg(
        F.count_distinct("order_id").alias("orders"), _sum("net_revenue")
    ).orderBy("iso_year", "iso_week")


def _monthly(star: Star) -> DataFrame:
    return star.completed.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")) \
        .agg(_sum("net_revenue"))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Completed net revenue per month against the immediately preceding
    calendar month (null when that month has no completed sales)."""
    monthly = _monthly(Star.load(spark, folder)).withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("net_revenue").alias("prev_month_revenue"))
    out = monthly.join(prev, "_idx", "left")
    return out.select("year", "month", "net_revenue", "prev_month_revenue",
                      pct(F.col("net_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue"))
                      .alias("mom_growth_pct")).orderBy("year", "month")


def yoy_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Completed net revenue per category and year against the category's
    previous year present."""
    star = Star.load(spark, folder)
    s = star.sales_of_products("completed", ["category"])
    yearly = s.groupBy("category", F.year("order_date").alias("year")).agg(_sum("net_revenue"))
    prev = F.lag("net_revenue").over(Window.partitionBy("category").orderBy("year"))
    return yearly.withColumn("prev_year_revenue", prev).withColumn(
        "yoy_growth_pct", pct(F.col("net_revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"))
    ).orderBy("category", "year")


def discount_band_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Completed lines, revenue before and after discount, discount given and
    margin percent per numeric discount level."""
    s = Star.load(spark, folder).completed
    agg = s.groupBy("discount").agg(F.count(F.lit(1)).alias("lines"), _sum("gross_revenue"),
                                    _sum("net_revenue"), F.sum("gross_margin").alias("_margin"))
    return agg.select("discount", "lines", "gross_revenue", "net_revenue",
                      (F.col("gross_revenue") - F.col("net_revenue")).cast(SUM_TYPE).alias("discount_given"),
                      pct("_margin", "net_revenue").alias("margin_pct")).orderBy("discount")


def negative_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose completed lines lose money on some lines, with the loss."""
    s = Star.load(spark, folder).completed
    losing = F.col("gross_margin") < 0
    agg = s.groupBy("product_id").agg(
        F.count_if(losing).alias("loss_lines"),
        F.sum(F.when(losing, F.col("gross_margin"))).cast(SUM_TYPE).alias("loss"),
        F.count(F.lit(1)).alias("lines"), F.max("known_product").alias("known_product"))
    return agg.where(F.col("loss_lines") > 0).orderBy("loss", "product_id")


def _order_status_pairs(sales: DataFrame, key: str) -> DataFrame:
    """Distinct (key, order, status): an order carries one status in the fact."""
    return sales.select(key, "order_id", "status").distinct()


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per product in the fact: orders, returned and cancelled orders and the
    return rate."""
    pairs = _order_status_pairs(Star.load(spark, folder).sales_lines, "product_id")
    agg = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "returned").alias("returned_orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"))
    return agg.withColumn("return_rate_pct", pct("returned_orders", "orders")).orderBy("product_id")


def channel_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: orders by status with cancellation and return rates."""
    star = Star.load(spark, folder)
    pairs = _order_status_pairs(star.sales_lines, "channel_id")
    agg = pairs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "completed").alias("completed_orders"),
        F.count_if(F.col("status") == "returned").alias("returned_orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"))
    joined = agg.join(F.broadcast(star.dim_channel), "channel_id")
    return joined.select("channel_name", "orders", "completed_orders", "returned_orders", "cancelled_orders",
                         pct("cancelled_orders", "orders").alias("cancel_rate_pct"),
                         pct("returned_orders", "orders").alias("return_rate_pct")).orderBy("channel_name")


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales and margin per supplier of the products sold."""
    star = Star.load(spark, folder)
    per_product = star.completed.groupBy("product_id").agg(
        F.sum("quantity").alias("_units"), F.sum("net_revenue").alias("_net"),
        F.sum("gross_margin").alias("_margin"))
    joined = per_product.join(star.dim_product.select("product_id", "supplier"), "product_id")
    agg = joined.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products"), F.sum("_units").cast("bigint").alias("units_sold"),
        F.sum("_net").cast(SUM_TYPE).alias("net_revenue"), F.sum("_margin").cast(SUM_TYPE).alias("gross_margin"))
    return agg.withColumn("margin_pct", pct("gross_margin", "net_revenue")).orderBy(F.desc("net_revenue"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders per number of fact lines, with mean order revenue."""
    per_order = Star.load(spark, folder).completed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("_revenue"))
    agg = per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"), F.sum("_revenue").alias("_total"))
    return agg.select("lines", "orders",
                      rounded_mean("_total", "orders", result_type="decimal(20,2)").alias("avg_order_revenue")) \
        .orderBy("lines")


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that no order line names, from their latest version."""
    star = Star.load(spark, folder)
    named = star.extracts.order_items.select("order_id").where(F.col("order_id").isNotNull())
    return star.latest_orders.join(named, "order_id", "left_anti") \
        .select("order_id", "customer_id", "order_date", "status").orderBy("order_id")


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products that no order line names."""
    star = Star.load(spark, folder)
    named = star.extracts.order_items.select("product_id").where(F.col("product_id").isNotNull())
    return star.dim_product.join(named, "product_id", "left_anti") \
        .select("product_id", "product_name", "category", "supplier").orderBy("product_id")


def line_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, lines charged below or above the latest list price and the
    largest markdown percent."""
    star = Star.load(spark, folder)
    charged = star.typed_lines.where("unit_price is not null").groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("lines"))  # a best-seller has few prices, however many lines
    lists = latest_version(star.extracts.products.select("product_id", "unit_price", "extracted_at", "row_no"), "product_id") \
        .select("product_id", parse_money("unit_price").alias("list_price")).where("list_price is not null")
    j = charged.join(lists, "product_id")
    below = F.col("unit_price") < F.col("list_price")
    markdown = pct(F.col("list_price") - F.col("unit_price"), F.col("list_price"))
    return j.groupBy("product_id").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(below, F.col("lines")).otherwise(0)).alias("below_list"),
        F.sum(F.when(F.col("unit_price") > F.col("list_price"), F.col("lines")).otherwise(0)).alias("above_list"),
        F.max(F.when(below, markdown)).alias("max_markdown_pct")).orderBy("product_id")


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per whole-day delay between the order's first arrival and the line's."""
    star = Star.load(spark, folder)
    first_seen = star.extracts.orders.groupBy("order_id").agg(F.min("extracted_at").alias("_order_at"))
    lines = star.typed_lines.select("order_id", "extracted_at").join(first_seen, "order_id")
    seconds = F.unix_micros("extracted_at") - F.unix_micros("_order_at")
    delay = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    return lines.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("lines")).orderBy("delay_days")


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between consecutive versions of each order."""
    return status_transitions(Star.load(spark, folder))


def status_transitions(star: Star) -> DataFrame:
    """Status changes between consecutive versions of each order (exact
    compare, null a value of its own)."""
    versions = star.distinct_orders.select("order_id", "status", "extracted_at", "row_no")
    steps = consecutive_pairs(versions, "order_id", ["extracted_at", "row_no"], "status")
    changes = steps.where(~F.col("from_status").eqNullSafe(F.col("status")))
    return changes.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("transitions")
    ).orderBy(F.desc("transitions"))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method of the orders' latest versions (as stored, null a
    group): orders with sales lines, completed orders, completed net revenue
    and the share of orders returned."""
    star = Star.load(spark, folder)
    per_order = star.sales_lines.groupBy("order_id").agg(
        F.max("status").alias("status"),
        F.sum(F.when(F.col("status") == "completed", F.col("net_revenue"))).alias("_net"))
    pay = star.latest_orders.select("order_id", "payment_method")
    j = per_order.join(pay, "order_id")
    agg = j.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "completed").alias("completed_orders"),
        F.count_if(F.col("status") == "returned").alias("_returned"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM_TYPE).alias("completed_net_revenue"))
    return agg.select("payment_method", "orders", "completed_orders", "completed_net_revenue",
                      pct("_returned", "orders").alias("return_rate_pct")).orderBy(F.desc("orders"))


def supplier_cost_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Re-costing per supplier: cost changes between consecutive versions of
    each product (both costs well-formed and different), grouped by the
    supplier of the later version (as stored, null a group): products
    re-costed, changes, how many raised the cost, and the mean change percent
    rounded to 2 places half away from zero."""
    star = Star.load(spark, folder)
    versions = distinct_source_rows(star.extracts.products).select(
        "product_id", "supplier", parse_money("unit_cost").alias("unit_cost"), "extracted_at", "row_no")
    steps = consecutive_pairs(versions.select("product_id", "unit_cost", "extracted_at", "row_no"),
                              "product_id", ["extracted_at", "row_no"], "unit_cost") \
        .join(versions.select("product_id", "extracted_at", "row_no", "supplier"),
              ["product_id", "extracted_at", "row_no"])
    changes = steps.where(F.col("from_unit_cost").isNotNull() & F.col("unit_cost").isNotNull()
                          & (F.col("from_unit_cost") != F.col("unit_cost")))
    change_pct = rounded_ratio(F.col("unit_cost") - F.col("from_unit_cost"), F.col("from_unit_cost"),
                               100, 6, "decimal(20,6)")
    agg = changes.groupBy("supplier").agg(
        F.count_distinct("product_id").alias("products_recosted"), F.count(F.lit(1)).alias("cost_changes"),
        F.count_if(F.col("unit_cost") > F.col("from_unit_cost")).alias("cost_increases"),
        F.sum(change_pct).alias("_sum_pct"))
    return agg.select("supplier", "products_recosted", "cost_changes", "cost_increases",
                      rounded_ratio("_sum_pct", "cost_changes", 1, 2, "decimal(12,2)").alias("mean_change_pct")) \
        .orderBy(F.desc("cost_changes"))


def category_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog category spellings grouped by their trimmed, case-folded form,
    with the completed lines and net revenue each canonical category holds;
    a guide for cleaning the catalog."""
    star = Star.load(spark, folder)
    canon = F.lower(ascii_trim("category"))
    products = star.dim_product.select("product_id", "category", canon.alias("category_key"))
    per_product = star.completed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("net_revenue").alias("_net"))
    j = products.join(per_product, "product_id", "left")
    return j.groupBy("category_key").agg(
        F.sort_array(F.collect_set("category")).alias("spellings"),
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM_TYPE).alias("net_revenue")).orderBy("category_key")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals as the sum of 2-place line subtotals, price x quantity x
    (1 - discount), over well-formed lines naming an order id."""
    lines = Star.load(spark, folder).typed_lines.where(
        F.col("order_id").isNotNull() & F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull() & F.col("discount").isNotNull())
    subtotal = F.round(F.col("unit_price") * F.col("quantity") * (F.lit(1) - F.col("discount")), 2)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(subtotal).cast("decimal(20,2)").alias("order_total")
    ).orderBy("order_id")


def change_drivers(star: Star) -> DataFrame:
    """The change of each category's completed revenue from one year to the
    next, split into volume (last year's price on this year's units), price
    (the rest for products sold in both years) and range (products sold in one
    of them only). Years without completed sales the year before are left out."""
    yearly = stored(star.completed.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.sum("quantity").alias("units"), F.sum("net_revenue").alias("net")), "product-years")
    years = yearly.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    none = F.lit(None).cast("bigint")
    nothing = F.lit(None).cast(SUM_TYPE)
    both = yearly.select("product_id", "year", "units", "net", none.alias("units_before"), nothing.alias("net_before")).unionByName(
        yearly.select("product_id", (F.col("year") + 1).alias("year"), none.alias("units"), nothing.alias("net"),
                      F.col("units").alias("units_before"), F.col("net").alias("net_before")))
    sides = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "net", "units_before", "net_before")]
    per_product = both.join(F.broadcast(compared), "year").groupBy("product_id", "year").agg(*sides)
    carried = rounded_ratio(F.col("units") * F.col("net_before"), F.col("units_before"), multiplier=1, scale=4,
                            result_type=SUM_TYPE)
    kept = F.when((F.col("units") > 0) & (F.col("units_before") > 0), carried)
    named = per_product.withColumn("carried", kept).join(star.dim_product.select("product_id", "category"), "product_id", "left")

    def total(effect, alias: str):
        return F.coalesce(F.sum(effect), F.lit(0)).cast(SUM_TYPE).alias(alias)

    return named.groupBy("category", "year").agg(
        total("net_before", "prev_year_revenue"), total("net", "net_revenue"),
        total(F.col("carried") - F.col("net_before"), "volume_effect"), total(F.col("net") - F.col("carried"), "price_effect"),
        total(F.when(F.col("carried").isNull(), F.col("net") - F.col("net_before")), "range_effect")).orderBy("category", "year")


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue change per category, split into volume, price and range."""
    return change_drivers(Star.load(spark, folder))
