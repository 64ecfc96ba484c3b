"""Sales seen in time: what a product cost, who a customer was and what the
books said at an earlier moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import SUM_TYPE, round4
from tillstar.functions.values import parse_date, parse_money
from tillstar.operators.asof import join_in_force, validity
from tillstar.operators.dedup import distinct_source_rows
from tillstar.operators.keys import dense_sequence
from tillstar.plans.kpis import COMPLETED
from tillstar.plans.model import Star, typed_lines


def _total(column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(SUM_TYPE)


# -- cost on the day of sale ---------------------------------------------------------

def sale_cost_margin(star: Star) -> DataFrame:
    """Completed sales per month with the margin at the latest product cost and
    at the cost in force on the sale date.

    The cost in force is that of the last version extracted by that day, or of
    the first one for earlier sales; malformed costs are passed over and
    unknown products cost nothing."""
    costs = star.extracts.products.select("product_id", parse_money("unit_cost").alias("sale_cost"), "extracted_at", "row_no") \
        .where("sale_cost is not null")
    sold = star.completed.groupBy("product_id", "order_date", "unit_cost").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"),
        F.sum("net_revenue").alias("net"), F.sum("gross_margin").alias("margin"))
    dated = join_in_force(sold, "order_date", validity(costs, "product_id", ["sale_cost"]), "product_id") \
        .withColumn("sale_cost", F.coalesce("sale_cost", F.lit(0)).cast("decimal(14,4)"))
    return dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        _total("net").alias("net_revenue"), _total("margin").alias("margin_latest_cost"),
        _total(F.col("net") - F.col("units") * F.col("sale_cost")).alias("margin_sale_cost"),
        F.coalesce(F.sum(F.when(F.col("sale_cost") != F.col("unit_cost"), F.col("lines"))), F.lit(0)).alias("recosted_lines")) \
        .orderBy("year", "month")


# -- customers as they were ------------------------------------------------------------

STATE = ["first_name", "last_name", "email", "city", "segment"]


def customer_states(customers: DataFrame) -> DataFrame:
    """One row for each state of a customer, numbered by ``version`` from 1:
    versions in a row that agree in name, e-mail, city and segment are one
    state, valid from its first extract to the next state's.

    Rows are numbered across all customers and matched by number, so that a
    customer with very many versions is spread over many tasks."""
    order = ["customer_id", "extracted_at", "row_no"]
    rows = dense_sequence(distinct_source_rows(customers.select(*order, *STATE)), order, "n")
    before = rows.select((F.col("n") + 1).alias("n"), F.struct("customer_id", *STATE).alias("_before"))
    starts = rows.join(before, "n", "left").where(~F.col("_before").eqNullSafe(F.struct("customer_id", *STATE))).drop("n", "_before")
    starts = dense_sequence(starts, order, "n")
    after = starts.select((F.col("n") - 1).alias("n"), F.col("customer_id").alias("_next_id"), F.col("extracted_at").alias("_next"))
    first = starts.groupBy("customer_id").agg(F.min("n").alias("_first"))
    return starts.join(after, "n", "left").join(first, "customer_id").select(
        "customer_id", (F.col("n") - F.col("_first") + 1).cast("int").alias("version"), *STATE,
        F.col("extracted_at").alias("valid_from"),
        F.when(F.col("_next_id") == F.col("customer_id"), F.col("_next")).alias("valid_to"))


def sales_by_customer_state(star: Star) -> DataFrame:
    """Every state of every customer with the completed sales made in it. A
    sale belongs to the last state extracted by its date, or to the first."""
    states = customer_states(star.extracts.customers).checkpoint(eager=True)
    spans = validity(states, "customer_id", ["version"], since="valid_from", order=("valid_from", "version"))
    bought = star.completed.groupBy("customer_id", "order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net_revenue").alias("net"))
    sales = join_in_force(bought, "order_date", spans, "customer_id").groupBy("customer_id", "version").agg(
        F.sum("orders").alias("completed_orders"), F.sum("net").alias("net_revenue"))
    return states.join(sales, ["customer_id", "version"], "left").select(
        "customer_id", "version", *STATE, "valid_from", "valid_to",
        F.coalesce("completed_orders", F.lit(0)).alias("completed_orders"),
        F.coalesce("net_revenue", F.lit(0)).cast(SUM_TYPE).alias("net_revenue")).orderBy("customer_id", "version")


# -- months after their close ----------------------------------------------------------

def month_restatement(star: Star, close_days: int = 5) -> DataFrame:
    """Completed revenue of each month as its books had it when they closed,
    ``close_days`` days after the month, and as it is now.

    Each order is looked up as it stood at the close of the months it was ever
    dated in, so one pass over the extracts serves all months. A line counts at
    close if the extracts until then put it in the fact."""
    month = F.trunc(parse_date("order_date"), "month")
    orders = star.extracts.orders
    closes = orders.select(month.alias("dated")).where("dated is not null").distinct().select(_close("dated", close_days))
    # Dealt by order first, the versions are shuffled once for all that is asked of them.
    versions = distinct_source_rows(orders.select(
        "order_id", "customer_id", "order_date", "status", "extracted_at", "row_no").repartition("order_id"))
    months = versions.select("order_id", month.alias("dated")).where("dated is not null").distinct() \
        .withColumn("closed_at", _close("dated", close_days))
    counts = F.coalesce((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull() & (month == F.col("dated")), F.lit(False))
    place, known = F.struct("extracted_at", "row_no"), F.col("extracted_at") < F.col("closed_at")
    looks = versions.join(months, "order_id").withColumn("counts", counts).groupBy("order_id", "dated", "closed_at").agg(
        F.max_by("counts", F.when(known, place)).alias("then"), F.max_by("counts", place).alias("now")).where("then or now")

    by_order = star.extracts.order_items.where("order_id is not null").repartition("order_id")
    lines = typed_lines(by_order).where(F.size("bad_fields") == 0).select(
        "order_item_id", "order_id", "product_id", "extracted_at",
        round4(round4(F.col("quantity") * F.col("unit_price")) * (1 - F.col("discount"))).alias("net"))
    looked = star.with_products(lines.join(looks, "order_id"), _uncosted(star.extracts.products, closes))
    costed_then = ~F.coalesce(F.array_contains("uncosted_at", F.col("closed_at")), F.lit(False))
    lined = looked.select(
        "dated", "net", (F.coalesce("then", F.lit(False)) & F.coalesce(known, F.lit(False)) & costed_then).alias("then"),
        (F.col("now") & ~F.coalesce("uncosted_now", F.lit(False))).alias("now")).where("then or now")

    def total(condition: str) -> Column:
        return _total(F.when(F.expr(condition), F.col("net")))

    return lined.groupBy(F.col("dated").alias("month")).agg(
        total("then").alias("closed_revenue"), total("now and not then").alias("added_revenue"),
        total("then and not now").alias("removed_revenue"), total("now").alias("current_revenue")).orderBy("month")


def _close(dated: str, close_days: int) -> Column:
    """When the books of the month ``dated`` close."""
    return F.timestamp_seconds((F.unix_date(F.add_months(dated, 1)) + close_days) * 86400).alias("closed_at")


def _uncosted(products: DataFrame, closes: DataFrame) -> DataFrame:
    """Products that were known with a malformed cost, which keeps their lines out
    of the fact: ``uncosted_now``, and at which of the ``closes`` (one row a month)."""
    costs = distinct_source_rows(products.select("product_id", "unit_cost", "extracted_at", "row_no"))
    suspects = costs.where(parse_money("unit_cost").isNull()).select("product_id").distinct()
    costs = costs.withColumn("malformed", parse_money("unit_cost").isNull()).join(suspects, "product_id")
    place = F.struct("extracted_at", "row_no")
    now = costs.groupBy("product_id").agg(F.max_by("malformed", place).alias("uncosted_now"))
    then = costs.join(F.broadcast(closes), F.col("extracted_at") < F.col("closed_at")).groupBy("product_id", "closed_at") \
        .agg(F.max_by("malformed", place).alias("malformed")).where("malformed") \
        .groupBy("product_id").agg(F.collect_set("closed_at").alias("uncosted_at"))
    return now.join(then, "product_id", "left")


# -- jobs over a folder of extracts --------------------------------------------------------

def margin_at_sale_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly margin at the cost of the sale date beside that at today's cost."""
    return sale_cost_margin(Star.load(spark, folder))


def customer_history_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each customer with the sales made in it."""
    return sales_by_customer_state(Star.load(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's completed revenue changed after its books closed."""
    return month_restatement(Star.load(spark, folder))
