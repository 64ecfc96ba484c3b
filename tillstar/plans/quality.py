"""Data-quality checks and the refresh audit.

Each check returns a small table of ``(table/column, violations)`` rows so it
can gate a load, feed a report or be asserted in a test. All checks are
aggregations; the only joins are key lookups against dimensions, done after
aggregating the fact per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.money import SUM_TYPE
from tillstar.functions.values import parse_date, parse_discount, parse_int, parse_money
from tillstar.operators.dedup import distinct_source_rows
from tillstar.plans.model import Star


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violations(df: DataFrame, table: str, checks: dict[str, Column], key_name: str = "column_name") -> DataFrame:
    """One row per check: (table_name, <key_name>, violations), from one pass."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {stack}) AS ({key_name}, violations)")


# -- cast failures -------------------------------------------------------------

TYPED_COLUMNS = {
    "shop_customers": {"registered_at": parse_date},
    "shop_products": {"unit_price": parse_money, "unit_cost": parse_money},
    "shop_orders": {"order_date": parse_date},
    "shop_order_lines": {"quantity": parse_int, "unit_price": parse_money, "discount": parse_discount},
}


def cast_failures(star: Star) -> DataFrame:
    """Malformed values (nulls included) per source and typed column."""
    sources = {"shop_customers": star.extracts.customers, "shop_products": star.extracts.products,
               "shop_orders": star.extracts.orders, "shop_order_lines": star.extracts.order_items}
    frames = []
    for table, columns in TYPED_COLUMNS.items():
        rows = distinct_source_rows(sources[table])
        frames.append(_violations(rows, table, {c: parse(F.col(c)).isNull() for c, parse in columns.items()}))
    return _union(frames)


def dq_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count malformed values per source and typed column."""
    return cast_failures(Star.load(spark, folder))


# -- required columns ----------------------------------------------------------

def not_null(star: Star) -> DataFrame:
    """Nulls in required warehouse columns.

    Customers and products are checked on every version, as each version is
    inserted; the fact on its rows. ``sale_id`` is generated for every fact row,
    so its count is taken on the fact lines without numbering them."""
    customers = distinct_source_rows(star.extracts.customers)
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    c = _violations(customers, "dim_customer", {
        "first_name": F.col("first_name").isNull(), "last_name": F.col("last_name").isNull(),
        "full_name": full_name.isNull()})
    products = distinct_source_rows(star.extracts.products)
    p = _violations(products, "dim_product", {
        "product_name": F.col("product_name").isNull(), "category": F.col("category").isNull(),
        "unit_cost": parse_money("unit_cost").isNull()})
    fact_checks = {col: (F.lit(False) if col == "sale_id" else F.col(col).isNull())
                   for col in schemas.FACT_COLUMNS}
    f = _violations(star.sales_lines, "fact_sales", fact_checks)
    return _union([c, p, f])


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in required columns of the dimensions and the fact."""
    return not_null(Star.load(spark, folder))


# -- allowed values --------------------------------------------------------------

def outside(column: str, allowed: list[str]) -> Column:
    """Not null and not exactly one of ``allowed``."""
    return F.col(column).isNotNull() & ~F.col(column).isin(allowed)


def allowed_values(star: Star) -> DataFrame:
    """Customer segments (every version) and channel types outside their sets."""
    customers = distinct_source_rows(star.extracts.customers)
    seg = customers.agg(F.count_if(outside("segment", schemas.SEGMENTS)).alias("violations")) \
        .select(F.lit("dim_customer").alias("table_name"), F.lit("segment").alias("column_name"), "violations")
    ch = star.dim_channel.agg(F.count_if(outside("channel_type", schemas.CHANNEL_TYPES)).alias("violations")) \
        .select(F.lit("dim_channel").alias("table_name"), F.lit("channel_type").alias("column_name"), "violations")
    return seg.unionByName(ch)


def dq_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer segments and channel types outside their allowed sets."""
    return allowed_values(Star.load(spark, folder))


# -- unique keys -------------------------------------------------------------------

def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, and the rows beyond the first."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per_key.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                       F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows")) \
        .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_keys", "extra_rows")


def unique_keys(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Repeated keys in every warehouse table as built."""
    fact = star.fact_sales if fact is None else fact
    return _union([
        duplicate_keys(star.dim_date, "dim_date", "date_id"),
        duplicate_keys(star.dim_customer, "dim_customer", "customer_id"),
        duplicate_keys(star.dim_product, "dim_product", "product_id"),
        duplicate_keys(star.dim_channel, "dim_channel", "channel_id"),
        duplicate_keys(star.dim_channel, "dim_channel", "channel_name"),
        duplicate_keys(fact, "fact_sales", "sale_id"),
    ])


def dq_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List key values still repeated after last-row-wins deduplication."""
    return unique_keys(Star.load(spark, folder))


# -- foreign keys --------------------------------------------------------------------

def missing_references(fact: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose ``column`` has no dimension row (a null never matches)."""
    per_value = fact.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(dim_key).alias(column)).distinct()
    missing = per_value.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"),
                       F.count(F.col(column)).alias("distinct_missing")) \
        .select(F.lit(column).alias("column_name"), "violations", "distinct_missing")


def foreign_keys(star: Star) -> DataFrame:
    """Fact rows whose date, customer, product or channel key is missing."""
    fact = star.sales_lines
    return _union([
        missing_references(fact, "date_id", star.dim_date, "date_id"),
        missing_references(fact, "customer_id", star.dim_customer, "customer_id"),
        missing_references(fact, "product_id", star.dim_product, "product_id"),
        missing_references(fact, "channel_id", star.dim_channel, "channel_id"),
    ])


def dq_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows whose foreign keys are missing from their dimensions."""
    return foreign_keys(Star.load(spark, folder))


# -- orphan lines ----------------------------------------------------------------------

def orphan_lines(star: Star) -> DataFrame:
    """Distinct lines whose order id is null or names no order (any version)."""
    lines = distinct_source_rows(star.extracts.order_items)
    orders = star.extracts.orders.select("order_id").distinct()
    return lines.join(orders, "order_id", "left_anti").select(
        "row_no", "order_item_id", "order_id", "product_id", "quantity")


def dq_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List order lines whose order is not in the orders extract."""
    return orphan_lines(Star.load(spark, folder)).orderBy("row_no")


# -- audit -----------------------------------------------------------------------------

def _count(df: DataFrame, stage: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(stage).alias("stage"), F.lit(table).alias("table_name"), "rows")


def row_counts(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Rows at each stage of the refresh: extracted (distinct source rows),
    deduplicated (distinct keys), skipped lines and built tables.

    Law: extracted order lines = skipped orphans + skipped malformed + fact rows."""
    ex = star.extracts
    lines = star.typed_lines
    orphans = _count(orphan_lines(star), "skipped_orphans", "order_items")
    malformed = star.fact_candidates.agg(F.count_if(~F.col("well_formed")).alias("rows")).select(
        F.lit("skipped_malformed").alias("stage"), F.lit("order_items").alias("table_name"), "rows")
    built_fact = star.sales_lines if fact is None else fact
    return _union([
        _count(distinct_source_rows(ex.customers), "extract", "customers"),
        _count(distinct_source_rows(ex.products), "extract", "products"),
        _count(distinct_source_rows(ex.orders), "extract", "orders"),
        _count(lines, "extract", "order_items"),
        _count(ex.customers.select("customer_id").distinct(), "dedup", "customers"),
        _count(ex.products.select("product_id").distinct(), "dedup", "products"),
        _count(ex.orders.select("order_id").distinct(), "dedup", "orders"),
        orphans,
        malformed,
        _count(star.dim_date, "built", "dim_date"),
        _count(star.dim_customer, "built", "dim_customer"),
        _count(star.dim_product, "built", "dim_product"),
        _count(star.dim_channel, "built", "dim_channel"),
        _count(built_fact, "built", "fact_sales"),
    ])


def etl_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of row counts at each stage of the refresh."""
    return row_counts(Star.load(spark, folder))


# -- lookup defaults -------------------------------------------------------------------

def lookup_defaults(star: Star) -> DataFrame:
    """Fact lines that took a default: unknown product (cost 0), unrecognised
    channel (online), or an absent discount column (0, for every line)."""
    s = star.sales_lines
    discount_defaulted = "order_items.discount" in star.extracts.defaulted
    rules = {
        "default_cost_zero": ~F.col("known_product"),
        "default_channel_online": ~F.coalesce(F.col("channel").isin([n for _i, n, _t in schemas.CHANNELS]),
                                              F.lit(False)),
        "default_discount_zero": F.lit(discount_defaulted),
    }
    aggs = []
    for name, cond in rules.items():
        aggs += [F.count_if(cond).alias(f"{name}_rows"),
                 F.sum(F.when(cond, F.col("net_revenue"))).cast(SUM_TYPE).alias(f"{name}_net")]
    stack = ", ".join(f"'{n}', `{n}_rows`, `{n}_net`" for n in rules)
    return s.agg(*aggs).selectExpr(f"stack({len(rules)}, {stack}) AS (rule, rows, net_revenue)")


def fact_lookup_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact lines that took a default value."""
    return lookup_defaults(Star.load(spark, folder))


# -- source profile ----------------------------------------------------------------------

def extract_profile(star: Star) -> DataFrame:
    """Rows, distinct source rows, distinct keys and extract time range per extract.

    Each distinct count is taken by itself: counted together, a task would hold
    every row once for each of them."""
    frames = []
    for name, df in star.extracts.by_name().items():
        key = df.columns[0]
        times = df.agg(F.count(F.lit(1)).alias("rows"), F.min("extracted_at").alias("first_extract"),
                       F.max("extracted_at").alias("last_extract"))
        source_rows, keys = (df.select(F.col(c).alias("_id")).distinct().agg(F.count("_id").alias(alias))
                             for c, alias in (("row_no", "source_rows"), (key, "keys")))
        frames.append(times.crossJoin(source_rows).crossJoin(keys).select(
            F.lit(name).alias("source"), "rows", "source_rows", "keys", "first_extract", "last_extract"))
    return _union(frames)


def source_extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each extract read with its declared schema."""
    return extract_profile(Star.load(spark, folder))
