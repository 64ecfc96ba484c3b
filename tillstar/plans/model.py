"""The star schema built from the four extracts.

Conventions: a re-sent row (same ``row_no``) counts once; the latest version
of a key is its last row by ``(extracted_at, row_no)``; text values are typed
only when well-formed (see :mod:`tillstar.functions.values`).

``sales_lines`` is the sales fact without its surrogate key, plus a few
columns the analyses need (the order date and the line's source position).
Every analysis starts from it, so the surrogate numbering (a sort of the whole
fact) stays out of the query path and is paid only when the fact is written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions import calendar as cal
from tillstar.functions.money import round4
from tillstar.functions.values import parse_date, parse_discount, parse_int, parse_money
from tillstar.operators.dedup import distinct_source_rows, latest_version
from tillstar.operators.keys import range_sequence
from tillstar.session import stored
from tillstar.sources.extracts import Extracts, load_extracts


def channel_id_of(channel) -> Column:
    """Channel key of the raw channel text: exact names only, else online."""
    c = F.col(channel) if isinstance(channel, str) else channel
    expr = None
    for cid, name, _type in schemas.CHANNELS:
        expr = (F.when(c == name, F.lit(cid)) if expr is None else expr.when(c == name, F.lit(cid)))
    return expr.otherwise(F.lit(schemas.DEFAULT_CHANNEL_ID)).cast("int")


def known_channel(channel) -> Column:
    c = F.col(channel) if isinstance(channel, str) else channel
    return F.coalesce(c.isin([name for _id, name, _t in schemas.CHANNELS]), F.lit(False))


def date_attributes(d: Column) -> list[Column]:
    """The ten ``dim_date`` columns of a date column."""
    return [
        cal.date_key(d).alias("date_id"), d.alias("full_date"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        cal.month_name(d).alias("month_name"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"), cal.iso_week(d).alias("week_of_year"),
        cal.day_name(d).alias("day_of_week"), cal.is_weekend(d).alias("is_weekend"),
    ]


def build_dim_date(orders: DataFrame) -> DataFrame:
    """One row per distinct well-formed order date over every order row."""
    dates = orders.select(parse_date("order_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    return dates.select(*date_attributes(F.col("d")))


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """Latest version per customer with ``full_name``; ``registered_at`` dropped."""
    latest = latest_version(customers, "customer_id")
    return latest.select(
        "customer_id", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "city", "segment")


def build_dim_product(products: DataFrame) -> DataFrame:
    """Latest version per product with its well-formed cost; list price dropped."""
    return products_to_dim(latest_version(products, "product_id"))


def products_to_dim(latest: DataFrame) -> DataFrame:
    """Dimension columns of latest product versions."""
    return latest.select("product_id", "product_name", "category",
                         parse_money("unit_cost").alias("unit_cost"), "supplier")


def build_dim_channel(spark: SparkSession) -> DataFrame:
    """The three fixed channels."""
    return spark.createDataFrame(schemas.CHANNELS, "channel_id int, channel_name string, channel_type string")


def typed_lines(order_items: DataFrame, *as_read: Column) -> DataFrame:
    """Distinct order lines with typed quantity, price and discount and the
    names of their malformed fields, in the order quantity, unit_price, discount.
    ``as_read`` are further columns made of the fields before they are typed."""
    lines = distinct_source_rows(order_items)
    q, p, d = parse_int("quantity"), parse_money("unit_price"), parse_discount("discount")
    typed = lines.select("order_item_id", "order_id", "product_id",
                         q.alias("quantity"), p.alias("unit_price"), d.alias("discount"),
                         "extracted_at", "row_no", *as_read)
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("quantity", "unit_price", "discount")])
    return typed.withColumn("bad_fields", F.filter(flags, lambda x: x.isNotNull())) \
        .select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                "bad_fields", *typed.columns[6:])


def line_measures(quantity: Column, unit_price: Column, unit_cost: Column, discount: Column) -> list[Column]:
    """The four line measures, each exact and rounded to 4 places."""
    gross = round4(quantity * unit_price)
    net = round4(gross * (F.lit(1) - discount))
    cogs = round4(quantity * unit_cost)
    margin = round4(net - cogs)
    return [gross.alias("gross_revenue"), net.alias("net_revenue"),
            cogs.alias("cogs"), margin.alias("gross_margin")]


def number_sales(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """The fact's columns of sales lines, numbered by :func:`range_sequence`, which
    ``source`` is for. The measures follow from the other columns, so they are not
    shuffled."""
    order = ["order_item_id", "line_extracted_at", "row_no"]
    measures = line_measures(F.col("quantity"), F.col("unit_price"), F.col("unit_cost"), F.col("discount"))
    # What lines of one order share stands side by side, which compresses better on the way.
    moved = ["order_id", "date_id", "customer_id", "channel_id", "status", "line_extracted_at", "discount", "product_id",
             "unit_cost", "unit_price", "quantity", "order_item_id", "row_no"]
    return range_sequence(lines.select(*moved), order, "sale_id", source=source).select("*", *measures).select(*schemas.FACT_COLUMNS)


#: Parts into which the lines of one product are split for the product lookup.
PRODUCT_SALTS = 16
#: Up to so many source rows, the catalog goes whole to every executor (some ten
#: MB), so that the lines need no shuffle to meet their product.
BROADCAST_PRODUCTS = 500_000


class Star:
    """Lazily built dimensions and fact over one set of extracts.

    Each property is a lazy DataFrame, built once per ``Star`` so that a query
    using the same piece twice shares one plan (and Spark reuses the shuffle).
    """

    #: Whether the fact lines are read from storage instead of built from the extracts.
    stored_lines = False

    def __init__(self, extracts: Extracts):
        self.extracts = extracts
        self.spark = extracts.orders.sparkSession

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(load_extracts(spark, folder))

    def pinned(self) -> "Star":
        """This star with its fact lines built once and stored, for jobs that
        read the fact several times (refresh checks and writes, report bundles).
        Lineage is cut there, so a lost executor re-reads them instead of
        rebuilding the fact. A star whose lines are stored stays as it is."""
        if self.stored_lines:
            return self
        return self._store_candidates(stored(self.fact_candidates, "fact-lines"))

    def _store_candidates(self, candidates: DataFrame) -> "Star":
        self.stored_lines = True
        self.__dict__["fact_candidates"] = candidates
        for name in ("sales_lines", "completed", "fact_sales"):
            self.__dict__.pop(name, None)
        return self

    @cached_property
    def order_lines(self) -> DataFrame:
        """The fact candidates and, with ``has_order`` false, the lines whose order
        is missing, each with its text ``as_read``; stored once. From then on the
        star takes its candidates from here."""
        text = F.struct("quantity", "unit_price", "discount").alias("as_read")
        lines = stored(self._candidates([], "left", text), "order-lines")
        self._store_candidates(lines.where("has_order").drop("has_order", "as_read"))
        return lines

    # -- sources ---------------------------------------------------------
    @cached_property
    def latest_orders(self) -> DataFrame:
        return latest_version(self.extracts.orders, "order_id")

    @cached_property
    def latest_order_heads(self) -> DataFrame:
        """Latest version per order of the columns the fact uses."""
        heads = self.extracts.orders.select("order_id", "customer_id", "order_date", "status", "channel",
                                            "extracted_at", "row_no")
        return latest_version(heads, "order_id")

    @cached_property
    def distinct_orders(self) -> DataFrame:
        return distinct_source_rows(self.extracts.orders)

    @cached_property
    def latest_products(self) -> DataFrame:
        return latest_version(self.extracts.products, "product_id")

    @cached_property
    def typed_lines(self) -> DataFrame:
        return typed_lines(self.extracts.order_items)

    # -- dimensions ------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.extracts.orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.extracts.customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return products_to_dim(self.latest_products)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return build_dim_channel(self.spark)

    # -- fact ------------------------------------------------------------
    @cached_property
    def fact_candidates(self) -> DataFrame:
        """Every distinct line whose order exists, with the order's and the
        product's fields typed and a flag saying whether the line is well-formed
        enough for the fact. Lines without an order are not here."""
        return self._candidates([])

    def _candidates(self, product_columns: list[str], how: str = "inner", *as_read: Column) -> DataFrame:
        """Fact candidates with further columns of their product and, joined
        ``left``, the lines whose order is missing."""
        orders = self.latest_order_heads.select(
            "order_id", F.col("customer_id").alias("order_customer_id"),
            parse_date("order_date").alias("order_date"),
            F.col("status"), F.col("channel"), *([F.lit(True).alias("has_order")] if how == "left" else []))
        products = latest_version(self.extracts.products.select(
            "product_id", "unit_cost", *product_columns, "extracted_at", "row_no"), "product_id").select(
            "product_id", parse_money("unit_cost").alias("product_cost"), *product_columns, F.lit(True).alias("known_product"))
        # Dealt by order first, the lines are shuffled once for finding copies and for meeting their order.
        by_order = self.extracts.order_items.where("order_id is not null").repartition("order_id")
        lines = typed_lines(by_order, *as_read).drop("bad_fields").withColumnRenamed("extracted_at", "line_extracted_at")
        joined = self.with_products(lines.join(orders, "order_id", how), products)
        if how == "left":
            joined = joined.withColumn("has_order", F.coalesce("has_order", F.lit(False)))
        known = F.coalesce(F.col("known_product"), F.lit(False))
        ok = (F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
              & F.col("discount").isNotNull() & F.col("order_date").isNotNull()
              & F.col("order_customer_id").isNotNull()
              & (~known | F.col("product_cost").isNotNull()))
        return joined.withColumn("known_product", known).withColumn("well_formed", ok)

    @cached_property
    def _small_catalog(self) -> bool:
        return self.extracts.products.count() <= BROADCAST_PRODUCTS

    def with_products(self, lines: DataFrame, products: DataFrame) -> DataFrame:
        """``lines`` (with ``order_item_id``) and the columns of their product, if it is known."""
        if self._small_catalog:
            return lines.join(F.broadcast(products), "product_id", "left")
        # A best-seller holds a large share of the lines: its lines meet copies of its one product row.
        lines = lines.withColumn("salt", F.pmod(F.xxhash64("order_item_id"), F.lit(PRODUCT_SALTS)).cast("int"))
        products = products.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SALTS - 1))))
        return lines.join(products, ["product_id", "salt"], "left").drop("salt")

    @cached_property
    def sales_lines(self) -> DataFrame:
        """The sales fact without ``sale_id``, plus ``order_date``,
        ``channel`` (raw text), ``known_product``, ``line_extracted_at`` and
        ``row_no``."""
        return self.sales_of(self.fact_candidates)

    @staticmethod
    def sales_of(candidates: DataFrame, product_columns: list[str] | None = None) -> DataFrame:
        """The well-formed ones of fact candidates as sales lines."""
        c = candidates.where("well_formed")
        unit_cost = F.when(F.col("known_product"), F.col("product_cost")) \
            .otherwise(F.lit(0)).cast("decimal(14,4)")
        return c.select(
            "order_id", "order_item_id",
            cal.date_key("order_date").alias("date_id"),
            F.col("order_customer_id").alias("customer_id"),
            "product_id", channel_id_of("channel").alias("channel_id"),
            "quantity", "unit_price", unit_cost.alias("unit_cost"), "discount",
            *line_measures(F.col("quantity"), F.col("unit_price"), unit_cost, F.col("discount")),
            "status", "order_date", "channel", "known_product", "line_extracted_at", "row_no", *(product_columns or []))

    @cached_property
    def completed(self) -> DataFrame:
        """Sales lines whose order status is exactly ``completed``."""
        return self.sales_lines.where(F.col("status") == "completed")

    def sales_with_status(self, status: str | None) -> DataFrame:
        """Sales lines whose status equals ``status`` (all lines when None)."""
        if status is None:
            return self.sales_lines
        return self.sales_lines.where(F.col("status") == status)

    def sales_of_products(self, status: str | None, columns: list[str]) -> DataFrame:
        """Sales lines of known products with ``columns`` of the product
        dimension, which come from the lookup that the fact makes for the cost."""
        if self.stored_lines:
            products = self.dim_product.select("product_id", *columns, F.lit(True).alias("_known"))
            return self.with_products(self.sales_with_status(status), products).where("_known").drop("_known")
        lines = self.sales_of(self._candidates(columns), columns).where("known_product")
        return lines if status is None else lines.where(F.col("status") == status)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The sales fact: ``sale_id`` numbers lines 1..n by ``order_item_id``,
        then source order. Lines that are not stored are counted and numbered in
        one query, whose two readings of them share their shuffles."""
        return number_sales(self.sales_lines, None if self.stored_lines else self.extracts.order_items)


# -- jobs over a folder of extracts ------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of every well-formed order date seen."""
    return Star.load(spark, folder).dim_date


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: latest version per customer with a full name."""
    return Star.load(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: latest version per product with its cost."""
    return Star.load(spark, folder).dim_product


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel dimension (fixed rows)."""
    return Star.load(spark, folder).dim_channel


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per well-formed order line with an order."""
    return Star.load(spark, folder).fact_sales


def typed_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order line with typed fields and its malformed fields."""
    return Star.load(spark, folder).typed_lines


def dedup_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each order, all columns as read."""
    return Star.load(spark, folder).latest_orders.select(
        "order_id", "customer_id", "order_date", "status", "channel", "payment_method",
        "extracted_at", "row_no")
