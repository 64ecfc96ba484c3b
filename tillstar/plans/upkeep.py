"""The published warehouse kept up to date as extracts arrive.

The tables lie in buckets: ranges of order ids for the sales and orders, of
customer and product ids for theirs. A batch of extracts appends its own rows
and, once more, the earlier lines that it changes; all others stay where they
are. A line that was written again counts as last written: its order or its
product says since which version the earlier rows are out of date, and readers
leave those out. So a batch costs what it brings and changes, however large the
warehouse is.

How buckets are stored and published: :mod:`tillstar.plans.buckets`. A batch
that stopped part-way left no published trace and is applied again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar import schemas
from tillstar.functions import calendar as cal
from tillstar.functions.values import parse_date, parse_discount, parse_int, parse_money
from tillstar.operators.dedup import insert_if_absent, latest_version
from tillstar.plans.buckets import BucketStore, Version
from tillstar.plans.model import (Star, build_dim_channel, build_dim_customer, build_dim_date, build_dim_product,
                                  channel_id_of, line_measures)
from tillstar.session import fresh_run_folder, stored
from tillstar.sources.extracts import Extracts

#: Ids of one bucket, for some hundred megabytes of sales.
SPAN = 1 << 30
#: Up to so many changed orders go whole to every executor (some hundred MB), so
#: that the stored sales need no shuffle to meet them.
BROADCAST_ORDERS = 4_000_000

#: How a stored line came to be written: first, again with its order, or again for its product's cost.
FIRST, ORDER_CHANGED, COST_CHANGED = range(3)

LINE = "order_id long, order_item_id long, product_id long, quantity int, unit_price decimal(14,4), " \
       "discount decimal(5,4), row_no long"
LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "quantity", "unit_price", "discount", "row_no"]
HEAD_COLUMNS = ["order_id", "customer_id", "date_id", "channel_id", "status"]
STORED_COLUMNS = [*LINE_COLUMNS, *HEAD_COLUMNS[1:], "unit_cost", "written", "version"]

#: Stored tables: their schema and the id that they are cut by. ``orders`` and
#: ``customers`` hold every version. ``fact_sales`` also holds the lines that wait
#: for their order (which have no channel) or for a well-formed date, customer or
#: cost. ``recosted`` is the version since which a product has its cost.
TABLES = {
    "customers": (schemas.CUSTOMERS, "customer_id"),
    "products": (T.StructType([*schemas.PRODUCTS, T.StructField("recosted", T.LongType())]), "product_id"),
    "orders": ("order_id long, customer_id long, date_id int, channel_id int, status string, extracted_at timestamp, "
               "row_no long", "order_id"),
    "dim_date": (schemas.DIM_DATE, "date_id"),
    "dim_channel": ("channel_id int, channel_name string, channel_type string", "channel_id"),
    "fact_sales": (f"{LINE}, customer_id long, date_id int, channel_id int, status string, unit_cost decimal(14,4), "
                   "written int, version long", "order_id"),
}


def order_heads(orders: DataFrame) -> DataFrame:
    """What the sales take from each order row, typed."""
    return orders.select("order_id", "customer_id", cal.date_key(parse_date("order_date")).alias("date_id"),
                         channel_id_of("channel").alias("channel_id"), "status", "extracted_at", "row_no")


def sound_lines(order_items: DataFrame) -> DataFrame:
    """Typed order lines, without those that can never be sales."""
    return order_items.select(
        "order_id", "order_item_id", "product_id", parse_int("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"), parse_discount("discount").alias("discount"), "row_no") \
        .dropna(subset=["order_id", "quantity", "unit_price", "discount"])


def small(df: DataFrame) -> DataFrame:
    """``df``, which is stored, marked for broadcast unless it is too large for that."""
    return F.broadcast(df) if df.count() <= BROADCAST_ORDERS else df


class GrowingWarehouse(BucketStore):
    """The warehouse under ``root``, and how extracts are applied to it."""

    def __init__(self, spark: SparkSession, root: str, span: int = SPAN):
        super().__init__(spark, root, TABLES, span)

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        """The five warehouse tables. ``sale_id`` is the source position of the
        line: unique and lasting, but not without gaps."""
        now = version or self.version()
        return {"dim_date": now.read("dim_date"), "dim_customer": build_dim_customer(now.read("customers")),
                "dim_product": build_dim_product(now.read("products")), "dim_channel": now.read("dim_channel"),
                "fact_sales": self.sales(now)}

    def sales(self, version: Version) -> DataFrame:
        """The sales fact as of ``version``."""
        return self._as_fact(self._lines(version))

    @staticmethod
    def _as_fact(lines: DataFrame, *more: str) -> DataFrame:
        """Those of the stored lines that are sales, with their measures."""
        measures = line_measures(F.col("quantity"), F.col("unit_price"), F.col("unit_cost"), F.col("discount"))
        return lines.dropna(subset=["date_id", "customer_id", "unit_cost"]).withColumnRenamed("row_no", "sale_id") \
            .select("*", *measures).select(*schemas.FACT_COLUMNS, *more)

    @staticmethod
    def _outdated(version: Version, since: int = 0, buckets: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """The orders and the products whose lines were written again after the
        version numbered ``since``, each with the last version that did so."""
        orders = version.read("fact_sales", buckets).where((F.col("written") == ORDER_CHANGED) & (F.col("version") > since)) \
            .groupBy("order_id").agg(F.max("version").alias("renewed"))
        products = version.read("products").where(F.col("recosted") > since).select("product_id", F.col("recosted").alias("renewed"))
        return small(stored(orders, "changed-orders")), small(products)

    def _lines(self, version: Version, buckets: list[int] | None = None) -> DataFrame:
        """Each stored line as last written."""
        lines = version.read("fact_sales", buckets)
        if version.number < 2:
            return lines
        for key, renewed in zip(("order_id", "product_id"), self._outdated(version, buckets=buckets)):
            lines = lines.alias("l").join(renewed.alias("r"), (F.col(f"l.{key}") == F.col(f"r.{key}"))
                                          & (F.col("l.version") < F.col("r.renewed")), "left_anti")
        return lines

    def apply(self, extracts: Extracts, before: dt.datetime | None = None) -> bool:
        """Apply the rows extracted since the last time and before ``before``
        (all that are left by default). Returns whether there were any; the
        same call again finds none."""
        after = self.version().applied

        def new(df: DataFrame) -> DataFrame:
            since = F.lit(True) if after is None else F.col("extracted_at") >= F.lit(after)
            return df.where(since if before is None else since & (F.col("extracted_at") < F.lit(before)))

        batch = Extracts(**{name: new(df) for name, df in extracts.by_name().items()})
        newest = reduce(DataFrame.unionByName, [df.select("extracted_at") for df in batch.by_name().values()]) \
            .agg(F.max("extracted_at")).first()[0]
        if newest is None:
            return False
        self.apply_rows(batch, before or newest + dt.timedelta(microseconds=1))
        return True

    def apply_rows(self, batch: Extracts, applied: dt.datetime | None = None) -> Version:
        """Merge source rows into all tables and publish them together.

        Re-sent rows, late lines, late orders and later versions of anything
        may come in any batch; rows applied before change nothing. Lines whose
        order is missing wait in their bucket."""
        old = self.version()
        new = old.draft()
        new.append("customers", batch.customers)
        self._merge_products(old, new, batch.products)
        heads, lines = order_heads(batch.orders), sound_lines(batch.order_items)
        new.append("orders", heads)

        again = None
        if old.number:
            touched = sorted({*old.buckets(batch.orders, "order_id"), *old.buckets(batch.order_items, "order_id")})
            again = small(self._met_before(old, touched, heads, lines))
            before = stored(self._lines(old, touched).select(*LINE_COLUMNS).join(again, "order_id", "left_semi"), "changed-lines")
            lines = lines.unionByName(before)
            heads = heads.unionByName(old.read("orders", touched).join(again, "order_id", "left_semi"))
        new.append("fact_sales", self._costed(new, self._joined(lines, heads, again)).unionByName(self._recosted(old, new, again)))

        dates = stored(build_dim_date(batch.orders), "dates")
        at = old.buckets(dates, "date_id")
        new.replace("dim_date", at, insert_if_absent(old.read("dim_date", at), dates, "date_id"))
        if not old.folders:
            new.replace("dim_channel", [0], build_dim_channel(self.spark))
        new.publish(applied or old.applied)
        return new

    @staticmethod
    def _merge_products(old: Version, new: Version, rows: DataFrame) -> None:
        """Bring the products up to date and note whose cost, or being known at all, changed."""
        touched = old.buckets(rows, "product_id")
        before = old.read("products", touched)
        known = before.select("product_id", F.col("unit_cost").alias("_cost"), F.col("recosted"), F.lit(True).alias("_known"))
        same = F.col("_known").isNotNull() & F.col("unit_cost").eqNullSafe(F.col("_cost"))
        recosted = F.when(same, F.col("recosted")).otherwise(F.lit(new.number if old.number else None).cast("long"))
        new.replace("products", touched, latest_version(before.drop("recosted").unionByName(rows), "product_id")
                    .join(known, "product_id", "left").withColumn("recosted", recosted).drop("_cost", "_known"))

    @staticmethod
    def _met_before(old: Version, buckets: list[int], heads: DataFrame, lines: DataFrame) -> DataFrame:
        """The orders of these rows that the warehouse has, or has lines waiting for."""
        waiting = old.read("fact_sales", buckets).where("channel_id is null")
        known = old.read("orders", buckets).select("order_id").unionByName(waiting.select("order_id"))
        named = heads.select("order_id").unionByName(lines.select("order_id")).distinct()
        return stored(named.join(known, "order_id", "left_semi"), "orders-met-before")

    @staticmethod
    def _joined(lines: DataFrame, heads: DataFrame, again: DataFrame | None) -> DataFrame:
        """Distinct lines with the latest version of their order, if there is one."""
        # Dealt by order first, the lines are shuffled once for finding copies and for meeting their order.
        joined = lines.repartition("order_id").distinct() \
            .join(latest_version(heads, "order_id").select(*HEAD_COLUMNS), "order_id", "left")
        if again is None:
            return joined.withColumn("written", F.lit(FIRST))
        return joined.join(again.withColumn("_again", F.lit(ORDER_CHANGED)), "order_id", "left") \
            .withColumn("written", F.coalesce("_again", F.lit(FIRST))).drop("_again")

    def _costed(self, new: Version, lines: DataFrame) -> DataFrame:
        """``lines`` as stored by ``new``, with the cost of their product: 0 if it is unknown."""
        products = new.read("products")
        star = Star(Extracts(products, products, lines, lines))
        cost = F.when(F.col("_known"), F.col("_cost")).otherwise(F.lit(0)).cast("decimal(14,4)")
        return star.with_products(lines, products.select("product_id", parse_money("unit_cost").alias("_cost"), F.lit(True).alias("_known"))) \
            .withColumn("unit_cost", cost).withColumn("version", F.lit(new.number).cast("long")) \
            .select(*STORED_COLUMNS)

    def _recosted(self, old: Version, new: Version, again: DataFrame | None) -> DataFrame:
        """The earlier lines of products whose cost changed, besides those of the orders ``again``."""
        products = new.read("products").where(F.col("recosted") == new.number).select("product_id")
        if again is None or products.isEmpty():
            return new.read("fact_sales", []).select(*STORED_COLUMNS)
        lines = self._lines(old).join(small(products), "product_id", "left_semi").join(again, "order_id", "left_anti")
        return self._costed(new, lines.withColumn("written", F.lit(COST_CHANGED)))

    def changed_dates(self, since: Version, until: Version) -> DataFrame:
        """The distinct ``date_id`` of :meth:`changes`."""
        return self.changes(since, until).select("date_id").distinct()

    def changes(self, since: Version, until: Version) -> DataFrame:
        """Fact rows that are not the same in both versions, with ``change``:
        ``removed`` as they were, ``added`` as they are. Only lines that were
        written again in between are compared; those written first are new."""
        written = self._as_fact(self._lines(until).where(F.col("version") > since.number), "written")
        fresh = written.where(F.col("written") == FIRST).drop("written").withColumn("change", F.lit("added"))
        if not since.number:
            return written.drop("written").withColumn("change", F.lit("added"))
        orders, products = self._outdated(until, since.number)
        lines = self._lines(since)
        before = lines.join(orders, "order_id", "left_semi").unionByName(
            lines.join(orders, "order_id", "left_anti").join(products, "product_id", "left_semi"))
        after = written.where(F.col("written") != FIRST).drop("written")
        both = self._as_fact(before).withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
        left = both.groupBy(*schemas.FACT_COLUMNS).agg(F.sum("_side").alias("_side")).where("_side != 0")
        return fresh.unionByName(left.withColumn("change", F.when(F.col("_side") > 0, "added").otherwise("removed")).drop("_side"))


def even_cuts(extracts: Extracts, count: int) -> list[dt.datetime]:
    """``count`` moments that split the extracts' time range evenly."""
    first, last = reduce(DataFrame.unionByName, [df.select("extracted_at") for df in extracts.by_name().values()]) \
        .agg(F.min("extracted_at"), F.max("extracted_at")).first()
    return [] if first is None else [first + (last - first) * k / (count + 1) for k in range(1, count + 1)]


def sales_with_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with what the dimensions say about them now."""
    return tables["fact_sales"].join(F.broadcast(tables["dim_channel"]), "channel_id") \
        .join(tables["dim_date"].select("date_id", "full_date"), "date_id") \
        .join(tables["dim_customer"].select("customer_id", "city", "segment"), "customer_id", "left") \
        .join(tables["dim_product"].select("product_id", "category", "supplier"), "product_id", "left") \
        .select("order_id", "order_item_id", "full_date", "channel_name", "customer_id", "city", "segment", "product_id",
                "category", "supplier", "quantity", "unit_cost", "net_revenue", "gross_margin", "status")


def refresh_at(extracts: Extracts, root: str, cuts: list[dt.datetime], span: int = SPAN) -> GrowingWarehouse:
    """Build the warehouse from what was extracted before the first cut, then
    apply each later span of extracts to it."""
    warehouse = GrowingWarehouse(extracts.orders.sparkSession, root, span)
    for cut in [*sorted(cuts), None]:
        warehouse.apply(extracts, cut)
    return warehouse


def warehouse_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The sales of a warehouse that was kept up to date in three steps."""
    extracts = Star.load(spark, folder).extracts
    warehouse = refresh_at(extracts, fresh_run_folder(spark, "growing-warehouse"), even_cuts(extracts, 2))
    return sales_with_names(warehouse.tables())
