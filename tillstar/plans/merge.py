"""Incremental maintenance of the warehouse: dimension upserts, order status
merges and the batch-by-batch fact load.

Parquet tables cannot be updated in place, so a merge reads the stored
version, computes the merged table with joins and writes it as a new
version that is then published (see :mod:`tillstar.plans.warehouse`); readers
switch to the new version only once it is complete. Every merge is keyed and
last-row-wins, so applying the same rows twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.dedup import distinct_source_rows
from tillstar.plans.model import Star, build_dim_customer, build_dim_product
from tillstar.plans.upkeep import GrowingWarehouse
from tillstar.plans.warehouse import publish, published_versions
from tillstar.session import fresh_run_folder, stored
from tillstar.sources.extracts import Extracts


# -- versioned table store ---------------------------------------------------------------

class TableStore:
    """Named tables under ``root``, replaced together as one published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/versions/{version}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The table as last committed; versions since then may hold others only."""
        for version in published_versions(self.spark, self.root):
            try:
                return self.spark.read.parquet(self.path(version, name))
            except AnalysisException:
                continue
        return None

    def commit(self, tables: dict[str, DataFrame]) -> str:
        """Write ``tables`` as a new version; all others stay as they are."""
        version = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self.path(version, name))
        publish(self.spark, self.root, version)
        return version


# -- dimension upserts ---------------------------------------------------------------------

def changed(columns: list[str]) -> Column:
    """True when any update column differs from the base (null equals null)."""
    return reduce(lambda a, b: a | b, [~F.col(f"u.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])


def upsert(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge ``updates`` into ``base`` by ``key``: update rows replace their base
    row whole, new keys are inserted, other base rows are kept.

    Adds ``change``: inserted, updated, unchanged or kept."""
    columns = [c for c in base.columns if c != key]
    j = base.alias("b").join(updates.alias("u"), F.col(f"b.{key}") == F.col(f"u.{key}"), "full_outer")
    in_update = F.col(f"u.{key}").isNotNull()
    change = (F.when(~in_update, F.lit("kept")).when(F.col(f"b.{key}").isNull(), F.lit("inserted"))
              .when(changed(columns), F.lit("updated")).otherwise(F.lit("unchanged")))
    pick = [F.when(in_update, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in [key, *columns]]
    return j.select(*pick, change.alias("change"))


def merge_dimension(store: TableStore, name: str, updates: DataFrame, key: str) -> DataFrame:
    """Merge ``updates`` into the stored dimension ``name`` and publish it."""
    base = store.read(name)
    if base is None:
        base = updates.limit(0)
    merged = upsert(base.select(*updates.columns), updates, key)
    version = store.commit({name: merged.drop("change"), f"{name}_changes": merged})
    return store.spark.read.parquet(store.path(version, f"{name}_changes"))


def midpoint_cutoff(df: DataFrame) -> dt.datetime:
    """A cutoff halfway through the extract's time range."""
    lo, hi = df.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    return lo + (hi - lo) / 2


def upsert_customers(star: Star, root: str, cutoff: dt.datetime) -> DataFrame:
    """Customer dimension from rows before ``cutoff``, then merged with the
    latest versions at or after it."""
    store = TableStore(star.spark, root)
    rows = star.extracts.customers
    store.commit({"dim_customer": build_dim_customer(rows.where(F.col("extracted_at") < F.lit(cutoff)))})
    updates = build_dim_customer(rows.where(F.col("extracted_at") >= F.lit(cutoff)))
    return merge_dimension(store, "dim_customer", updates, "customer_id")


def upsert_products(star: Star, root: str, cutoff: dt.datetime) -> DataFrame:
    """Product dimension from rows before ``cutoff``, merged with later versions."""
    store = TableStore(star.spark, root)
    rows = star.extracts.products
    store.commit({"dim_product": build_dim_product(rows.where(F.col("extracted_at") < F.lit(cutoff)))})
    updates = build_dim_product(rows.where(F.col("extracted_at") >= F.lit(cutoff)))
    return merge_dimension(store, "dim_product", updates, "product_id")


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge later customer versions into the customer dimension (cutoff at the
    middle of the extract's time range)."""
    star = Star.load(spark, folder)
    return upsert_customers(star, fresh_run_folder(spark, "dim-customer"), midpoint_cutoff(star.extracts.customers))


def dim_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge re-costed and new products into the product dimension (cutoff at
    the middle of the extract's time range)."""
    star = Star.load(spark, folder)
    return upsert_products(star, fresh_run_folder(spark, "dim-product"), midpoint_cutoff(star.extracts.products))


# -- order status merge ------------------------------------------------------------------------

def merge_status(fact: DataFrame, statuses: DataFrame) -> DataFrame:
    """Set each fact row's status to its order's status in ``statuses``
    (order_id, status); rows of orders not in ``statuses`` keep theirs."""
    s = statuses.select("order_id", F.col("status").alias("_new"), F.lit(True).alias("_hit"))
    j = fact.join(s, "order_id", "left")
    return j.withColumn("status", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("status"))) \
        .drop("_new", "_hit")


def status_merge(star: Star, root: str) -> DataFrame:
    """Load the fact with each order's first status, then merge the latest
    statuses into the stored fact and summarise per order.

    The stored fact is a change log keyed by line: the merge appends a change
    only for the lines whose order status differs, which is how the status
    of existing fact rows is updated without rewriting the others."""
    table = ChangeLog(star.spark, f"{root.rstrip('/')}/fact", "row_no")
    orders = stored(order_statuses(star.extracts.orders), "order-statuses")
    first, latest = (orders.select("order_id", F.col(c).alias("status")) for c in ("first_status", "status"))
    table.append(merge_status(star.sales_lines.select("row_no", "order_id", "status"), first))
    before = table.current().withColumn("_old", F.col("status"))
    table.append(merge_status(before, latest).where(~F.col("status").eqNullSafe(F.col("_old"))).drop("_old"))
    per_order = table.current().groupBy("order_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return per_order.join(orders, "order_id").select(
        "order_id", "status", "first_status", "versions", "changed", "fact_rows").orderBy("order_id")


def order_statuses(orders: DataFrame) -> DataFrame:
    """Per order its latest and first status, the number of its versions and
    whether any two differ in status (null equals null), from one shuffle."""
    rows = distinct_source_rows(orders.select("order_id", "status", "extracted_at", "row_no").repartition("order_id"))
    status, place = F.struct("status"), F.struct("extracted_at", "row_no")
    return rows.groupBy("order_id").agg(
        F.max_by(status, place).alias("_latest"), F.min_by(status, place).alias("_first"),
        F.count(F.lit(1)).alias("versions"), (F.min(status) != F.max(status)).alias("changed")) \
        .select("order_id", F.col("_latest.status").alias("status"), F.col("_first.status").alias("first_status"),
                "versions", "changed")


def fact_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply later order status changes to the orders already in the fact."""
    return status_merge(Star.load(spark, folder), fresh_run_folder(spark, "status-merge"))


# -- incremental fact load -----------------------------------------------------------------------

INCREMENTAL_COLUMNS = ["row_no", "order_id", "order_item_id", "date_id", "customer_id", "product_id",
                       "channel_id", "quantity", "unit_cost", "net_revenue", "gross_margin", "status"]


class ChangeLog:
    """An append-only table of keyed changes whose current state is each key's
    latest change.

    ``append(rows, touched)`` records ``rows`` as the new state of their keys
    and a tombstone for every key in ``touched`` that ``rows`` lacks. Nothing
    is rewritten or removed; a replayed append records the same state again,
    which leaves the current state unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def append(self, rows: DataFrame, touched: DataFrame | None = None) -> None:
        old = self._read()
        seq = 1 if old is None else (old.agg(F.max("change_seq")).first()[0] or 0) + 1
        out = rows.withColumn("deleted", F.lit(False))
        if touched is not None:
            gone = touched.select(self.key).distinct().join(rows.select(self.key), self.key, "left_anti")
            stones = gone.select(self.key, *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                             for c in rows.columns if c != self.key])
            out = out.unionByName(stones.withColumn("deleted", F.lit(True)))
        out.withColumn("change_seq", F.lit(seq)).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame | None:
        """Each key's latest change, tombstones dropped."""
        changes = self._read()
        if changes is None:
            return None
        state = F.struct(*[c for c in changes.columns if c not in (self.key, "change_seq")])
        return changes.groupBy(self.key).agg(F.max_by(state, "change_seq").alias("_state")) \
            .select(self.key, "_state.*").where(~F.col("deleted")).drop("deleted")


class IncrementalLoader:
    """The sales fact of a warehouse kept up to date batch by batch (see
    :mod:`tillstar.plans.upkeep`), for jobs that only follow the fact.

    A line whose order has not arrived yields no fact row yet and enters when
    the order does. Applying every pending extract at once gives the same
    state as applying each ``extracted_at`` separately, because all merges are
    last-row-wins on ``(extracted_at, row_no)``."""

    def __init__(self, spark: SparkSession, root: str):
        self.warehouse = GrowingWarehouse(spark, root)

    def apply(self, extracts: Extracts, upto: dt.datetime | None = None) -> bool:
        """Apply rows after the recorded progress up to ``upto`` (inclusive;
        everything when None). Returns False when there was nothing new."""
        return self.warehouse.apply(extracts, None if upto is None else upto + dt.timedelta(microseconds=1))

    def apply_rows(self, batch: Extracts) -> DataFrame:
        """Merge one batch of raw rows. Returns the sale dates (``date_id``)
        whose fact rows changed, before or after."""
        before = self.warehouse.version()
        after = self.warehouse.apply_rows(batch)
        return stored(self.warehouse.changed_dates(before, after), "changed-dates")

    def fact(self) -> DataFrame | None:
        """The current fact with the source position of each line."""
        version = self.warehouse.version()
        return self.warehouse.sales(version).withColumnRenamed("sale_id", "row_no").select(*INCREMENTAL_COLUMNS) \
            if version.name else None


def batch_bounds(extracts: Extracts, batches: int) -> list[dt.datetime]:
    """Up to ``batches`` cut points, each an actual ``extracted_at`` value, so
    every batch holds whole extracts."""
    times = reduce(lambda a, b: a.unionByName(b), [
        df.select("extracted_at") for df in (extracts.products, extracts.orders, extracts.order_items)])
    qs = [i / batches for i in range(1, batches)]
    cuts = times.agg(F.percentile_approx("extracted_at", qs, 10000)).first()[0] or []
    return sorted(set(cuts))


def incremental_load(star: Star, root: str, batches: int = 4) -> DataFrame:
    """Load the extracts in ``batches`` time-ordered batches; return the final fact."""
    loader = IncrementalLoader(star.spark, root)
    for cut in batch_bounds(star.extracts, batches):
        loader.apply(star.extracts, cut)
    loader.apply(star.extracts)
    return loader.fact()


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load extracts batch by batch onto the stored warehouse; the final fact."""
    return incremental_load(Star.load(spark, folder), fresh_run_folder(spark, "incremental"))
