"""Streaming jobs over the extracts.

Each job reads the extracts as file streams, keeps its result tables on
shared storage and checkpoints its progress, so a restart resumes after the
last committed micro-batch without losing or doubling rows. Micro-batches
are applied with ``foreachBatch``: every merge is keyed and last-row-wins,
and a batch id already recorded is skipped, so a replayed batch changes
nothing.

The jobs run until the available input is consumed (``availableNow``) and
return the resulting table; a long-running deployment uses the same
``start_*`` functions with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions import calendar as cal
from tillstar.functions.money import SUM_TYPE
from tillstar.functions.values import parse_date
from tillstar.operators.dedup import distinct_source_rows, latest_version
from tillstar.plans.buckets import SPAN, BucketStore, Version
from tillstar.plans.merge import IncrementalLoader, TableStore
from tillstar.session import fresh_run_folder, stored
from tillstar.sources.extracts import Extracts, conform
from tillstar.streaming.sources import extract_stream

SOURCE = "_source"


class BatchLog:
    """Ids of micro-batches already applied to a result store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_batches"

    def done(self, batch_id: int) -> bool:
        try:
            return self.spark.read.parquet(self.path).where(F.col("batch_id") == batch_id).limit(1).count() > 0
        except AnalysisException:
            return False

    def record(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1) \
            .write.mode("append").parquet(self.path)


def tagged_union(spark: SparkSession, folder: str, names: list[str], max_files: int | None = None) -> DataFrame:
    """One stream of the named extracts' rows, tagged with their extract name."""
    streams = [extract_stream(spark, folder, n, max_files).withColumn(SOURCE, F.lit(n)) for n in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def split_batch(batch: DataFrame) -> Extracts:
    """The four extracts of one tagged micro-batch (absent ones empty)."""
    frames = {}
    for name, (_stem, schema, _key) in schemas.SOURCES.items():
        part = batch.where(F.col(SOURCE) == name)
        for field in schema.fields:
            if field.name not in part.columns:
                part = part.withColumn(field.name, F.lit(None).cast(field.dataType))
        frames[name] = conform(part, schema, name)
    return Extracts(**frames)


def _run(query_builder, checkpoint: str, trigger: dict | None = None):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})) \
        .start()
    if trigger is None or "availableNow" in trigger:
        query.awaitTermination()
    return query


# -- fact --------------------------------------------------------------------------------

def start_fact_stream(spark: SparkSession, folder: str, root: str, daily: bool = False,
                      max_files: int | None = None, trigger: dict | None = None):
    """Keep the sales fact (and optionally daily completed revenue) current
    from the order, line and product streams."""
    loader = IncrementalLoader(spark, f"{root}/state")
    log = BatchLog(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        # Each use of a micro-batch reads all of its sources; stored, each extract is read by itself.
        touched = loader.apply_rows(split_batch(stored(batch, "micro-batch")))
        if daily:
            update_daily(spark, f"{root}/daily", loader.fact(), touched)
        log.record(batch_id)

    stream = tagged_union(spark, folder, ["products", "orders", "order_items"], max_files)
    return _run(stream.writeStream.foreachBatch(apply), f"{root}/checkpoint", trigger)


def update_daily(spark: SparkSession, root: str, fact: DataFrame, touched: DataFrame) -> None:
    """Recompute completed revenue for the sale dates a batch touched."""
    store = TableStore(spark, root)
    old = store.read("daily")
    fresh = daily_completed(fact.join(touched, "date_id", "left_semi"))
    merged = fresh if old is None else old.join(
        touched.select(cal.date_from_key("date_id").alias("full_date")), "full_date", "left_anti").unionByName(fresh)
    store.commit({"daily": merged})


def daily_completed(fact: DataFrame) -> DataFrame:
    """Completed lines, orders and net revenue per sale date."""
    done = fact.where(F.col("status") == "completed")
    return done.groupBy(cal.date_from_key("date_id").alias("full_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("net_revenue").cast(SUM_TYPE).alias("net_revenue"))


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact from the order, line and product streams."""
    root = fresh_run_folder(spark, "stream-fact")
    start_fact_stream(spark, folder, root)
    return IncrementalLoader(spark, f"{root}/state").fact().select(
        "row_no", "order_id", "order_item_id", "date_id", "customer_id", "product_id", "channel_id",
        "net_revenue", "status")


def stream_daily_completed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running completed net revenue per sale date from the streams."""
    root = fresh_run_folder(spark, "stream-daily")
    start_fact_stream(spark, folder, root, daily=True)
    return TableStore(spark, f"{root}/daily").read("daily").orderBy("full_date")


# -- latest order status ----------------------------------------------------------------------

STATUS_TABLES = {
    "order_rows": ("order_id long, extracted_at timestamp, row_no long, status string, channel string, customer_id long",
                   "order_id"),
    "order_status": ("order_id long, status string, channel string, customer_id long, extracted_at timestamp, "
                     "versions long", "order_id"),
}


def status_store(spark: SparkSession, root: str, span: int = SPAN) -> BucketStore:
    """Where the status stream under ``root`` keeps ``order_status``, one row per order."""
    return BucketStore(spark, f"{root}/status", STATUS_TABLES, span)


def merge_order_rows(store: BucketStore, rows: DataFrame) -> Version:
    """Bring the statuses up to date with more order rows.

    Re-sent rows and rows older than the ones known may come at any time. Only
    the buckets of the orders named are read and written. Rows without an
    order id are left out."""
    old = store.version()
    new = old.draft()
    columns = ["order_id", "extracted_at", "row_no", "status", "channel", "customer_id"]
    rows = rows.where(F.col("order_id").isNotNull()).select(*columns)
    touched = old.buckets(rows, "order_id")
    new.replace("order_rows", touched, distinct_source_rows(old.read("order_rows", touched).unionByName(rows)))
    merged = new.read("order_rows", touched)
    versions = merged.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    new.replace("order_status", touched, latest_version(merged, "order_id").drop("row_no").join(versions, "order_id"))
    new.publish(None)
    return new


def start_latest_status_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None,
                               trigger: dict | None = None, span: int = SPAN):
    """Upsert each order's latest status into a status table per micro-batch."""
    store, log = status_store(spark, root, span), BatchLog(spark, root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        merge_order_rows(store, batch)
        log.record(batch_id)

    orders = extract_stream(spark, folder, "orders", max_files)
    return _run(orders.writeStream.foreachBatch(upsert), f"{root}/checkpoint", trigger)


def stream_latest_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's current status kept from the order stream."""
    root = fresh_run_folder(spark, "stream-status")
    start_latest_status_stream(spark, folder, root)
    return status_store(spark, root).version().read("order_status").orderBy("order_id")


# -- extract lag --------------------------------------------------------------------------------

def lag_columns(orders: DataFrame) -> DataFrame:
    """Per order row: its UTC extract day, sale date and lag in days."""
    d = parse_date("order_date")
    return orders.select(cal.utc_date("extracted_at").alias("extract_day"), d.alias("_date")) \
        .withColumn("_lag", F.datediff("extract_day", "_date"))


def lag_summary(rows: DataFrame) -> DataFrame:
    """Rows, dated rows, late rows and the largest lag per extract day."""
    dated = F.col("_date").isNotNull()
    return rows.groupBy("extract_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(dated).alias("dated_rows"),
        F.count_if(dated & (F.col("_lag") > 1)).alias("late_rows"),
        F.max(F.when(dated, F.col("_lag"))).cast("int").alias("max_lag_days"))


def start_lag_monitor_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None,
                             trigger: dict | None = None):
    """Maintain the per-extract-day lag summary from the order stream."""
    orders = extract_stream(spark, folder, "orders", max_files).dropDuplicates(["row_no"])
    summary = lag_summary(lag_columns(orders))
    store = TableStore(spark, f"{root}/lag")
    log = BatchLog(spark, root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        old = store.read("lag")
        merged = batch if old is None else old.join(batch.select("extract_day"), "extract_day", "left_anti") \
            .unionByName(batch)
        store.commit({"lag": merged})
        log.record(batch_id)

    return _run(summary.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/checkpoint", trigger)


def stream_extract_lag_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract day: order rows that arrived and how late they were."""
    root = fresh_run_folder(spark, "stream-lag")
    start_lag_monitor_stream(spark, folder, root)
    return TableStore(spark, f"{root}/lag").read("lag").orderBy("extract_day")


def extract_lag(orders: DataFrame) -> DataFrame:
    """Batch form of the lag summary over distinct order rows."""
    return lag_summary(lag_columns(distinct_source_rows(orders))).orderBy("extract_day")


# -- orphan line alerts ------------------------------------------------------------------------------

WAIT_HOURS = 7 * 24


def orphan_alerts(lines: DataFrame, first_arrivals: DataFrame, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Lines whose order had not arrived within ``wait_hours`` of the line.

    ``first_arrivals`` holds each order's earliest ``extracted_at`` as
    ``order_arrived_at``. No order row within the wait means the earliest
    arrival is later than the line plus the wait, or never."""
    j = lines.where(F.col("order_id").isNotNull()).select(
        "row_no", "order_item_id", "order_id", F.col("extracted_at").alias("line_extracted_at")) \
        .join(first_arrivals, "order_id", "left")
    waited = F.floor((F.unix_micros("order_arrived_at") - F.unix_micros("line_extracted_at"))
                     / F.lit(3_600_000_000)).cast("bigint")
    late = F.col("order_arrived_at").isNull() | (
        F.unix_micros("order_arrived_at") > F.unix_micros("line_extracted_at") + F.lit(wait_hours * 3_600_000_000))
    return j.where(late).select("row_no", "order_item_id", "order_id", "line_extracted_at", "order_arrived_at",
                                waited.alias("waited_hours"))


def first_arrival(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.min("extracted_at").alias("order_arrived_at"))


ORPHAN_TABLES = {
    "arrivals": ("order_id long, order_arrived_at timestamp", "order_id"),
    "open_lines": ("row_no long, order_item_id long, order_id long, line_extracted_at timestamp, "
                   "order_arrived_at timestamp, waited_hours long", "order_id"),
}


def orphan_store(spark: SparkSession, root: str, span: int = SPAN) -> BucketStore:
    """Where the alert stream under ``root`` keeps its open lines."""
    return BucketStore(spark, f"{root}/alerts", ORPHAN_TABLES, span)


def due_alerts(version: Version, clock: dt.datetime | None) -> DataFrame:
    """The lines that had waited too long by ``clock``; with None, as when no
    more extracts will come, every line that still waits."""
    lines = version.read("open_lines")
    return lines if clock is None else lines.where(F.col("line_extracted_at") < F.lit(clock - dt.timedelta(hours=WAIT_HOURS)))


def merge_arrivals(store: BucketStore, orders: DataFrame, lines: DataFrame,
                   notify: Callable[[DataFrame], None] | None = None) -> Version:
    """Apply order and line rows to the open lines: those whose order has not
    arrived within the wait.

    A line opens on arrival and closes for good once an order in time is known,
    so few lines are ever kept. The clock is the latest ``extracted_at`` seen;
    it turns an open line into an alert when the wait is over. ``notify`` gets
    the alerts that these rows raise, before they are published: a batch that
    stops part-way raises them again."""
    old = store.version()
    new = old.draft()
    ordered = old.buckets(orders, "order_id")
    arrived = old.read("arrivals", ordered).unionByName(first_arrival(orders.where(F.col("order_id").isNotNull())))
    new.replace("arrivals", ordered, arrived.groupBy("order_id").agg(F.min("order_arrived_at").alias("order_arrived_at")))
    touched = sorted({*ordered, *old.buckets(lines, "order_id")})
    columns = ["row_no", "order_item_id", "order_id", "extracted_at"]
    waiting = old.read("open_lines", touched).withColumnRenamed("line_extracted_at", "extracted_at").select(*columns)
    known = distinct_source_rows(waiting.unionByName(lines.select(*columns)))
    new.replace("open_lines", touched, orphan_alerts(known, new.read("arrivals", touched)))
    latest = orders.select("extracted_at").unionByName(lines.select("extracted_at")).agg(F.max("extracted_at")).first()[0]
    clock = max((t for t in (old.applied, latest) if t is not None), default=None)
    if notify and clock is not None:
        raised = due_alerts(new, clock)
        notify(raised if old.applied is None else raised.join(due_alerts(old, old.applied), "row_no", "left_anti"))
    new.publish(clock)
    return new


def start_orphan_alert_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None,
                              trigger: dict | None = None, span: int = SPAN,
                              notify: Callable[[DataFrame], None] | None = None):
    """Maintain orphan-line alerts from the order and line streams.

    See :func:`merge_arrivals`; :func:`current_alerts` reads the alerts."""
    store, log = orphan_store(spark, root, span), BatchLog(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        extracts = split_batch(batch)
        merge_arrivals(store, extracts.orders, extracts.order_items, notify)
        log.record(batch_id)

    stream = tagged_union(spark, folder, ["orders", "order_items"], max_files)
    return _run(stream.writeStream.foreachBatch(apply), f"{root}/checkpoint", trigger)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose order is missing or came late, as of the last extract seen."""
    version = orphan_store(spark, root).version()
    alerts = due_alerts(version, version.applied)
    return alerts if version.applied else alerts.limit(0)


def stream_orphan_line_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose order has not arrived within seven days, once all extracts are read."""
    root = fresh_run_folder(spark, "stream-orphans")
    start_orphan_alert_stream(spark, folder, root)
    return due_alerts(orphan_store(spark, root).version(), None).orderBy("row_no")
