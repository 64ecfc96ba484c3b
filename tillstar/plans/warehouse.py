"""Warehouse refresh, publication, layout and export.

Storage layout under a warehouse root folder (any Hadoop-compatible path)::

    root/tables/<version>/<table>      one folder per table and refresh run
    root/quarantine/<version>          rows set aside, with table and reason
    root/_published                    append-only log: one row per publication

A refresh writes every table of a new version folder first and only then
appends one row naming that version to the publication log. Readers resolve
the latest published version, so they see either the previous complete set
or the new complete set, never a mix. A run stopped part-way leaves an
unpublished version folder that no reader ever resolves, and rerunning
writes a fresh version rather than appending to a partial one.

The fact is laid out partitioned by an encoded status slice and sorted by
``date_id`` within files, so status-filtered reads prune to their slice.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import schemas
from tillstar.functions.values import parse_date, parse_money
from tillstar.operators.dedup import distinct_source_rows, insert_if_absent, latest_version
from tillstar.plans import kpis, quality
from tillstar.plans.model import BROADCAST_PRODUCTS, Star, number_sales, products_to_dim
from tillstar.session import fresh_run_folder, stored
from tillstar.sources.extracts import CSV_OPTIONS, load_extracts, read_csv

log = logging.getLogger("tillstar.warehouse")

SLICE = "status_slice"
#: Declared, since a table without rows has no files to infer a schema from.
STORED_FACT = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.FACT_SALES)}, {SLICE} string"
#: Up to so many ids (some ten MB) go whole to every executor.
BROADCAST_IDS = 1_000_000
QUARANTINE = "reason string, row_no long, source_row string, table_name string"


# -- status slices ---------------------------------------------------------------

def status_slice(status) -> Column:
    """Partition value of a status, distinct for null, empty and every text.

    Hive-style paths cannot tell null from empty, so both get a reserved
    name; real values starting with ``__`` get one more ``_`` so no real value
    can collide with the reserved names."""
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s.isNull(), F.lit("__null__")).when(s == "", F.lit("__empty__"))
            .when(s.startswith("__"), F.concat(F.lit("_"), s)).otherwise(s))


def slice_of(status: str | None) -> str:
    """The partition value :func:`status_slice` gives one status text."""
    if status is None:
        return "__null__"
    if status == "":
        return "__empty__"
    return "_" + status if status.startswith("__") else status


def write_fact(fact: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write the fact partitioned by status slice, sorted by ``date_id`` in files.

    Each task writes the slices of its own rows: the fact comes in ranges of
    line ids, which follow the date, and even the dominant ``completed`` slice is
    spread over all tasks. ``num_partitions`` deals the rows anew."""
    laid = fact.withColumn(SLICE, status_slice("status"))
    if num_partitions:
        laid = laid.repartitionByRange(num_partitions, SLICE, "date_id", "sale_id")
    (laid.sortWithinPartitions(SLICE, "date_id", "sale_id")
     .write.mode("errorifexists").option("compression", "zstd").partitionBy(SLICE).parquet(path))


def read_fact(spark: SparkSession, path: str, status: str | None = None, any_status: bool = True) -> DataFrame:
    """Read a fact written by :func:`write_fact`; with ``any_status=False`` only
    the slice of ``status`` is read (partition pruning)."""
    df = spark.read.schema(STORED_FACT).parquet(path)
    if not any_status:
        df = df.where(F.col(SLICE) == slice_of(status))
    return df.select(*schemas.FACT_COLUMNS)


# -- publication -------------------------------------------------------------------

def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_published"


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """All published versions under ``root``, the latest first."""
    try:
        entries = spark.read.parquet(_log_path(root))
    except AnalysisException:
        return []
    return [r.version for r in entries.orderBy(F.desc("seq"), F.desc("published_at")).select("version").collect()]


def published_version(spark: SparkSession, root: str) -> str | None:
    """The latest published version under ``root``, or None."""
    return next(iter(published_versions(spark, root)), None)


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Append one row naming ``version`` to the publication log."""
    try:
        seq = (spark.read.parquet(_log_path(root)).agg(F.max("seq")).first()[0] or 0) + 1
    except AnalysisException:
        seq = 1
    row = spark.createDataFrame([(seq, version, dt.datetime.now(dt.timezone.utc))],
                                "seq long, version string, published_at timestamp")
    row.coalesce(1).write.mode("append").parquet(_log_path(root))


def table_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/tables/{version}/{table}"


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables of the latest published version (empty dict if none)."""
    version = published_version(spark, root)
    if version is None:
        return {}
    tables = {t: spark.read.parquet(table_path(root, version, t)) for t in schemas.WAREHOUSE_TABLES
              if t != "fact_sales"}
    tables["fact_sales"] = read_fact(spark, table_path(root, version, "fact_sales"))
    return tables


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def seeded_channels(spark: SparkSession, root: str, star: Star) -> DataFrame:
    """The published channel dimension with the fixed channels inserted where
    their id is absent (existing rows are kept as they are)."""
    version = published_version(spark, root)
    if version is None:
        return star.dim_channel
    existing = spark.read.parquet(table_path(root, version, "dim_channel"))
    return insert_if_absent(existing.select(*schemas.DIM_CHANNEL_COLUMNS), star.dim_channel, "channel_id")


# -- gate ----------------------------------------------------------------------------

def gate_violations(star: Star) -> DataFrame:
    """Counts of every condition that refuses a full load; all zero to load."""
    orders = distinct_source_rows(star.extracts.orders)
    customers = distinct_source_rows(star.extracts.customers)
    products = distinct_source_rows(star.extracts.products)
    bad_line = (F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("discount").isNull())
    fks = quality.foreign_keys(star).where(F.col("column_name").isin("customer_id", "product_id"))
    frames = [
        orders.agg(F.count_if(parse_date("order_date").isNull()).alias("violations"))
        .select(F.lit("malformed order_date").alias("rule"), "violations"),
        star.fact_candidates.agg(F.count_if(bad_line).alias("violations"))
        .select(F.lit("malformed line field").alias("rule"), "violations"),
        star.dim_product.agg(F.count_if(F.col("unit_cost").isNull()).alias("violations"))
        .select(F.lit("malformed latest unit_cost").alias("rule"), "violations"),
        customers.agg(F.count_if(F.col("first_name").isNull() | F.col("last_name").isNull()).alias("violations"))
        .select(F.lit("null customer name").alias("rule"), "violations"),
        products.agg(F.count_if(F.col("product_name").isNull() | F.col("category").isNull()).alias("violations"))
        .select(F.lit("null product name or category").alias("rule"), "violations"),
        customers.agg(F.count_if(quality.outside("segment", schemas.SEGMENTS)).alias("violations"))
        .select(F.lit("segment outside allowed").alias("rule"), "violations"),
        fks.select(F.concat(F.lit("missing "), F.col("column_name")).alias("rule"), "violations"),
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- refresh ---------------------------------------------------------------------------

def _write_tables(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame],
                  stop_after: int | None = None) -> dict[str, int]:
    counts = {}
    for i, name in enumerate(schemas.WAREHOUSE_TABLES):
        if stop_after is not None and i >= stop_after:
            raise RefreshStopped(f"stopped after writing {stop_after} table(s)")
        path = table_path(root, version, name)
        if name == "fact_sales":
            write_fact(tables[name], path)
            counts[name] = read_fact(spark, path).count()
        else:
            tables[name].write.mode("errorifexists").parquet(path)
            counts[name] = spark.read.parquet(path).count()
        log.info("wrote %s: %d rows", name, counts[name])
    return counts


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped before publishing (used to test restarts)."""


def full_refresh(star: Star, root: str, stop_after: int | None = None) -> DataFrame:
    """Build the star, gate it on the quality checks, and publish all five
    tables together, or write nothing when any check fails.

    Returns (table_name, rows, loaded)."""
    spark = star.spark
    star = star.pinned()
    audit = quality.row_counts(star)
    for r in audit.collect():
        log.info("stage %s %s: %d rows", r.stage, r.table_name, r.rows)
    refused = [r for r in gate_violations(star).collect() if r.violations]
    if refused:
        log.warning("load refused: %s", ", ".join(f"{r.rule}={r.violations}" for r in refused))
        return spark.createDataFrame([(t, 0, False) for t in schemas.WAREHOUSE_TABLES],
                                     "table_name string, rows long, loaded boolean")
    tables = {"dim_date": star.dim_date, "dim_customer": star.dim_customer, "dim_product": star.dim_product,
              "dim_channel": seeded_channels(spark, root, star), "fact_sales": star.fact_sales}
    version = uuid.uuid4().hex
    counts = _write_tables(spark, root, version, tables, stop_after)
    publish(spark, root, version)
    return spark.createDataFrame([(t, counts[t], True) for t in schemas.WAREHOUSE_TABLES],
                                 "table_name string, rows long, loaded boolean")


def source_row(columns: list[str]) -> Column:
    """The whole source row as JSON, nulls included."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("source_row")


def held_customers_of(lines: DataFrame, good_customers: DataFrame) -> DataFrame:
    """Customers that ``lines`` name (as ``order_customer_id``) but that are not
    among the good ones, marked ``_customer_held``.

    Only ids are compared, so the lines need not be shuffled to meet every
    customer: the few that are held back go whole to every executor."""
    good = good_customers.select(F.col("customer_id").alias("order_customer_id"))
    held = stored(lines.where("well_formed").select("order_customer_id").distinct()
                  .join(good, "order_customer_id", "left_anti"), "held-customers")
    marked = held.withColumn("_customer_held", F.lit(True))
    return F.broadcast(marked) if held.count() <= BROADCAST_IDS else marked


def quarantine_split(star: Star) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five tables with bad rows held back, and the held-back rows.

    Held back: latest customer versions with a null name or a segment outside
    the allowed set; latest product versions with a null name or category or a
    malformed cost; lines with malformed values or no order; and lines whose
    customer or product is held back or absent."""
    spark = star.spark
    customers = star.dim_customer
    bad_customer = (F.col("first_name").isNull() | F.col("last_name").isNull()
                    | quality.outside("segment", schemas.SEGMENTS))
    products = star.latest_products
    dim_products = products_to_dim(products)
    bad_product = (F.col("product_name").isNull() | F.col("category").isNull() | F.col("unit_cost").isNull())
    good_customers = customers.where(~bad_customer)
    good_products = dim_products.where(~bad_product)

    lines = star.order_lines
    lines = lines.join(held_customers_of(lines, good_customers), "order_customer_id", "left")
    lines = star.with_products(lines, good_products.select("product_id", F.lit(True).alias("_product_ok")))
    lines = lines.withColumn("reason", F.when(~F.col("has_order"), "order missing")
                             .when(~F.col("well_formed"), "malformed value")
                             .when(F.col("_customer_held"), "customer held back or absent")
                             .when(F.col("_product_ok").isNull(), "product held back or absent"))
    fact = number_sales(star.sales_of(lines.where("reason is null")))

    items = star.extracts.order_items
    unplaced = distinct_source_rows(items.where("order_id is null")).withColumn("reason", F.lit("order missing"))
    left_out = lines.where("reason is not null").withColumnRenamed("line_extracted_at", "extracted_at") \
        .withColumns({c: F.col(f"as_read.{c}") for c in ("quantity", "unit_price", "discount")})
    held_lines = left_out.select(*items.columns, "reason").unionByName(unplaced).select(
        F.lit("fact_sales").alias("table_name"), "reason", "row_no", source_row(items.columns))
    latest_customers = latest_version(star.extracts.customers, "customer_id")
    held_customers = latest_customers.join(customers.where(bad_customer).select("customer_id"), "customer_id") \
        .select(F.lit("dim_customer").alias("table_name"), F.lit("null name or segment outside allowed").alias("reason"),
                "row_no", source_row(latest_customers.columns))
    held_products = products.withColumn("unit_cost_typed", parse_money("unit_cost")).where(
        F.col("product_name").isNull() | F.col("category").isNull() | F.col("unit_cost_typed").isNull()
    ).select(F.lit("dim_product").alias("table_name"), F.lit("null name or category or malformed cost").alias("reason"),
             "row_no", source_row(products.columns))
    quarantine = reduce(lambda a, b: a.unionByName(b), [held_customers, held_products, held_lines])
    tables = {"dim_date": star.dim_date, "dim_customer": good_customers, "dim_product": good_products,
              "dim_channel": star.dim_channel, "fact_sales": fact}
    return tables, quarantine


def quarantine_refresh(star: Star, root: str, stop_after: int | None = None) -> DataFrame:
    """Load the good rows and set the bad ones aside with a reason.

    Returns (table_name, loaded_rows, quarantined_rows)."""
    spark = star.spark
    tables, quarantine = quarantine_split(star)
    version = uuid.uuid4().hex
    qpath = f"{root.rstrip('/')}/quarantine/{version}"
    quarantine.write.mode("errorifexists").partitionBy("table_name").parquet(qpath)
    counts = _write_tables(spark, root, version, tables, stop_after)
    publish(spark, root, version)
    held = {r.table_name: r["count"] for r in spark.read.schema(QUARANTINE).parquet(qpath).groupBy("table_name").count().collect()}
    return spark.createDataFrame([(t, counts[t], held.get(t, 0)) for t in schemas.WAREHOUSE_TABLES],
                                 "table_name string, loaded_rows long, quarantined_rows long")


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent content hash of a table."""
    cols = [F.col(c) for c in sorted(df.columns)]
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("xxhash_sum"),
                  F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("murmur_sum"))


def restart_after_stop(star: Star, root: str, uninterrupted_root: str, mode: str = "quarantine",
                       stop_after: int = 2) -> DataFrame:
    """Stop a refresh after ``stop_after`` tables, start it again, and compare
    the published warehouse with an uninterrupted run in ``uninterrupted_root``.

    Returns (table_name, rows, same_content)."""
    spark = star.spark
    run = quarantine_refresh if mode == "quarantine" else full_refresh
    try:
        run(star, root, stop_after=stop_after)
    except RefreshStopped as stopped:
        log.info("refresh stopped: %s", stopped)
    assert published_version(spark, root) is None, "a stopped refresh must not publish"
    run(star, root)
    run(star, uninterrupted_root)
    restarted, uninterrupted = read_warehouse(spark, root), read_warehouse(spark, uninterrupted_root)
    rows = []
    for name in schemas.WAREHOUSE_TABLES:
        if name not in restarted:
            rows.append((name, 0, name not in uninterrupted))
            continue
        a = table_fingerprint(restarted[name]).first()
        b = table_fingerprint(uninterrupted[name]).first()
        rows.append((name, a.rows, tuple(a) == tuple(b)))
    return spark.createDataFrame(rows, "table_name string, rows long, same_content boolean")


# -- jobs over a folder of extracts ------------------------------------------------------

def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extracts, build and check the star, and publish it, gated."""
    return full_refresh(Star.load(spark, folder), fresh_run_folder(spark, "warehouse"))


def warehouse_refresh_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh that loads good rows and quarantines bad ones with a reason."""
    return quarantine_refresh(Star.load(spark, folder), fresh_run_folder(spark, "warehouse"))


def warehouse_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped part-way and rerun equals an uninterrupted run."""
    return restart_after_stop(Star.load(spark, folder), fresh_run_folder(spark, "warehouse"),
                              fresh_run_folder(spark, "warehouse-uninterrupted"))


def view_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register the tables as views and count each view's rows through SQL."""
    names = register_views(tables)
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names)
    return spark.sql(sql)


def warehouse_view_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five warehouse tables, register them as views and report their rows."""
    star = Star.load(spark, folder)
    tables = {"dim_date": star.dim_date, "dim_customer": star.dim_customer, "dim_product": star.dim_product,
              "dim_channel": star.dim_channel, "fact_sales": star.fact_sales}
    root, version = fresh_run_folder(spark, "warehouse"), uuid.uuid4().hex
    _write_tables(spark, root, version, tables)
    publish(spark, root, version)
    return view_catalog(spark, read_warehouse(spark, root))


def fact_partitioned_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by status and read back the completed slice."""
    star = Star.load(spark, folder)
    path = fresh_run_folder(spark, "fact-layout")
    write_fact(star.fact_sales, path)
    return read_fact(spark, path, "completed", any_status=False).select(
        "sale_id", "order_id", "date_id", "customer_id", "product_id", "channel_id", "net_revenue", "status")


# -- CSV export ------------------------------------------------------------------------------

def export_csv(df: DataFrame, path: str, columns: list[str], compression: str = "none") -> None:
    """Write ``columns`` in this order as headered UTF-8 CSV into the new folder
    ``path``, as plain files or with a ``compression`` such as gzip."""
    df.select([F.col(c).cast("string").alias(c) for c in columns]) \
        .write.mode("errorifexists").options(**CSV_OPTIONS).csv(path, compression=compression)


def export_path(root: str, version: str, name: str) -> str:
    return f"{root.rstrip('/')}/exports/{version}/{name}"


def export_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Export tables as CSV, overwriting the last export under ``root`` for
    every reader at once: the files are written to a new folder, and
    ``read_export`` turns to it when all are complete."""
    spark, version = next(iter(tables.values())).sparkSession, uuid.uuid4().hex
    for name, df in tables.items():
        export_csv(df, export_path(root, version, name), df.columns)
    publish(spark, root, version)


def read_export(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """``columns`` of a table, by header name, from the latest export under ``root``."""
    version = published_version(spark, root)
    if version is None:
        raise ValueError(f"no export in {root}")
    return read_csv_text(spark, export_path(root, version, name), columns)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV as text and select ``columns`` by header name."""
    df = read_csv(spark, path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks column(s): {', '.join(missing)}")
    return df.select(*columns)


#: Groups by which two tables are compared before any of their rows are.
COMPARED_GROUPS = 4096


def compare_rows(written: DataFrame, read: DataFrame) -> tuple[int, int, int]:
    """Rows of both tables, and how many rows of ``written`` are not in ``read``
    (as multisets).

    Equal rows fall into the same group by their hash. Groups whose row count and
    sums of two hashes agree are equal, so rows are only shuffled to be compared
    in the others."""
    columns = [F.col(c) for c in written.columns]
    group = F.pmod(F.hash(*columns), F.lit(COMPARED_GROUPS))

    def digest(df: DataFrame, side: str) -> DataFrame:
        hashes = [F.xxhash64(*seed, *columns).cast("decimal(20,0)") for seed in ([], [F.lit(1)])]
        return df.select(group.alias("group"), hashes[0].alias("a"), hashes[1].alias("b")).groupBy("group").agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.struct(F.sum("a"), F.sum("b")).alias(f"{side}_sums"))

    both = digest(written, "written").join(digest(read, "read"), "group", "full_outer").collect()
    differ = [r["group"] for r in both if (r.written_rows, r.written_sums) != (r.read_rows, r.read_sums)]
    changed = written.where(group.isin(differ)).exceptAll(read.where(group.isin(differ))).count() if differ else 0
    return sum(r.written_rows or 0 for r in both), sum(r.read_rows or 0 for r in both), changed


def csv_roundtrip(star: Star, root: str) -> DataFrame:
    """Export each extract as CSV, read it back and count changed rows.

    A row is unchanged when some read-back row has the same text in every
    column (as a multiset, so re-sent copies must come back too); a null that
    comes back empty is not a change."""
    spark = star.spark
    rows = []
    export_tables(star.extracts.by_name(), root)
    for name, df in star.extracts.by_name().items():
        columns = df.columns
        back = read_export(spark, root, name, columns)
        text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns]
        rows.append((name, *compare_rows(df.select(text), back.select(text))))
    return spark.createDataFrame(rows, "source string, rows_written long, rows_read long, mismatched_rows long")


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export each extract as headered UTF-8 CSV and read it back unchanged."""
    return csv_roundtrip(Star.load(spark, folder), fresh_run_folder(spark, "csv-export"))


def load_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new warehouse from four headered CSV extracts in ``folder``, bad
    rows set aside, and return the sales fact as published."""
    root = fresh_run_folder(spark, "warehouse")
    quarantine_refresh(Star(load_extracts(spark, folder, "csv")), root)
    return read_warehouse(spark, root)["fact_sales"].select(
        "order_id", "order_item_id", "date_id", "customer_id", "product_id", "channel_id", "quantity", "unit_cost",
        "net_revenue", "gross_margin", "status")


# -- KPIs of the published warehouse ---------------------------------------------------------

class PublishedStar(Star):
    """The latest published warehouse under ``root`` as a star, so that every
    report can run on it without the extracts. Sales of one status are read
    from their slice of the fact alone."""

    stored_lines = True

    def __init__(self, spark: SparkSession, root: str):
        version = published_version(spark, root)
        if version is None:
            raise ValueError(f"no published warehouse in {root}")
        self.spark = spark
        self._fact = table_path(root, version, "fact_sales")
        for name in schemas.WAREHOUSE_TABLES:
            if name != "fact_sales":
                self.__dict__[name] = spark.read.parquet(table_path(root, version, name))
        self.__dict__["fact_sales"] = read_fact(spark, self._fact)
        self.__dict__["sales_lines"] = self._dated(self.fact_sales)
        self.__dict__["completed"] = self.sales_with_status(kpis.COMPLETED)

    @cached_property
    def _small_catalog(self) -> bool:
        return self.dim_product.count() <= BROADCAST_PRODUCTS

    @staticmethod
    def _dated(fact: DataFrame) -> DataFrame:
        return fact.withColumn("order_date", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))

    def sales_with_status(self, status: str | None) -> DataFrame:
        if status is None:
            return self.sales_lines
        return self._dated(read_fact(self.spark, self._fact, status, any_status=False))


#: The revenue column of the KPIs that do not call it ``net_revenue``.
REVENUE_COLUMNS = {"kpi_revenue_overview": "total_net_revenue", "kpi_top_customers": "lifetime_value",
                   "kpi_order_status": "gross_revenue_at_risk"}


def kpi_totals(star: Star, status: str = kpis.COMPLETED, n: int = 10) -> DataFrame:
    """Rows and total revenue of each KPI, to reconcile the reports."""
    return reduce(DataFrame.unionByName, [
        build(star, status, n).agg(F.count(F.lit(1)).alias("rows"), F.sum(
            REVENUE_COLUMNS.get(name, "net_revenue")).cast("decimal(28,4)").alias("revenue"))
        .select(F.lit(name).alias("kpi"), "rows", "revenue") for name, build in kpis.REPORTS.items()])


def kpis_from_published_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse, then answer the ten KPIs from its tables alone."""
    root = fresh_run_folder(spark, "warehouse")
    quarantine_refresh(Star.load(spark, folder), root)
    return kpi_totals(PublishedStar(spark, root))


# -- KPI report bundle -------------------------------------------------------------------------

def report_bundle(star: Star, root: str, status: str = kpis.COMPLETED, n: int = 10) -> DataFrame:
    """Write each KPI for ``status`` and top ``n`` as its own report table and
    publish the set, replacing the previous reports for every reader (see
    :func:`read_reports`). Returns (kpi, rows written)."""
    spark = star.spark
    star = star.pinned()
    version = uuid.uuid4().hex
    rows = []
    for name, build in kpis.REPORTS.items():
        path = report_path(root, version, name)
        build(star, status, n).coalesce(1).write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    publish(spark, root, version)
    return spark.createDataFrame(rows, "kpi string, rows long")


def report_path(root: str, version: str, name: str) -> str:
    return f"{root.rstrip('/')}/reports/{version}/{name}"


def read_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The latest published report tables by KPI name."""
    version = published_version(spark, root)
    if version is None:
        return {}
    return {name: spark.read.parquet(report_path(root, version, name)) for name in kpis.REPORTS}


def kpi_report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Run all ten KPIs with default status and top-n and write each report."""
    return report_bundle(Star.load(spark, folder), fresh_run_folder(spark, "reports"))
