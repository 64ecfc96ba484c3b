import datetime as dt
import os

from pyspark.sql import functions as F

from tests.sql_compare import assert_matches, normalized
from tillstar import schemas
from tillstar.plans import merge_sql
from tillstar.plans.model import Star
from tillstar.streaming import jobs

T = dt.datetime(2025, 1, 1)


def split_by_time(spark, src, dst, parts=4):
    """Write each extract as several files in extract-time order, so a stream
    sees them arrive in micro-batches."""
    for _name, (stem, _schema, _key) in schemas.SOURCES.items():
        df = spark.read.parquet(os.path.join(src, stem + ".parquet"))
        ranked = df.withColumn("_part", F.ntile(parts).over(
            __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("extracted_at", "row_no")))
        for p in range(1, parts + 1):
            ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
                os.path.join(dst, stem, f"part{p:03d}"))
    return dst


def test_stream_fact_matches_sql(spark, odd):
    assert_matches(jobs.stream_fact_sales(spark, odd), odd, merge_sql.STREAM_FACT_SALES_SQL)


def test_stream_daily_over_batches(spark, odd, scratch):
    folder = split_by_time(spark, odd, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "out")
    jobs.start_fact_stream(spark, folder, root, daily=True, max_files=1)
    daily = jobs.TableStore(spark, os.path.join(root, "daily")).read("daily")
    assert_matches(daily.select("full_date", "lines", "orders", "net_revenue"), odd,
                   merge_sql.STREAM_DAILY_COMPLETED_REVENUE_SQL)


def test_stream_latest_status_over_batches(spark, odd, scratch):
    folder = split_by_time(spark, odd, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "out")
    jobs.start_latest_status_stream(spark, folder, root, max_files=1)
    status = jobs.status_store(spark, root).version().read("order_status")
    assert_matches(status, odd, merge_sql.STREAM_LATEST_ORDER_STATUS_SQL)


def test_stream_lag_monitor_matches_sql(spark, odd):
    assert_matches(jobs.stream_extract_lag_monitor(spark, odd), odd, merge_sql.STREAM_EXTRACT_LAG_MONITOR_SQL)


def test_status_table_reads_only_its_buckets(spark, scratch):
    store = jobs.status_store(spark, scratch, span=10)

    def rows(*data):
        return spark.createDataFrame([(o, T + dt.timedelta(days=d), n, s, "online", 7) for o, d, n, s in data],
                                     "order_id long, extracted_at timestamp, row_no long, status string, channel string, "
                                     "customer_id long")

    first = jobs.merge_order_rows(store, rows((1, 0, 1, "pending"), (25, 3, 4, "returned"), (25, 3, 4, "returned")))
    second = jobs.merge_order_rows(store, rows((25, 0, 2, "completed"), (25, 3, 4, "returned"), (None, 0, 9, "pending")))
    assert first.folders["order_status", 0] == second.folders["order_status", 0]
    assert first.folders["order_status", 2] != second.folders["order_status", 2]
    got = {(r.order_id, r.status, r.versions) for r in store.version().read("order_status").collect()}
    assert got == {(1, "pending", 1), (25, "returned", 2)}
    assert len([f for f in second.read("order_status").inputFiles() if first.name in f]) == 1


def test_orphan_alerts_over_batches(spark, odd, scratch):
    folder = split_by_time(spark, odd, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "out")
    jobs.start_orphan_alert_stream(spark, folder, root, max_files=1)
    alerts = jobs.due_alerts(jobs.orphan_store(spark, root).version(), None)
    assert_matches(alerts, odd, merge_sql.STREAM_ORPHAN_LINE_ALERTS_SQL)


def test_a_line_alerts_when_its_wait_is_over(spark, scratch):
    """Line 1 waits for ever, line 2 for five days, line 3 for nine; line 4 has its order from before."""
    store, raised = jobs.orphan_store(spark, scratch), []

    def day(number, orders=(), lines=()):
        at = T + dt.timedelta(days=number)
        jobs.merge_arrivals(
            store, spark.createDataFrame([(o, at) for o in orders], "order_id long, extracted_at timestamp"),
            spark.createDataFrame([(n, 10 * n, o, at) for n, o in lines],
                                  "row_no long, order_item_id long, order_id long, extracted_at timestamp"),
            lambda alerts: raised.append(sorted(r.row_no for r in alerts.collect())))
        return {r.row_no: r.waited_hours for r in jobs.current_alerts(spark, scratch).collect()}

    assert jobs.current_alerts(spark, scratch).count() == 0
    assert day(0, [104], [(1, 101), (2, 102), (3, 103), (4, 104), (5, None)]) == {}
    assert day(5, [102]) == {}
    assert day(7, [900]) == {}
    assert day(8, [900]) == {1: None, 3: None}
    assert day(9, [103]) == {1: None, 3: 9 * 24}
    assert day(9, [103]) == {1: None, 3: 9 * 24}
    assert raised == [[], [], [], [1, 3], [], []]
    assert store.version().read("open_lines").count() == 2


def test_streamed_lines_without_a_discount_column_have_none(spark, odd, scratch):
    for stem, _schema, _key in schemas.SOURCES.values():
        rows = spark.read.parquet(os.path.join(odd, stem + ".parquet"))
        rows.drop("discount").write.parquet(os.path.join(scratch, stem + ".parquet"))
    streamed = jobs.stream_fact_sales(spark, scratch)
    built = Star.load(spark, scratch).sales_lines
    assert built.count() > 0
    columns = ["row_no", "order_id", "net_revenue", "status"]
    assert normalized(streamed.select(*columns).collect()) == normalized(built.select(*columns).collect())


def test_restart_resumes_without_doubling(spark, odd, scratch):
    folder = split_by_time(spark, odd, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "out")
    jobs.start_fact_stream(spark, folder, root, max_files=1, trigger={"availableNow": True})
    first = jobs.IncrementalLoader(spark, os.path.join(root, "state")).fact().count()
    jobs.start_fact_stream(spark, folder, root, max_files=1)
    again = jobs.IncrementalLoader(spark, os.path.join(root, "state")).fact()
    assert again.count() == first
    assert_matches(again.select("row_no", "order_id", "order_item_id", "date_id", "customer_id", "product_id",
                                "channel_id", "net_revenue", "status"), odd, merge_sql.STREAM_FACT_SALES_SQL)
