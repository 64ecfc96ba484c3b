"""Reference SQL (DuckDB dialect) for the merge and streaming results."""

from __future__ import annotations

from tillstar.plans.model_sql import date_sql, latest_sql, ts_sql, with_star

FACT_INCREMENTAL_LOAD_SQL = with_star("""
SELECT row_no, order_id, order_item_id, date_id, customer_id, product_id, channel_id, quantity, unit_cost,
       net_revenue, gross_margin, status FROM fact""")

STREAM_FACT_SALES_SQL = with_star("""
SELECT row_no, order_id, order_item_id, date_id, customer_id, product_id, channel_id, net_revenue, status FROM fact""")

STREAM_DAILY_COMPLETED_REVENUE_SQL = with_star("""
SELECT order_date AS full_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(28,4)) AS net_revenue FROM completed GROUP BY 1""")

STREAM_LATEST_ORDER_STATUS_SQL = f"""
WITH l AS {latest_sql('shop_orders', 'order_id')},
v AS (SELECT order_id, count(DISTINCT row_no) AS versions FROM shop_orders GROUP BY 1)
SELECT order_id, status, channel, customer_id, {ts_sql('extracted_at')} AS extracted_at, versions
FROM l JOIN v USING (order_id)""".strip()

STREAM_EXTRACT_LAG_MONITOR_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS extract_day, {date_sql('order_date')} AS d FROM o)
SELECT extract_day, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d IS NOT NULL AND date_diff('day', d, extract_day) > 1) AS late_rows,
       CAST(max(date_diff('day', d, extract_day)) AS INTEGER) AS max_lag_days
FROM r GROUP BY 1""".strip()

STREAM_ORPHAN_LINE_ALERTS_SQL = f"""
WITH l AS (SELECT DISTINCT row_no, order_item_id, order_id, extracted_at FROM shop_order_lines
           WHERE order_id IS NOT NULL),
f AS (SELECT order_id, min(extracted_at) AS first_at FROM shop_orders GROUP BY 1)
SELECT l.row_no, l.order_item_id, l.order_id, {ts_sql('l.extracted_at')} AS line_extracted_at,
       {ts_sql('f.first_at')} AS order_arrived_at,
       CAST(floor((epoch_us(f.first_at) - epoch_us(l.extracted_at)) / 3600000000.0) AS BIGINT) AS waited_hours
FROM l LEFT JOIN f USING (order_id)
WHERE f.first_at IS NULL OR epoch_us(f.first_at) > epoch_us(l.extracted_at) + 168 * 3600000000""".strip()

FACT_STATUS_MERGE_SQL = with_star(f"""
v AS (SELECT DISTINCT * FROM shop_orders),
firsts AS (SELECT order_id, status AS first_status FROM v
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at, row_no) = 1),
lat AS (SELECT order_id, status FROM {latest_sql('shop_orders', 'order_id')}),
stats AS (SELECT order_id, count(*) AS versions, count(DISTINCT coalesce(status, chr(0) || 'null')) > 1 AS changed
          FROM v GROUP BY 1),
fr AS (SELECT order_id, count(*) AS fact_rows FROM fact GROUP BY 1)
SELECT fr.order_id, lat.status, firsts.first_status, stats.versions, stats.changed, fr.fact_rows
FROM fr JOIN lat USING (order_id) JOIN firsts USING (order_id) JOIN stats USING (order_id)""")

WAREHOUSE_INCREMENTAL_REFRESH_SQL = with_star("""
SELECT f.order_id, f.order_item_id, f.order_date AS full_date, c.channel_name, f.customer_id, k.city, k.segment,
       f.product_id, p.category, p.supplier, f.quantity, f.unit_cost, f.net_revenue, f.gross_margin, f.status
FROM fact f JOIN dim_channel c ON c.channel_id = f.channel_id
LEFT JOIN dim_customer k ON k.customer_id = f.customer_id LEFT JOIN dim_product p ON p.product_id = f.product_id""")
