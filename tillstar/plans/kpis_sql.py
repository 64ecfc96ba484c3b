"""Reference SQL (DuckDB dialect) for the ten KPI reports, used by the tests."""

from __future__ import annotations

from tillstar.plans.model_sql import ratio_sql, with_star

D28 = "DECIMAL(28,4)"

KPI_REVENUE_OVERVIEW_SQL = with_star(f"""
SELECT CAST(sum(gross_revenue) AS {D28}) AS total_gross_revenue,
       CAST(sum(net_revenue) AS {D28}) AS total_net_revenue,
       CAST(sum(cogs) AS {D28}) AS total_cogs,
       CAST(sum(gross_margin) AS {D28}) AS total_gross_margin,
       {ratio_sql('sum(gross_margin)', 'sum(net_revenue)')} AS margin_pct
FROM completed""")

KPI_MONTHLY_TREND_SQL = with_star(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       monthname(min(order_date)) AS month_name,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(net_revenue) AS {D28}) AS net_revenue, CAST(sum(gross_margin) AS {D28}) AS gross_margin,
       {ratio_sql('sum(net_revenue)', 'count(*)', 1)} AS avg_order_value
FROM completed GROUP BY 1, 2 ORDER BY 1, 2""")

KPI_CHANNEL_REVENUE_SQL = with_star(f"""
per AS (SELECT c.channel_name, c.channel_type, count(DISTINCT f.order_id) AS total_orders,
               CAST(sum(f.net_revenue) AS {D28}) AS net_revenue
        FROM completed f JOIN dim_channel c ON f.channel_id = c.channel_id
        GROUP BY 1, 2)
SELECT channel_name, channel_type, total_orders, net_revenue,
       {ratio_sql('net_revenue', 'sum(net_revenue) OVER ()')} AS revenue_share_pct
FROM per ORDER BY net_revenue DESC, channel_name""")

KPI_TOP_PRODUCTS_SQL = with_star(f"""
per AS (SELECT f.product_id, p.product_name, p.category, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
               CAST(sum(f.net_revenue) AS {D28}) AS net_revenue,
               CAST(sum(f.gross_margin) AS {D28}) AS gross_margin
        FROM completed f JOIN dim_product p ON f.product_id = p.product_id
        GROUP BY 1, 2, 3)
SELECT product_name, category, units_sold, net_revenue, gross_margin,
       {ratio_sql('gross_margin', 'net_revenue')} AS margin_pct
FROM per ORDER BY net_revenue DESC, product_id LIMIT 10""")

KPI_CATEGORY_REVENUE_SQL = with_star(f"""
SELECT p.category, count(DISTINCT f.order_id) AS total_orders, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.net_revenue) AS {D28}) AS net_revenue, CAST(sum(f.gross_margin) AS {D28}) AS gross_margin,
       {ratio_sql('sum(f.gross_margin)', 'sum(f.net_revenue)')} AS margin_pct
FROM completed f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1 ORDER BY net_revenue DESC""")

KPI_SEGMENT_PERFORMANCE_SQL = with_star(f"""
SELECT c.segment, count(DISTINCT c.customer_id) AS total_customers, count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.net_revenue) AS {D28}) AS net_revenue,
       {ratio_sql('sum(f.net_revenue)', 'count(DISTINCT c.customer_id)', 1, 2, 'DECIMAL(20,2)')}
         AS revenue_per_customer
FROM completed f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1 ORDER BY net_revenue DESC""")

KPI_TOP_CUSTOMERS_SQL = with_star(f"""
SELECT c.customer_id, c.full_name, c.city, c.segment, count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.net_revenue) AS {D28}) AS lifetime_value,
       min(d.full_date) AS first_purchase, max(d.full_date) AS last_purchase
FROM completed f JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2, 3, 4 ORDER BY lifetime_value DESC, customer_id LIMIT 10""")

KPI_ORDER_STATUS_SQL = with_star(f"""
per AS (SELECT status, count(DISTINCT order_id) AS total_orders,
               CAST(sum(gross_revenue) AS {D28}) AS gross_revenue_at_risk
        FROM fact GROUP BY 1)
SELECT status, total_orders, {ratio_sql('total_orders', 'sum(total_orders) OVER ()')} AS pct_of_orders,
       gross_revenue_at_risk
FROM per ORDER BY total_orders DESC, status""")

KPI_WEEKEND_SPLIT_SQL = with_star(f"""
SELECT CASE WHEN d.is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(DISTINCT f.order_id) AS total_orders, CAST(sum(f.net_revenue) AS {D28}) AS net_revenue,
       {ratio_sql('sum(f.net_revenue)', 'count(*)', 1)} AS avg_item_revenue
FROM completed f JOIN dim_date d ON f.date_id = d.date_id GROUP BY 1""")

KPI_YOY_GROWTH_SQL = with_star(f"""
yearly AS (SELECT d.year, CAST(sum(f.net_revenue) AS {D28}) AS net_revenue
           FROM completed f JOIN dim_date d ON f.date_id = d.date_id GROUP BY 1),
lagged AS (SELECT year, net_revenue, lag(net_revenue) OVER (ORDER BY year) AS prev_year_revenue FROM yearly)
SELECT year, net_revenue, prev_year_revenue,
       {ratio_sql('net_revenue - prev_year_revenue', 'prev_year_revenue')} AS yoy_growth_pct
FROM lagged ORDER BY year""")
