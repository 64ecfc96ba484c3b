"""Reference SQL (DuckDB dialect) for the sales analyses, used by the tests."""

from __future__ import annotations

from tillstar.plans.model_sql import dec_sql, latest_sql, ratio_sql, with_star

D28 = "DECIMAL(28,4)"

MONTHLY_REVENUE_BY_CATEGORY_SQL = with_star(f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month, p.category,
       count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.net_revenue) AS {D28}) AS net_revenue, CAST(sum(f.gross_margin) AS {D28}) AS gross_margin
FROM completed f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2, 3""")

REVENUE_ROLLUP_CALENDAR_SQL = with_star(f"""
c AS (SELECT CAST(year(order_date) AS INTEGER) AS y, CAST(quarter(order_date) AS INTEGER) AS q,
             CAST(month(order_date) AS INTEGER) AS m, order_id, net_revenue FROM completed)
SELECT 'month' AS level, y AS year, q AS quarter, m AS month, count(DISTINCT order_id) AS orders,
       CAST(sum(net_revenue) AS {D28}) AS net_revenue FROM c GROUP BY y, q, m
UNION ALL
SELECT 'quarter', y, q, NULL, count(DISTINCT order_id), CAST(sum(net_revenue) AS {D28}) FROM c GROUP BY y, q
UNION ALL
SELECT 'year', y, NULL, NULL, count(DISTINCT order_id), CAST(sum(net_revenue) AS {D28}) FROM c GROUP BY y
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(DISTINCT order_id), CAST(sum(net_revenue) AS {D28}) FROM c""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_star(f"""
per AS (SELECT p.category, f.product_id, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
               CAST(sum(f.net_revenue) AS {D28}) AS net_revenue
        FROM completed f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC, product_id)
                          AS INTEGER) AS rank FROM per)
SELECT category, rank, product_id, product_name, units_sold, net_revenue FROM ranked WHERE rank <= 3""")

RUNNING_REVENUE_YTD_SQL = with_star(f"""
daily AS (SELECT order_date AS full_date, CAST(sum(net_revenue) AS {D28}) AS net_revenue
          FROM completed GROUP BY 1)
SELECT full_date, net_revenue,
       CAST(sum(net_revenue) OVER (PARTITION BY year(full_date) ORDER BY full_date) AS {D28}) AS ytd_net_revenue
FROM daily""")

DAILY_REVENUE_MOVING_AVERAGE_SQL = with_star(f"""
daily AS (SELECT order_date AS d, sum(net_revenue) AS net FROM completed GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
filled AS (SELECT days.d, coalesce(daily.net, 0) AS net FROM days LEFT JOIN daily ON days.d = daily.d)
SELECT d AS full_date, CAST(net AS {D28}) AS net_revenue,
       {ratio_sql('sum(net) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', '7', 1, 4, D28)} AS avg_7d
FROM filled""")

ISO_WEEK_REVENUE_SQL = with_star(f"""
SELECT CAST(isoyear(order_date) AS INTEGER) AS iso_year, CAST(weekofyear(order_date) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       count(DISTINCT order_id) AS orders, CAST(sum(net_revenue) AS {D28}) AS net_revenue
FROM completed GROUP BY 1, 2, 3""")

MONTH_OVER_MONTH_GROWTH_SQL = with_star(f"""
m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             CAST(sum(net_revenue) AS {D28}) AS net_revenue FROM completed GROUP BY 1, 2)
SELECT a.year, a.month, a.net_revenue, b.net_revenue AS prev_month_revenue,
       {ratio_sql('a.net_revenue - b.net_revenue', 'b.net_revenue')} AS mom_growth_pct
FROM m a LEFT JOIN m b ON (b.year = a.year AND b.month = a.month - 1)
                       OR (a.month = 1 AND b.month = 12 AND b.year = a.year - 1)""")

YOY_GROWTH_BY_CATEGORY_SQL = with_star(f"""
y AS (SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year, CAST(sum(f.net_revenue) AS {D28}) AS net_revenue
      FROM completed f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2),
l AS (SELECT *, lag(net_revenue) OVER (PARTITION BY category ORDER BY year) AS prev_year_revenue FROM y)
SELECT category, year, net_revenue, prev_year_revenue,
       {ratio_sql('net_revenue - prev_year_revenue', 'prev_year_revenue')} AS yoy_growth_pct FROM l""")

DISCOUNT_BAND_IMPACT_SQL = with_star(f"""
SELECT discount, count(*) AS lines, CAST(sum(gross_revenue) AS {D28}) AS gross_revenue,
       CAST(sum(net_revenue) AS {D28}) AS net_revenue,
       CAST(sum(gross_revenue) - sum(net_revenue) AS {D28}) AS discount_given,
       {ratio_sql('sum(gross_margin)', 'sum(net_revenue)')} AS margin_pct
FROM completed GROUP BY discount""")

NEGATIVE_MARGIN_PRODUCTS_SQL = with_star(f"""
SELECT f.product_id, count(*) FILTER (WHERE gross_margin < 0) AS loss_lines,
       CAST(sum(gross_margin) FILTER (WHERE gross_margin < 0) AS {D28}) AS loss,
       count(*) AS lines, bool_or(p.product_id IS NOT NULL) AS known_product
FROM completed f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id HAVING count(*) FILTER (WHERE gross_margin < 0) > 0""")

PRODUCT_RETURN_RATE_SQL = with_star(f"""
SELECT product_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'returned') AS returned_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       {ratio_sql("count(DISTINCT order_id) FILTER (WHERE status = 'returned')", 'count(DISTINCT order_id)')}
         AS return_rate_pct
FROM fact GROUP BY product_id""")

CHANNEL_STATUS_MIX_SQL = with_star(f"""
per AS (SELECT c.channel_name, count(DISTINCT f.order_id) AS orders,
               count(DISTINCT f.order_id) FILTER (WHERE f.status = 'completed') AS completed_orders,
               count(DISTINCT f.order_id) FILTER (WHERE f.status = 'returned') AS returned_orders,
               count(DISTINCT f.order_id) FILTER (WHERE f.status = 'cancelled') AS cancelled_orders
        FROM fact f JOIN dim_channel c ON f.channel_id = c.channel_id GROUP BY 1)
SELECT *, {ratio_sql('cancelled_orders', 'orders')} AS cancel_rate_pct,
       {ratio_sql('returned_orders', 'orders')} AS return_rate_pct FROM per""")

SUPPLIER_PERFORMANCE_SQL = with_star(f"""
SELECT p.supplier, count(DISTINCT f.product_id) AS products, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.net_revenue) AS {D28}) AS net_revenue, CAST(sum(f.gross_margin) AS {D28}) AS gross_margin,
       {ratio_sql('sum(f.gross_margin)', 'sum(f.net_revenue)')} AS margin_pct
FROM completed f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1""")

BASKET_SIZE_DISTRIBUTION_SQL = with_star(f"""
o AS (SELECT order_id, count(*) AS lines, sum(net_revenue) AS revenue FROM completed GROUP BY 1)
SELECT lines, count(*) AS orders, {ratio_sql('sum(revenue)', 'count(*)', 1, 2, 'DECIMAL(20,2)')} AS avg_order_revenue
FROM o GROUP BY lines""")

ORDERS_WITHOUT_LINES_SQL = f"""
SELECT order_id, customer_id, order_date, status FROM {latest_sql('shop_orders', 'order_id')} o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.order_id = o.order_id)""".strip()

PRODUCTS_NEVER_SOLD_SQL = f"""
SELECT product_id, product_name, category, supplier FROM {latest_sql('shop_products', 'product_id')} p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.product_id = p.product_id)""".strip()

LINE_PRICE_DRIFT_SQL = with_star(f"""
lp AS (SELECT product_id, {dec_sql('unit_price', 14, 4)} AS list_price
       FROM {latest_sql('shop_products', 'product_id')}),
j AS (SELECT l.product_id, l.unit_price, lp.list_price FROM typed_lines l JOIN lp ON l.product_id = lp.product_id
      WHERE l.unit_price IS NOT NULL AND lp.list_price IS NOT NULL)
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE unit_price < list_price) AS below_list,
       count(*) FILTER (WHERE unit_price > list_price) AS above_list,
       max(CASE WHEN unit_price < list_price THEN {ratio_sql('list_price - unit_price', 'list_price')} END)
         AS max_markdown_pct
FROM j GROUP BY product_id""")

LATE_ARRIVING_LINES_SQL = with_star("""
o AS (SELECT order_id, min(extracted_at) AS first_at FROM shop_orders GROUP BY 1)
SELECT CAST(floor((epoch_us(l.extracted_at) - epoch_us(o.first_at)) / 86400000000.0) AS INTEGER) AS delay_days,
       count(*) AS lines
FROM typed_lines l JOIN o ON l.order_id = o.order_id GROUP BY 1""")

ORDER_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT order_id, status, extracted_at, row_no FROM shop_orders),
s AS (SELECT order_id, status, lag(status) OVER w AS from_status, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at, row_no))
SELECT from_status, status AS to_status, count(DISTINCT order_id) AS orders, count(*) AS transitions
FROM s WHERE n > 1 AND from_status IS DISTINCT FROM status GROUP BY 1, 2""".strip()

ORDER_TOTALS_SQL = with_star("""
SELECT order_id, count(*) AS lines,
       CAST(sum(round(unit_price * quantity * (1 - discount), 2)) AS DECIMAL(20,2)) AS order_total
FROM typed_lines
WHERE order_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL
GROUP BY order_id""")

PAYMENT_METHOD_MIX_SQL = with_star(f"""
po AS (SELECT order_id, max(status) AS status, sum(net_revenue) FILTER (WHERE status = 'completed') AS net
       FROM fact GROUP BY 1),
pm AS (SELECT order_id, payment_method FROM {latest_sql('shop_orders', 'order_id')})
SELECT payment_method, count(*) AS orders, count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       CAST(coalesce(sum(net), 0) AS {D28}) AS completed_net_revenue,
       {ratio_sql("count(*) FILTER (WHERE status = 'returned')", 'count(*)')} AS return_rate_pct
FROM po JOIN pm USING (order_id) GROUP BY 1""")

CATEGORY_LABEL_VARIANTS_SQL = with_star(f"""
pp AS (SELECT product_id, count(*) AS lines, sum(net_revenue) AS net FROM completed GROUP BY 1)
SELECT lower({'trim(p.category, ' + "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"}) AS category_key,
       list_sort(list(DISTINCT p.category)) AS spellings, count(*) AS products,
       CAST(coalesce(sum(pp.lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(pp.net), 0) AS {D28}) AS net_revenue
FROM dim_product p LEFT JOIN pp USING (product_id) GROUP BY 1""")

SUPPLIER_COST_DRIFT_SQL = f"""
WITH v AS (SELECT DISTINCT product_id, supplier, {dec_sql('unit_cost', 14, 4)} AS unit_cost, extracted_at, row_no
           FROM shop_products),
s AS (SELECT *, lag(unit_cost) OVER (PARTITION BY product_id ORDER BY extracted_at, row_no) AS from_cost,
             row_number() OVER (PARTITION BY product_id ORDER BY extracted_at, row_no) AS n FROM v),
c AS (SELECT *, {ratio_sql('unit_cost - from_cost', 'from_cost', 100, 6, 'DECIMAL(20,6)')} AS pct FROM s
      WHERE n > 1 AND from_cost IS NOT NULL AND unit_cost IS NOT NULL AND from_cost <> unit_cost)
SELECT supplier, count(DISTINCT product_id) AS products_recosted, count(*) AS cost_changes,
       count(*) FILTER (WHERE unit_cost > from_cost) AS cost_increases,
       {ratio_sql('sum(pct)', 'count(*)', 1, 2)} AS mean_change_pct
FROM c GROUP BY supplier""".strip()
