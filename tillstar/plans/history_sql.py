"""Reference SQL (DuckDB dialect) for sales seen in time, used by the tests."""

from __future__ import annotations

from tillstar.plans.model_sql import date_sql, dec_sql, ratio_sql, ts_sql, with_star

D28 = "DECIMAL(28,4)"
_STATE = "{'f': first_name, 'l': last_name, 'e': email, 'c': city, 's': segment}"

MARGIN_AT_SALE_COST_SQL = with_star(f"""
costs AS (SELECT product_id, {dec_sql('unit_cost', 14, 4)} AS cost, extracted_at, row_no,
                 CAST({ts_sql('extracted_at')} AS DATE) AS day FROM (SELECT DISTINCT * FROM shop_products)),
good AS (SELECT * FROM costs WHERE cost IS NOT NULL),
priced AS (
  SELECT f.*, coalesce(
    (SELECT arg_max(g.cost, (g.extracted_at, g.row_no)) FROM good g WHERE g.product_id = f.product_id AND g.day <= f.order_date),
    (SELECT arg_min(g.cost, (g.extracted_at, g.row_no)) FROM good g WHERE g.product_id = f.product_id), 0) AS sale_cost
  FROM completed f)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(net_revenue) AS {D28}) AS net_revenue, CAST(sum(gross_margin) AS {D28}) AS margin_latest_cost,
       CAST(sum(net_revenue - quantity * sale_cost) AS {D28}) AS margin_sale_cost,
       count_if(sale_cost <> unit_cost) AS recosted_lines
FROM priced GROUP BY 1, 2 ORDER BY 1, 2""")

CUSTOMER_HISTORY_SALES_SQL = with_star(f"""
versions AS (SELECT *, {_STATE} AS state FROM (SELECT DISTINCT * FROM shop_customers)),
marked AS (SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS opens FROM versions
           WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at, row_no)),
states AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(extracted_at) OVER w AS until FROM marked WHERE opens
           WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at, row_no)),
placed AS (SELECT f.customer_id, f.order_id, f.net_revenue, coalesce(max(s.version), 1) AS version
           FROM completed f LEFT JOIN states s ON s.customer_id = f.customer_id
             AND CAST({ts_sql('s.extracted_at')} AS DATE) <= f.order_date
           GROUP BY f.row_no, f.customer_id, f.order_id, f.net_revenue)
SELECT s.customer_id, s.version, s.first_name, s.last_name, s.email, s.city, s.segment,
       {ts_sql('s.extracted_at')} AS valid_from, {ts_sql('s.until')} AS valid_to,
       count(DISTINCT p.order_id) AS completed_orders, CAST(coalesce(sum(p.net_revenue), 0) AS {D28}) AS net_revenue
FROM states s LEFT JOIN placed p ON p.customer_id = s.customer_id AND p.version = s.version
GROUP BY ALL ORDER BY 1, 2""")

#: Each month's books are looked up on their own here: one lookup per order, line and product.
MONTH_CLOSE_RESTATEMENT_SQL = with_star(f"""
o AS (SELECT DISTINCT order_id, customer_id, {date_sql('order_date')} AS order_date, status, extracted_at, row_no FROM shop_orders),
p AS (SELECT DISTINCT product_id, {dec_sql('unit_cost', 14, 4)} AS cost, extracted_at, row_no FROM shop_products),
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM o WHERE order_date IS NOT NULL),
closes AS (SELECT month, timezone('UTC', CAST(month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)) AS at FROM months),
orders_then AS (SELECT c.month, c.at, o.* EXCLUDE (extracted_at, row_no) FROM closes c JOIN o ON o.extracted_at < c.at
                QUALIFY row_number() OVER (PARTITION BY c.month, o.order_id ORDER BY o.extracted_at DESC, o.row_no DESC) = 1),
products_then AS (SELECT c.month, p.product_id, p.cost FROM closes c JOIN p ON p.extracted_at < c.at
                  QUALIFY row_number() OVER (PARTITION BY c.month, p.product_id ORDER BY p.extracted_at DESC, p.row_no DESC) = 1),
closed AS (SELECT t.month, l.row_no, round(round(l.quantity * l.unit_price, 4) * (1 - l.discount), 4) AS net
           FROM typed_lines l JOIN orders_then t ON l.order_id = t.order_id AND l.extracted_at < t.at
           LEFT JOIN products_then q ON q.month = t.month AND q.product_id = l.product_id
           WHERE t.status = 'completed' AND t.customer_id IS NOT NULL AND date_trunc('month', t.order_date) = t.month
             AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
             AND (q.product_id IS NULL OR q.cost IS NOT NULL)),
today AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, row_no, net_revenue AS net FROM completed)
SELECT month, CAST(coalesce(sum(c.net), 0) AS {D28}) AS closed_revenue,
       CAST(coalesce(sum(n.net) FILTER (c.row_no IS NULL), 0) AS {D28}) AS added_revenue,
       CAST(coalesce(sum(c.net) FILTER (n.row_no IS NULL), 0) AS {D28}) AS removed_revenue,
       CAST(coalesce(sum(n.net), 0) AS {D28}) AS current_revenue
FROM closed c FULL JOIN today n USING (month, row_no) GROUP BY month ORDER BY month""")

REVENUE_CHANGE_DRIVERS_SQL = with_star(f"""
yearly AS (SELECT coalesce(CAST(f.product_id AS VARCHAR), 'none') AS product, p.category, CAST(year(order_date) AS INTEGER) AS year,
                  sum(quantity) AS units, sum(net_revenue) AS net
           FROM completed f LEFT JOIN dim_product p ON p.product_id = f.product_id GROUP BY ALL),
years AS (SELECT DISTINCT year FROM yearly WHERE year - 1 IN (SELECT year FROM yearly)),
products AS (SELECT DISTINCT product, category FROM yearly),
pairs AS (SELECT p.category, y.year, coalesce(a.units, 0) AS u, coalesce(a.net, 0) AS n, coalesce(b.units, 0) AS pu,
                 coalesce(b.net, 0) AS pn
          FROM products p CROSS JOIN years y LEFT JOIN yearly a ON a.product = p.product AND a.year = y.year
          LEFT JOIN yearly b ON b.product = p.product AND b.year = y.year - 1 WHERE a.year IS NOT NULL OR b.year IS NOT NULL),
carried AS (SELECT *, CASE WHEN u > 0 AND pu > 0 THEN {ratio_sql('u * pn', 'pu', 1, 4, D28)} END AS c FROM pairs)
SELECT category, year, CAST(sum(pn) AS {D28}) AS prev_year_revenue, CAST(sum(n) AS {D28}) AS net_revenue,
       CAST(coalesce(sum(c - pn), 0) AS {D28}) AS volume_effect, CAST(coalesce(sum(n - c), 0) AS {D28}) AS price_effect,
       CAST(coalesce(sum(n - pn) FILTER (c IS NULL), 0) AS {D28}) AS range_effect
FROM carried GROUP BY 1, 2""")

CUSTOMER_REACTIVATION_SQL = with_star(f"""
days AS (SELECT customer_id, order_date, sum(net_revenue) AS net FROM completed GROUP BY 1, 2),
gaps AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS reactivated_customers, CAST(sum(net) AS {D28}) AS net_revenue
FROM gaps WHERE gap > 180 GROUP BY 1, 2 ORDER BY 1, 2""")
