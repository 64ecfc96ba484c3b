"""Reference SQL (DuckDB dialect) for the customer analyses, used by the tests."""

from __future__ import annotations

from tillstar.plans.model_sql import ratio_sql, trim_sql, with_star

D28 = "DECIMAL(28,4)"

CUSTOMER_LIFETIME_VALUE_SQL = with_star(f"""
SELECT c.customer_id, c.segment, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.order_id) FILTER (WHERE f.status = 'completed') AS completed_orders,
       CAST(coalesce(sum(f.net_revenue) FILTER (WHERE f.status = 'completed'), 0) AS {D28}) AS completed_net_revenue,
       min(f.order_date) FILTER (WHERE f.status = 'completed') AS first_purchase,
       max(f.order_date) FILTER (WHERE f.status = 'completed') AS last_purchase
FROM dim_customer c LEFT JOIN fact f ON f.customer_id = c.customer_id GROUP BY 1, 2""")

CUSTOMER_COHORT_RETENTION_SQL = with_star("""
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM completed),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_star("""
a AS (SELECT DISTINCT customer_id, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS mo,
             date_trunc('month', order_date) AS m FROM completed),
f AS (SELECT customer_id, min(m) AS first_m FROM a GROUP BY 1)
SELECT y AS year, mo AS month, count(*) AS active_customers, count(*) FILTER (WHERE m = first_m) AS new_customers,
       count(*) - count(*) FILTER (WHERE m = first_m) AS returning_customers
FROM a JOIN f USING (customer_id) GROUP BY 1, 2""")

REPEAT_PURCHASE_RATE_SQL = with_star(f"""
y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, count(DISTINCT order_id) AS n
      FROM completed GROUP BY 1, 2),
t AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM completed GROUP BY 1),
r AS (SELECT year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers FROM y GROUP BY 1
      UNION ALL
      SELECT NULL, count(*), count(*) FILTER (WHERE n >= 2) FROM t)
SELECT year, buyers, repeat_buyers, {ratio_sql('repeat_buyers', 'buyers')} AS repeat_rate_pct FROM r""")

CUSTOMER_RFM_SCORES_SQL = with_star(f"""
p AS (SELECT customer_id, max(order_date) AS last_d, count(DISTINCT order_id) AS frequency,
             CAST(sum(net_revenue) AS {D28}) AS monetary FROM completed GROUP BY 1),
q AS (SELECT *, CAST(date_diff('day', last_d, max(last_d) OVER ()) AS INTEGER) AS recency_days,
             count(*) OVER () AS n FROM p),
s AS (SELECT *,
        CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
        CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
        CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
      FROM q)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s""")

REVENUE_PARETO_CUSTOMERS_SQL = with_star(f"""
p AS (SELECT customer_id, CAST(sum(net_revenue) AS {D28}) AS net_revenue FROM completed GROUP BY 1),
r AS (SELECT customer_id, row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS rank, net_revenue,
             sum(net_revenue) OVER (ORDER BY net_revenue DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(net_revenue) OVER () AS total FROM p)
SELECT customer_id, rank, net_revenue, {ratio_sql('cum', 'total')} AS cumulative_share_pct FROM r""")

CUSTOMERS_WITHOUT_PURCHASES_SQL = with_star("""
SELECT customer_id, segment, city FROM dim_customer c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.customer_id = c.customer_id)""")

DUPLICATE_CUSTOMER_EMAILS_SQL = with_star(f"""
k AS (SELECT lower({trim_sql('email')}) AS email_key, customer_id FROM dim_customer)
SELECT email_key, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY 1 HAVING count(*) >= 2""")

CITY_REVENUE_SQL = with_star(f"""
SELECT lower({trim_sql('nfc_normalize(c.city)')}) AS city_key, count(DISTINCT f.customer_id) AS customers,
       count(DISTINCT f.order_id) AS orders, CAST(sum(f.net_revenue) AS {D28}) AS net_revenue
FROM completed f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1""")

CUSTOMER_SEGMENT_MIGRATION_SQL = """
WITH v AS (SELECT DISTINCT customer_id, segment, extracted_at, row_no FROM shop_customers),
s AS (SELECT customer_id, segment, lag(segment) OVER w AS from_segment, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at, row_no))
SELECT from_segment, segment AS to_segment, count(DISTINCT customer_id) AS customers, count(*) AS changes
FROM s WHERE n > 1 AND from_segment IS DISTINCT FROM segment GROUP BY 1, 2""".strip()
