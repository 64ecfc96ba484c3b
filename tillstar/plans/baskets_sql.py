"""Reference SQL (DuckDB dialect) for the market-basket and approximate jobs.

The item sets are counted by brute force over all pairs and triples of each
order, independent of the Apriori pruning in the Spark code.
"""

from __future__ import annotations

from tillstar.plans.model_sql import ratio_sql, with_star

_BASKETS = """
b AS (SELECT DISTINCT order_id, product_id FROM completed WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM completed),
ones AS (SELECT product_id AS a, count(*) AS orders FROM b GROUP BY 1),
twos AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS orders
         FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)"""

PRODUCT_COPURCHASE_PAIRS_SQL = with_star(f"""{_BASKETS.strip()}
SELECT a AS product_a, b AS product_b, orders, {ratio_sql('orders', 'n', 100, 4, 'DECIMAL(12,4)')} AS support_pct
FROM twos, n WHERE orders >= 5""")

FREQUENT_PRODUCT_SETS_SQL = with_star(f"""{_BASKETS.strip()},
threes AS (SELECT x.product_id AS a, y.product_id AS b, z.product_id AS c, count(*) AS orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
           JOIN b z ON z.order_id = x.order_id AND y.product_id < z.product_id GROUP BY 1, 2, 3)
SELECT [a] AS items, 1 AS size, orders FROM ones, n WHERE orders >= 0.001 * n
UNION ALL SELECT [a, b], 2, orders FROM twos, n WHERE orders >= 0.001 * n
UNION ALL SELECT [a, b, c], 3, orders FROM threes, n WHERE orders >= 0.001 * n""")

PRODUCT_ASSOCIATION_RULES_SQL = with_star(f"""{_BASKETS.strip()},
both_ways AS (SELECT a, b, orders AS both FROM twos WHERE orders >= 5
              UNION ALL SELECT b, a, orders FROM twos WHERE orders >= 5)
SELECT w.a AS antecedent, w.b AS consequent, w.both, w.both / oa.orders AS confidence,
       (w.both / oa.orders) / (ob.orders / n.n) AS lift
FROM both_ways w JOIN ones oa ON oa.a = w.a JOIN ones ob ON ob.a = w.b, n
WHERE w.both / oa.orders >= 0.05""")

PRODUCT_COPURCHASE_COMPONENTS_SQL = with_star(f"""{_BASKETS.strip()},
e AS (SELECT a AS src, b AS dst FROM twos WHERE orders >= 20 UNION SELECT b, a FROM twos WHERE orders >= 20),
nodes AS (SELECT DISTINCT product_id AS id FROM b),
reach AS (SELECT * FROM (WITH RECURSIVE r(id, label) AS (
            SELECT id, id FROM nodes
            UNION SELECT e.dst, r.label FROM r JOIN e ON r.id = e.src)
          SELECT id, min(label) AS component_id FROM r GROUP BY id))
SELECT id AS product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM reach""")

APPROX_HEAVY_HITTER_PRODUCTS_SQL = with_star("""
n AS (SELECT count(*) AS n FROM completed)
SELECT product_id, CAST(count(*) AS DOUBLE) AS approx_lines, 100.0 * count(*) / max(n.n) AS share_pct
FROM completed, n GROUP BY product_id HAVING count(*) >= 0.01 * max(n.n)""")

EXACT_MONTHLY_BUYERS_SQL = with_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders FROM completed GROUP BY 1, 2""")

CATEGORY_LINE_REVENUE_SQL = with_star("""
SELECT p.category, CAST(f.net_revenue AS DOUBLE) AS v
FROM completed f JOIN dim_product p ON f.product_id = p.product_id""")

YEARLY_COMPLETED_REVENUE_SQL = with_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue
FROM completed GROUP BY 1""")
