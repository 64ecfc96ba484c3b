"""Reference SQL (DuckDB dialect) for warehouse jobs whose result SQL can state."""

from __future__ import annotations

from tillstar.plans.model_sql import with_star

FACT_PARTITIONED_LAYOUT_SQL = with_star("""
SELECT sale_id, order_id, date_id, customer_id, product_id, channel_id, net_revenue, status
FROM fact WHERE status = 'completed'""")

WAREHOUSE_VIEW_CATALOG_SQL = with_star("""
SELECT 'dim_date' AS view_name, count(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'fact_sales', count(*) FROM fact""")
