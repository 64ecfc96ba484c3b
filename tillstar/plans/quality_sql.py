"""Reference SQL (DuckDB dialect) for the quality checks, used by the tests."""

from __future__ import annotations

from tillstar.plans.model_sql import date_sql, dec_sql, int_sql, ts_sql, with_star

DQ_CAST_FAILURES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM shop_customers), p AS (SELECT DISTINCT * FROM shop_products),
     o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM shop_order_lines)
SELECT 'shop_customers' AS table_name, 'registered_at' AS column_name,
       count(*) FILTER (WHERE {date_sql('registered_at')} IS NULL) AS violations FROM c
UNION ALL SELECT 'shop_products', 'unit_price', count(*) FILTER (WHERE {dec_sql('unit_price', 14, 4)} IS NULL) FROM p
UNION ALL SELECT 'shop_products', 'unit_cost', count(*) FILTER (WHERE {dec_sql('unit_cost', 14, 4)} IS NULL) FROM p
UNION ALL SELECT 'shop_orders', 'order_date', count(*) FILTER (WHERE {date_sql('order_date')} IS NULL) FROM o
UNION ALL SELECT 'shop_order_lines', 'quantity', count(*) FILTER (WHERE {int_sql('quantity')} IS NULL) FROM l
UNION ALL SELECT 'shop_order_lines', 'unit_price', count(*) FILTER (WHERE {dec_sql('unit_price', 14, 4)} IS NULL) FROM l
UNION ALL SELECT 'shop_order_lines', 'discount', count(*) FILTER (WHERE {dec_sql('discount', 5, 4)} IS NULL) FROM l
""".strip()

_FACT_COLS = ["sale_id", "order_id", "order_item_id", "date_id", "customer_id", "product_id", "channel_id",
              "quantity", "unit_price", "unit_cost", "discount", "gross_revenue", "net_revenue", "cogs",
              "gross_margin", "status"]

DQ_NOT_NULL_SQL = with_star(
    "c AS (SELECT DISTINCT * FROM shop_customers), p AS (SELECT DISTINCT * FROM shop_products)\n"
    "SELECT 'dim_customer' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) "
    "AS violations FROM c\n"
    "UNION ALL SELECT 'dim_customer', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM c\n"
    "UNION ALL SELECT 'dim_customer', 'full_name', count(*) FILTER (WHERE first_name || ' ' || last_name IS NULL) "
    "FROM c\n"
    "UNION ALL SELECT 'dim_product', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM p\n"
    "UNION ALL SELECT 'dim_product', 'category', count(*) FILTER (WHERE category IS NULL) FROM p\n"
    f"UNION ALL SELECT 'dim_product', 'unit_cost', count(*) FILTER (WHERE {dec_sql('unit_cost', 14, 4)} IS NULL) "
    "FROM p\n"
    + "\n".join(f"UNION ALL SELECT 'fact_sales', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM fact"
                for c in _FACT_COLS))

DQ_ALLOWED_VALUES_SQL = """
SELECT 'dim_customer' AS table_name, 'segment' AS column_name,
       count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('Retail', 'Wholesale', 'Online')) AS violations
FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL SELECT 'dim_channel', 'channel_type', 0""".strip()

DQ_UNIQUE_KEYS_SQL = with_star("""
k AS (SELECT 'dim_date' AS t, 'date_id' AS k, CAST(date_id AS VARCHAR) AS v FROM dim_date
      UNION ALL SELECT 'dim_customer', 'customer_id', CAST(customer_id AS VARCHAR) FROM dim_customer
      UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR) FROM dim_product
      UNION ALL SELECT 'dim_channel', 'channel_id', CAST(channel_id AS VARCHAR) FROM dim_channel
      UNION ALL SELECT 'dim_channel', 'channel_name', channel_name FROM dim_channel
      UNION ALL SELECT 'fact_sales', 'sale_id', CAST(sale_id AS VARCHAR) FROM fact),
n AS (SELECT t, k, v, count(*) AS c FROM k GROUP BY 1, 2, 3),
names AS (SELECT DISTINCT t, k FROM k)
SELECT names.t AS table_name, names.k AS key_column,
       count(n.v) FILTER (WHERE n.c > 1) AS duplicate_keys,
       CAST(coalesce(sum(n.c - 1) FILTER (WHERE n.c > 1), 0) AS BIGINT) AS extra_rows
FROM names LEFT JOIN n ON names.t = n.t AND names.k = n.k GROUP BY 1, 2""")

DQ_FOREIGN_KEYS_SQL = with_star("""
SELECT 'date_id' AS column_name, count(*) FILTER (WHERE d.date_id IS NULL) AS violations,
       count(DISTINCT f.date_id) FILTER (WHERE d.date_id IS NULL) AS distinct_missing
FROM fact f LEFT JOIN dim_date d ON f.date_id = d.date_id
UNION ALL
SELECT 'customer_id', count(*) FILTER (WHERE c.customer_id IS NULL),
       count(DISTINCT f.customer_id) FILTER (WHERE c.customer_id IS NULL)
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
UNION ALL
SELECT 'product_id', count(*) FILTER (WHERE p.product_id IS NULL),
       count(DISTINCT f.product_id) FILTER (WHERE p.product_id IS NULL)
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
UNION ALL
SELECT 'channel_id', count(*) FILTER (WHERE c.channel_id IS NULL),
       count(DISTINCT f.channel_id) FILTER (WHERE c.channel_id IS NULL)
FROM fact f LEFT JOIN dim_channel c ON f.channel_id = c.channel_id""")

DQ_ORPHAN_LINES_SQL = """
SELECT DISTINCT row_no, order_item_id, order_id, product_id, quantity FROM shop_order_lines l
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)""".strip()

ETL_ROW_COUNTS_SQL = with_star("""
lines AS (SELECT DISTINCT * FROM shop_order_lines),
orphans AS (SELECT * FROM lines l WHERE order_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))
SELECT 'extract' AS stage, 'customers' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers))
       AS rows
UNION ALL SELECT 'extract', 'products', (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products))
UNION ALL SELECT 'extract', 'orders', (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'extract', 'order_items', (SELECT count(*) FROM lines)
UNION ALL SELECT 'dedup', 'customers', (SELECT count(DISTINCT customer_id) FROM shop_customers)
UNION ALL SELECT 'dedup', 'products', (SELECT count(DISTINCT product_id) FROM shop_products)
UNION ALL SELECT 'dedup', 'orders', (SELECT count(DISTINCT order_id) FROM shop_orders)
UNION ALL SELECT 'skipped_orphans', 'order_items', (SELECT count(*) FROM orphans)
UNION ALL SELECT 'skipped_malformed', 'order_items',
          (SELECT count(*) FROM lines) - (SELECT count(*) FROM orphans) - (SELECT count(*) FROM fact)
UNION ALL SELECT 'built', 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'built', 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'built', 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'built', 'dim_channel', (SELECT count(*) FROM dim_channel)
UNION ALL SELECT 'built', 'fact_sales', (SELECT count(*) FROM fact)""")

FACT_LOOKUP_DEFAULTS_SQL = with_star("""
SELECT 'default_cost_zero' AS rule, count(*) FILTER (WHERE NOT known_product) AS rows,
       CAST(sum(net_revenue) FILTER (WHERE NOT known_product) AS DECIMAL(28,4)) AS net_revenue FROM fact
UNION ALL
SELECT 'default_channel_online', count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('online', 'mobile_app', 'store')),
       CAST(sum(net_revenue) FILTER (WHERE channel IS NULL OR channel NOT IN ('online', 'mobile_app', 'store'))
            AS DECIMAL(28,4)) FROM fact
UNION ALL
SELECT 'default_discount_zero', 0, CAST(NULL AS DECIMAL(28,4))""")

SOURCE_EXTRACT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, count(*) AS rows, count(DISTINCT row_no) AS source_rows, "
    f"count(DISTINCT {key}) AS keys, {ts_sql('min(extracted_at)')} AS first_extract, "
    f"{ts_sql('max(extracted_at)')} AS last_extract FROM {table}"
    for name, table, key in [("customers", "shop_customers", "customer_id"),
                             ("products", "shop_products", "product_id"),
                             ("orders", "shop_orders", "order_id"),
                             ("order_items", "shop_order_lines", "order_item_id")])
