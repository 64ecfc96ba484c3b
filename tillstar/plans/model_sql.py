"""Reference SQL (DuckDB dialect) for the star, used by the tests.

Each constant is one self-contained query over the extracts registered as
views ``shop_customers``, ``shop_products``, ``shop_orders`` and
``shop_order_lines``. The SQL states the rules independently of the Spark
code: a decimal fits its type when casting to it loses nothing, and the
latest version is found with ``row_number()`` instead of ``max_by``.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def trim_sql(x: str) -> str:
    return f"trim({x}, {_WS})"


def int_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def dec_sql(x: str, p: int, s: int) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+([.][0-9]+)?') "
            f"AND TRY_CAST({t} AS DECIMAL({p},{s})) = TRY_CAST({t} AS DECIMAL(38,12)) "
            f"THEN TRY_CAST({t} AS DECIMAL({p},{s})) END)")


def date_sql(x: str) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND year(TRY_CAST({t} AS DATE)) >= 1 THEN TRY_CAST({t} AS DATE) END)")


def ratio_sql(n: str, d: str, multiplier: int = 100, scale: int = 2, typ: str = "DECIMAL(12,2)") -> str:
    """Round ``multiplier*n/d`` half away from zero on scaled integers; null on 0."""
    k = multiplier * 10 ** scale
    nn = f"CAST(({n}) * 1000000 AS HUGEINT)"
    dd = f"CAST(({d}) * 1000000 AS HUGEINT)"
    q = f"((2 * {k} * abs({nn}) + abs({dd})) // nullif(2 * abs({dd}), 0))"
    step = f"CAST('0.{'0' * (scale - 1)}1' AS DECIMAL(18,{scale}))"
    return f"CAST(CAST(sign({nn}) * sign({dd}) * {q} AS DECIMAL(36,0)) * {step} AS {typ})"


def latest_sql(table: str, key: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY extracted_at DESC, row_no DESC) = 1)")


def ts_sql(x: str) -> str:
    """A UTC instant as a plain timestamp."""
    return f"timezone('UTC', {x})"


CHANNEL_ID_SQL = ("(CASE channel WHEN 'online' THEN 1 WHEN 'mobile_app' THEN 2 "
                  "WHEN 'store' THEN 3 ELSE 1 END)")

DIM_CUSTOMER_BODY = f"""
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, city, segment
FROM {latest_sql('shop_customers', 'customer_id')}"""

DIM_PRODUCT_BODY = f"""
SELECT product_id, product_name, category, {dec_sql('unit_cost', 14, 4)} AS unit_cost, supplier
FROM {latest_sql('shop_products', 'product_id')}"""

DIM_DATE_BODY = """
SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayname(d) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT """ + date_sql("order_date") + """ AS d FROM shop_orders) WHERE d IS NOT NULL"""

TYPED_LINES_BODY = f"""
SELECT order_item_id, order_id, product_id,
       {int_sql('quantity')} AS quantity,
       {dec_sql('unit_price', 14, 4)} AS unit_price,
       {dec_sql('discount', 5, 4)} AS discount,
       extracted_at, row_no
FROM (SELECT DISTINCT * FROM shop_order_lines)"""

#: CTEs shared by every fact-based query: dims, typed lines and the fact
#: (``fact_sales`` with ``order_date`` added for calendar grouping).
STAR_CTES = f"""
dim_customer AS ({DIM_CUSTOMER_BODY}),
dim_product AS ({DIM_PRODUCT_BODY}),
dim_date AS ({DIM_DATE_BODY}),
dim_channel AS (SELECT * FROM (VALUES (1, 'online', 'digital'), (2, 'mobile_app', 'digital'),
                (3, 'store', 'physical')) t(channel_id, channel_name, channel_type)),
typed_lines AS ({TYPED_LINES_BODY}),
orders_latest AS (SELECT order_id, customer_id, {date_sql('order_date')} AS order_date, status, channel
                  FROM {latest_sql('shop_orders', 'order_id')}),
fact_base AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount,
         l.extracted_at AS line_extracted_at, l.row_no, o.customer_id, o.order_date, o.status,
         o.channel, p.product_id IS NOT NULL AS known_product,
         CASE WHEN p.product_id IS NULL THEN CAST(0 AS DECIMAL(14,4)) ELSE p.unit_cost END AS unit_cost
  FROM typed_lines l JOIN orders_latest o ON l.order_id = o.order_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id
  WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL
    AND o.order_date IS NOT NULL AND o.customer_id IS NOT NULL
    AND (p.product_id IS NULL OR p.unit_cost IS NOT NULL)),
fact_measures AS (
  SELECT *, round(quantity * unit_price, 4) AS gross_revenue, round(quantity * unit_cost, 4) AS cogs
  FROM fact_base),
fact AS (
  SELECT row_number() OVER (ORDER BY order_item_id, line_extracted_at, row_no) AS sale_id,
         order_id, order_item_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_id,
         customer_id, product_id, {CHANNEL_ID_SQL} AS channel_id, quantity, unit_price, unit_cost,
         discount, CAST(gross_revenue AS DECIMAL(18,4)) AS gross_revenue,
         CAST(round(gross_revenue * (1 - discount), 4) AS DECIMAL(18,4)) AS net_revenue,
         CAST(cogs AS DECIMAL(18,4)) AS cogs,
         CAST(round(round(gross_revenue * (1 - discount), 4) - cogs, 4) AS DECIMAL(18,4)) AS gross_margin,
         status, order_date, channel, known_product, line_extracted_at, row_no
  FROM fact_measures),
completed AS (SELECT * FROM fact WHERE status = 'completed')"""


def with_star(select: str) -> str:
    """A full query: the star CTEs followed by ``select``'s own CTEs/select.

    ``select`` may start with further CTE definitions ending in a comma-free
    ``SELECT``; write extra CTEs as ``name AS (...), ... SELECT ...``.
    """
    body = select.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {STAR_CTES}\n{body}"
    return f"WITH {STAR_CTES},\n{body}"


DIM_CUSTOMER_SQL = DIM_CUSTOMER_BODY.strip()
DIM_PRODUCT_SQL = DIM_PRODUCT_BODY.strip()
DIM_DATE_SQL = DIM_DATE_BODY.strip()

TYPED_ORDER_LINES_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount,
       list_filter([CASE WHEN quantity IS NULL THEN 'quantity' END,
                    CASE WHEN unit_price IS NULL THEN 'unit_price' END,
                    CASE WHEN discount IS NULL THEN 'discount' END], lambda x: x IS NOT NULL) AS bad_fields,
       {ts_sql('extracted_at')} AS extracted_at, row_no
FROM ({TYPED_LINES_BODY})""".strip()

FACT_SALES_SQL = with_star("""
SELECT sale_id, order_id, order_item_id, date_id, customer_id, product_id, channel_id, quantity,
       unit_price, unit_cost, discount, gross_revenue, net_revenue, cogs, gross_margin, status
FROM fact""")

DEDUP_LAST_WINS_SQL = f"""
SELECT order_id, customer_id, order_date, status, channel, payment_method,
       {ts_sql('extracted_at')} AS extracted_at, row_no
FROM {latest_sql('shop_orders', 'order_id')}""".strip()
