"""Declared schemas of the source extracts and the warehouse tables.

Sources are read by column name against these declarations and never
inferred: extra columns are ignored, column order does not matter, and a
missing column stops the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Extract columns every source carries: when the extract holding the row was
# cut (UTC) and the row's position in the extract stream.
EXTRACT_COLUMNS = [("extracted_at", T.TimestampType()), ("row_no", T.LongType())]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema([
    ("customer_id", T.LongType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("email", T.StringType()),
    ("city", T.StringType()), ("segment", T.StringType()),
    ("registered_at", T.StringType()), *EXTRACT_COLUMNS])

PRODUCTS = _schema([
    ("product_id", T.LongType()), ("product_name", T.StringType()),
    ("category", T.StringType()), ("unit_price", T.StringType()),
    ("unit_cost", T.StringType()), ("supplier", T.StringType()), *EXTRACT_COLUMNS])

ORDERS = _schema([
    ("order_id", T.LongType()), ("customer_id", T.LongType()),
    ("order_date", T.StringType()), ("status", T.StringType()),
    ("channel", T.StringType()), ("payment_method", T.StringType()), *EXTRACT_COLUMNS])

ORDER_LINES = _schema([
    ("order_item_id", T.LongType()), ("order_id", T.LongType()),
    ("product_id", T.LongType()), ("quantity", T.StringType()),
    ("unit_price", T.StringType()), ("discount", T.StringType()), *EXTRACT_COLUMNS])

#: Declared column defaults: a line extract without a discount column reads
#: as discount 0 (the fact's column default); every other column is required.
COLUMN_DEFAULTS = {"shop_order_lines": {"discount": "0"}}

#: Extract name -> (table file stem, declared schema, key column).
SOURCES = {
    "customers": ("shop_customers", CUSTOMERS, "customer_id"),
    "products": ("shop_products", PRODUCTS, "product_id"),
    "orders": ("shop_orders", ORDERS, "order_id"),
    "order_items": ("shop_order_lines", ORDER_LINES, "order_item_id"),
}

# The channel dimension's fixed rows: (channel_id, channel_name, channel_type).
CHANNELS = [(1, "online", "digital"), (2, "mobile_app", "digital"), (3, "store", "physical")]
DEFAULT_CHANNEL_ID = 1

# Allowed values of the checked text columns.
SEGMENTS = ["Retail", "Wholesale", "Online"]
CHANNEL_TYPES = ["digital", "physical"]

DIM_DATE = _schema([
    ("date_id", T.IntegerType()), ("full_date", T.DateType()), ("day", T.IntegerType()),
    ("month", T.IntegerType()), ("month_name", T.StringType()), ("quarter", T.IntegerType()),
    ("year", T.IntegerType()), ("week_of_year", T.IntegerType()),
    ("day_of_week", T.StringType()), ("is_weekend", T.BooleanType())])

DIM_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "full_name", "email", "city", "segment"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_cost", "supplier"]
DIM_CHANNEL_COLUMNS = ["channel_id", "channel_name", "channel_type"]
FACT_SALES = _schema([
    ("sale_id", T.LongType()), ("order_id", T.LongType()), ("order_item_id", T.LongType()),
    ("date_id", T.IntegerType()), ("customer_id", T.LongType()), ("product_id", T.LongType()),
    ("channel_id", T.IntegerType()), ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(14, 4)),
    ("unit_cost", T.DecimalType(14, 4)), ("discount", T.DecimalType(5, 4)), ("gross_revenue", T.DecimalType(18, 4)),
    ("net_revenue", T.DecimalType(18, 4)), ("cogs", T.DecimalType(18, 4)), ("gross_margin", T.DecimalType(18, 4)),
    ("status", T.StringType())])
FACT_COLUMNS = FACT_SALES.names

#: Required (NOT NULL) columns of the warehouse tables.
REQUIRED = {
    "dim_customer": ["first_name", "last_name", "full_name"],
    "dim_product": ["product_name", "category", "unit_cost"],
    "fact_sales": FACT_COLUMNS,
}

WAREHOUSE_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_channel", "fact_sales"]
