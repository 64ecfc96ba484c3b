"""Small extracts built in the tests, shaped like the shop's export.

The rows are made up for the tests. The sales fixture holds an orphan line, an
unknown channel, an order without lines, a customer without orders, repeated
names, a negative margin, a year without completed sales, a leap day and both
ISO-week boundaries.
"""

from __future__ import annotations

import datetime as dt

from tillstar.sources.extracts import extracts_from_frames

T0 = dt.datetime(2024, 12, 31, 2, 0)


def _with_extract(rows, start=0):
    return [(*r, T0, (start + i + 1) * 100) for i, r in enumerate(rows)]


CUSTOMERS = [
    (1, "Ana", "Ruiz", "ana@example.com", "Bogotá", "Retail", "2020-03-01"),
    (2, "Kai", "Lund", "", "Oslo", "Wholesale", "2021-07-15"),
    (3, "Ana", "Ruiz", "ana2@example.com", "Quito", "Retail", "2021-12-31"),
    (4, "Noor", "Haddad", "noor@example.com", "Cairo", "Online", "2020-01-01"),
]
PRODUCTS = [
    (1, "Kettle", "Home", "40.00", "22.00", "S1"),
    (2, "Atlas, 2nd ed.", "Books", "19.99", "9.50", "S2"),
    (3, "Kettle", "Home", "100.00", "95.00", "S1"),
]
ORDERS = [
    (10, 1, "2022-01-01", "completed", "online", "cash"),
    (11, 2, "2022-01-03", "completed", "store", "cash"),
    (12, 1, "2023-06-15", "returned", "mobile_app", "e_wallet"),
    (13, 3, "2024-12-30", "completed", "kiosk", "cash"),
    (14, 2, "2024-12-30", "cancelled", "store", "debit_card"),
    (15, 1, "2024-02-29", "completed", "mobile_app", "e_wallet"),
    (16, 2, "2023-03-05", "completed", "online", "cash"),
]
LINES = [
    (1, 10, 1, "2", "40.00", "0"),
    (2, 10, 2, "3", "19.99", "0.05"),
    (3, 11, 3, "1", "100.00", "0.10"),
    (4, 12, 1, "1", "40.00", "0"),
    (5, 13, 2, "4", "19.99", "0.15"),
    (6, 14, 3, "2", "100.00", "0"),
    (7, 15, 1, "4", "40.00", "0.10"),
    (8, 99, 1, "1", "40.00", "0"),
]

C_SCHEMA = ("customer_id long, first_name string, last_name string, email string, city string, segment string, "
            "registered_at string, extracted_at timestamp, row_no long")
P_SCHEMA = ("product_id long, product_name string, category string, unit_price string, unit_cost string, "
            "supplier string, extracted_at timestamp, row_no long")
O_SCHEMA = ("order_id long, customer_id long, order_date string, status string, channel string, "
            "payment_method string, extracted_at timestamp, row_no long")
L_SCHEMA = ("order_item_id long, order_id long, product_id long, quantity string, unit_price string, "
            "discount string, extracted_at timestamp, row_no long")


def extracts(spark, customers=None, products=None, orders=None, lines=None):
    """Extracts from row lists (defaults: the sales fixture), numbered in order."""
    return extracts_from_frames(
        spark.createDataFrame(_with_extract(CUSTOMERS if customers is None else customers), C_SCHEMA),
        spark.createDataFrame(_with_extract(PRODUCTS if products is None else products), P_SCHEMA),
        spark.createDataFrame(_with_extract(ORDERS if orders is None else orders), O_SCHEMA),
        spark.createDataFrame(_with_extract(LINES if lines is None else lines), L_SCHEMA))
