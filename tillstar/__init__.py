"""tillstar: a Spark-native retail sales warehouse.

Reads the customer, product, order and order-line extracts of a shop, checks
their quality, models them as a star schema (date, customer, product and
channel dimensions around a sales fact) and answers revenue, margin, channel,
product, customer, return and growth questions with DataFrame operations that
run unchanged on a laptop or a cluster.
"""

__version__ = "0.1.0"
