"""Market-basket analyses over completed orders.

A basket is a completed order (status exactly ``completed``, with fact rows)
taken as its set of distinct product ids.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import rounded_ratio
from tillstar.operators import baskets as ops
from tillstar.plans.model import Star
from tillstar.session import stored


def completed_baskets(star: Star) -> tuple[DataFrame, DataFrame]:
    """The baskets, and the ids of all completed orders: one without any known
    item still counts as an order. Both read one stored copy."""
    held = stored(star.completed.select("order_id", "product_id").distinct(), "baskets")
    return ops.baskets(held), held.select("order_id").distinct()


def copurchase_pairs(star: Star, min_orders: int = 5) -> DataFrame:
    """Pairs of products in at least ``min_orders`` completed orders."""
    b, orders = completed_baskets(star)
    n = orders.count()
    _items, pairs = ops.frequent_pairs(b, min_orders)
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders",
                        rounded_ratio("orders", F.lit(n), 100, 4, "decimal(12,4)").alias("support_pct")) \
        .orderBy(F.desc("orders"), "product_a", "product_b")


def product_copurchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought together in at least five completed orders."""
    return copurchase_pairs(Star.load(spark, folder))


def frequent_sets(star: Star, min_support: float = 0.001) -> DataFrame:
    """Every set of 1 to 3 products in at least ``min_support`` of the orders."""
    b, orders = completed_baskets(star)
    n = orders.count()
    threshold = min_support * n
    items, pairs = ops.frequent_pairs(b, threshold)
    triples = ops.frequent_triples(b, pairs, threshold)
    ones = items.select(F.array(F.col("product_id")).alias("items"), F.lit(1).alias("size"), "orders")
    twos = pairs.select(F.array("a", "b").alias("items"), F.lit(2).alias("size"), "orders")
    threes = triples.select(F.array("a", "b", "c").alias("items"), F.lit(3).alias("size"), "orders")
    return ones.unionByName(twos).unionByName(threes).orderBy("size", F.desc("orders"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three products in at least 0.1% of completed orders."""
    return frequent_sets(Star.load(spark, folder))


def association_rules(star: Star, min_orders: int = 5, min_confidence: float = 0.05) -> DataFrame:
    """Rules a -> b with confidence both/orders(a) and lift confidence/(orders(b)/N)."""
    b, orders = completed_baskets(star)
    n = orders.count()
    _items, pairs = ops.frequent_pairs(b, min_orders)
    counts = ops.item_counts(b)
    both_ways = pairs.select("a", "b", F.col("orders").alias("both")).unionByName(
        pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("orders").alias("both")))
    ca = counts.select(F.col("product_id").alias("a"), F.col("orders").alias("orders_a"))
    cb = counts.select(F.col("product_id").alias("b"), F.col("orders").alias("orders_b"))
    rules = both_ways.join(ca, "a").join(cb, "b")
    confidence = F.col("both").cast("double") / F.col("orders_a")
    lift = confidence / (F.col("orders_b").cast("double") / F.lit(float(n)))
    return rules.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "both",
                        confidence.alias("confidence"), lift.alias("lift")) \
        .where(F.col("confidence") >= F.lit(min_confidence)).orderBy(F.desc("lift"), "antecedent", "consequent")


def product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Product association rules with confidence and lift."""
    return association_rules(Star.load(spark, folder))


def copurchase_components(star: Star, min_orders: int = 20) -> DataFrame:
    """Products grouped by links of at least ``min_orders`` shared completed orders."""
    b, _orders = completed_baskets(star)
    _items, pairs = ops.frequent_pairs(b, min_orders)
    nodes = b.select("product_id").distinct()
    labels = ops.connected_components(nodes, pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")),
                                      node="product_id")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size") \
        .orderBy("product_id")


def product_copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the co-purchase graph (links of 20+ orders)."""
    return copurchase_components(Star.load(spark, folder))


