"""Market-basket building blocks: item-set counting and graph components.

Counting follows Apriori: a set can only be frequent if all its subsets are,
so pairs are formed only from frequent items and triples only from frequent
pairs. The frequent pair table is small: every order with ``k`` qualifying
items contributes at most ``k*(k-1)/2`` pair occurrences and a frequent pair
needs ``threshold`` of them, so there are at most ``sum_orders C(k,2) /
threshold`` frequent pairs (mean pairs per order divided by the minimum
support fraction). Adaptive execution broadcasts it when its measured size is
small. Pair generation is an equi-join on the order id; adaptive execution splits an
unusually large basket across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import checkpoint_root


def baskets(lines: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """Distinct (basket, item) pairs; null items are not items."""
    return lines.select(basket, item).where(F.col(item).isNotNull()).distinct()


def item_counts(b: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    return b.groupBy(item).agg(F.count(F.lit(1)).alias("orders"))


def pair_occurrences(b: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """(basket, a, b) for every pair of items a < b in a basket."""
    left = b.select(basket, F.col(item).alias("a"))
    right = b.select(basket, F.col(item).alias("b"))
    return left.join(right, basket).where(F.col("a") < F.col("b"))


def frequent_pairs(b: DataFrame, threshold: float, basket: str = "order_id",
                   item: str = "product_id") -> tuple[DataFrame, DataFrame]:
    """Frequent items and frequent pairs (a < b) with at least ``threshold``
    baskets each."""
    items = item_counts(b, basket, item).where(F.col("orders") >= F.lit(threshold))
    kept = b.join(items.select(item), item, "left_semi")
    pairs = pair_occurrences(kept, basket, item).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")) \
        .where(F.col("orders") >= F.lit(threshold))
    return items, pairs


def frequent_triples(b: DataFrame, pairs: DataFrame, threshold: float, basket: str = "order_id",
                     item: str = "product_id") -> DataFrame:
    """Frequent triples (a < b < c) whose three sub-pairs are all frequent.

    The frequent pairs are materialised once (reliable checkpoint)."""
    checkpoint_root(b.sparkSession)
    frequent = pairs.select("a", "b").checkpoint(eager=True)
    occ = pair_occurrences(b.join(frequent.select(F.col("a").alias(item)).unionByName(
        frequent.select(F.col("b").alias(item))).distinct(), item, "left_semi"), basket, item) \
        .join(frequent, ["a", "b"], "left_semi")
    ab = occ.select(basket, "a", "b")
    ac = occ.select(basket, "a", F.col("b").alias("c"))
    cand = ab.join(ac, [basket, "a"]).where(F.col("b") < F.col("c"))
    closing = frequent.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return cand.join(closing, ["b", "c"], "left_semi").groupBy("a", "b", "c") \
        .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= F.lit(threshold))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    Min-label propagation over an undirected edge list (src, dst) with
    pointer jumping: each round every node takes the smallest label among
    itself and its neighbours, then the label of its label. A label is
    always a node of the same component, so the result is exact; jumping
    makes long chains converge in a logarithmic number of rounds. The loop
    runs until no label changes. The edges are checkpointed once and the
    labels every round, so no round repeats earlier work; nodes without
    edges take no part."""
    checkpoint_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where("src <> dst").distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("id")).agg(F.least(F.min("dst"), F.col("src")).alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("id", "dst"), "dst") \
            .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("offer"))
        stepped = labels.join(offers, "id").select("id", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        via = stepped.select(F.col("id").alias("label"), F.col("label").alias("via"))
        labels = stepped.join(via, "label").select("id", "old", F.least("label", "via").alias("label")).checkpoint()
        if labels.where("label <> old").isEmpty():
            break
        labels = labels.select("id", "label")
    return nodes.select(F.col(node).alias("id")).distinct().join(labels.select("id", "label"), "id", "left") \
        .select(F.col("id").alias(node), F.coalesce("label", "id").alias("component_id"))
