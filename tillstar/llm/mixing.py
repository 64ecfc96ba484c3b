"""Mix sources to target weights by Sainte-Lague apportionment.

The words of each source lie end to end in seeded order and are cut into
blocks of equal size. The blocks to take are given to the sources one by one,
each to the source with the highest quotient of its target and an odd number
(1, 3, 5 ... for its first, second, third block). A source that gets more
blocks than it has repeats all of them. The rest is split over its shards in
whole blocks, and each shard takes the blocks with the smallest seeded hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import stored

#: Words of one shard. The shards of a source lie end to end; their number grows
#: with the corpus, so that no task has to sum up a whole source.
SHARD_WORDS = 4_000_000

#: Shards whose blocks one task ranks.
RANKED_SHARDS = 8


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Words to take from each source: ``share`` of all words split by weight,
    but no more than ``most`` times a source's size; what is cut off is split
    again among the others until none is above."""
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    target, free = np.zeros(len(size)), size > 0
    left = min(share, most) * size.sum()
    while free.any():
        part = left * weight / weight[free].sum()
        over = free & (part > most * size)
        if not over.any():
            target[free] = part[free]
            break
        target[over] = most * size[over]
        left -= target[over].sum()
        free &= ~over
    return target


def highest_quotients(target: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Sainte-Lague: give ``seats`` to parties by the highest quotients
    ``target / (2 * seats so far + 1)``, ties to the earlier party, none
    beyond its ``most``."""
    seats = min(seats, int(most[target > 0].sum()))
    low, high = 0.0, float(target.max(initial=0)) + 1

    def above(quotient: float) -> np.ndarray:
        """Seats whose quotients are at least ``quotient``."""
        return np.minimum(np.floor((target / quotient + 1) / 2), most).astype(np.int64)

    for _ in range(200):
        middle = (low + high) / 2
        if middle <= 0 or not low < middle < high:
            break
        low, high = (middle, high) if above(middle).sum() > seats else (low, middle)
    given = above(high)
    while given.sum() < seats:  # the last few, tied or nearly so
        given[np.argmax(np.where(given < most, target / (2 * given + 1), -1))] += 1
    return given


def _due(block: str) -> str:
    """Extra blocks that the shards before ``block`` take together, so that all
    shards take ``extra``. The product is taken in decimals, as a long is too
    short for it in a source of 10^11 words."""
    return f"((cast({block} as decimal(18, 0)) * cast(extra as decimal(18, 0)) + phase) div greatest(blocks, 1))"


def choose_blocks(shards: DataFrame, block_words: int, seed: int, tasks: int = 1) -> DataFrame:
    """Give each shard of a source its quota of extra blocks and choose them.

    Needs ``shard``, ``number`` (of the source), ``start`` and ``words`` (where
    the shard lies in its source), ``blocks``, ``extra`` and ``phase``. A block
    belongs to the shard that it begins in. Adds ``due`` (the quota),
    ``threshold`` (blocks with hashes up to it are taken; null for none) and
    ``carried``: whether the block that runs into the shard is taken. The blocks
    are ranked in ``tasks`` tasks: the few rows given do not show their number."""
    key = ["shard", "number"]
    given = shards.withColumns({"first": F.expr(f"(start + {block_words - 1}) div {block_words}"),
                                "next": F.expr(f"(start + words + {block_words - 1}) div {block_words}")}) \
        .withColumn("due", F.expr(f"{_due('next')} - {_due('first')}"))
    ranked = given.where("due > 0").repartition(tasks, *key) \
        .select(*key, "due", F.explode(F.sequence("first", F.col("next") - 1)).alias("block")) \
        .select(*key, "due", _hash(F.col("block"), seed).alias("threshold"))
    last = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("threshold"))) \
        .where("rank = due").select(*key, "threshold")
    open_block = F.when(F.col("next") > F.col("first"),
                        F.coalesce(_hash(F.col("next") - 1, seed) <= F.col("threshold"), F.lit(False)))
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return given.join(last, key, "left") \
        .withColumn("carried", F.coalesce(F.last(open_block, ignorenulls=True).over(earlier), F.lit(False)))


def _hash(block: Column, seed: int) -> Column:
    """A seeded hash that differs between all blocks of a source."""
    return F.xxhash64(F.lit(seed), F.col("number"), block)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
                block_words: int = 32, seed: int = 7) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    Needs ``doc_id``, ``text`` and ``source``. The sources in code point order,
    null last, take the ``weights`` in turn, repeating. The mix takes ``share``
    times all words, from no source more than ``most`` (at most 2) times its
    words. Returns one row per input row: ``doc_id``, ``size`` (words between
    ASCII white space), ``source_size``, ``target`` (words to take from its
    source) and ``taken`` (words the mix takes of it, repeats counted, at most
    twice its size).

    Null and blank texts have the size zero and nothing is taken of them. A
    null source is a source of its own. Reruns give the same mix."""
    if not 0 < most <= 2:
        raise ValueError("most has to be over 0 and at most 2")
    text = F.col("text").cast("string")
    sized = stored(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", text, F.lit(seed)).alias("place")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .orderBy(F.col("source").asc_nulls_last()).collect()  # one row per source of the mix
    sizes = [r["source_size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    blocks = -(-np.array(sizes, dtype=np.int64) // block_words)
    quotas = highest_quotients(targets, round(targets.sum() / block_words), np.floor(most * blocks).astype(np.int64))
    named = docs.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], float(targets[i]), i, int(blocks[i]), int(quotas[i])) for i, r in enumerate(sources)],
        "source string, source_size long, target double, number int, blocks long, quota long")
    shards = -(-sum(sizes) // SHARD_WORDS) or 1
    key = ["shard", "number"]
    sharded = sized.join(named.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int"))
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    repeats = {"extra": F.expr("quota % greatest(blocks, 1)"),
               "phase": F.pmod(F.xxhash64("number", F.lit(seed)), F.greatest("blocks", F.lit(1)))}
    shares = stored(sharded.groupBy(*key, "blocks", "quota").agg(F.sum("size").alias("words"))
                    .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).withColumns(repeats), "shard-words")
    chosen = choose_blocks(shares, block_words, seed, shards // RANKED_SHARDS + 1).select(*key, "start", "threshold", "carried")
    upto = F.sum("size").over(Window.partitionBy(*key).orderBy("place", "doc_id", "size")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = sharded.withColumn("upto", upto).join(chosen, key).withColumn("end", F.col("start") + F.col("upto")) \
        .withColumn("begin", F.col("end") - F.col("size"))

    def words_taken(total: Column, block: Column) -> Column:
        """``total`` and the document's words in an extra block, if it is taken."""
        taken = F.when(block * block_words < F.col("start"), F.col("carried")) \
            .otherwise(_hash(block, seed) <= F.col("threshold"))
        inside = F.least("end", (block + 1) * block_words) - F.greatest("begin", block * block_words)
        return total + F.when(taken, inside).otherwise(F.lit(0))

    its_blocks = F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}"))
    extra_words = F.when(F.col("size") > 0, F.aggregate(its_blocks, F.lit(0).cast("long"), words_taken)).otherwise(F.lit(0))
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.expr("quota div greatest(blocks, 1)") * F.col("size") + extra_words).cast("long").alias("taken"))
