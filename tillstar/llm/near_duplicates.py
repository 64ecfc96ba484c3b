"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the word shingles. Fingerprints that differ in few bits are linked and linked
documents form groups. Candidates come from the pigeonhole principle: cut into
``distance + 2`` blocks, two fingerprints with at most ``distance`` differing
bits agree in at least two whole blocks, so a join on every choice of two
blocks finds them all; the differing bits of each candidate pair are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.repeats import DOCUMENT, keyed
from tillstar.llm.tables import rows_and_text, stored, unpacked
from tillstar.operators.baskets import connected_components

#: Distinct fingerprints that share two blocks are compared pair by pair up to
#: this number; more of them meet at common neighbours instead.
PAIRWISE = 200

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text (A-Z lower-cased, words between ASCII white
    space). Fewer words than ``shingle`` make one shingle; none give zero."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, 1 << 15):
        part = words[start:start + (1 << 15) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size)), strict=False))
        hashes = np.fromiter(map(_hash, shingles), dtype=">u8", count=len(part) - size + 1)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``row`` (all columns but the text), ``text_id`` (a hash of the text) and
    the ``fingerprint`` of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(x.as_py() or b"", shingle) for x in batch.column(2).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             names=["row", "text_id", "fingerprint"])

    docs = rows_and_text(docs).select("row", F.xxhash64("text").alias("text_id"), "text")
    return docs.mapInArrow(scan, docs.select("row", "text_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def _mask(blocks: tuple[int, ...], count: int) -> int:
    edges = [64 * k // count for k in range(count + 1)]
    return sum((1 << edges[b + 1]) - (1 << edges[b]) for b in blocks)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(fingerprint: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``src``, ``dst``) that connect every two of the distinct
    ``fingerprint`` values with at most ``distance`` (1 or 2) differing bits,
    directly or through a third one; never two that no chain of such pairs
    connects.

    In a crowded bucket, two values one bit apart from a common value are at
    most two apart themselves, and every pair two apart has such a value. So
    each member names itself and its one-bit neighbours, and those that name
    the same value are linked in a row: the work is in proportion to the
    members, not to their pairs. For a distance of 1 the members name
    themselves without one bit instead."""
    if distance not in (1, 2):
        raise ValueError("distance has to be 1 or 2")
    masks = [_signed(_mask(x, distance + 2)) for x in combinations(range(distance + 2), 2)]
    key = ["which", "part"]
    members = fingerprint.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias(*key))
    sizes = members.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(members.join(sizes, key), "fingerprint-blocks")

    few = members.where(F.col("members") <= PAIRWISE)
    left = few.select(*key, F.col("fingerprint").alias("src"))
    right = few.select(F.col("which").alias("_which"), F.col("part").alias("_part"), F.col("fingerprint").alias("dst"))
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance
    pairs = left.join(right, (F.col("which") == F.col("_which")) & (F.col("part") == F.col("_part"))
                      & (F.col("src") < F.col("dst")) & close).select("src", "dst")

    crowded = members.where(F.col("members") > PAIRWISE).select("fingerprint").distinct()
    bits = [F.lit(_signed(1 << k)) for k in range(64)]
    value = F.col("fingerprint")
    if distance == 2:
        named = F.array(value, *[value.bitwiseXOR(b) for b in bits])
        place = F.lit(0)
    else:
        named = F.array(*[value.bitwiseAND(F.bitwise_not(b)) for b in bits])
        place = F.col("pos")
    met = crowded.select("fingerprint", F.posexplode(named).alias("pos", "value")) \
        .select("fingerprint", place.alias("pos"), "value")
    before = F.lag("fingerprint").over(Window.partitionBy("pos", "value").orderBy("fingerprint"))  # 65 rows at most
    chained = met.select(before.alias("src"), F.col("fingerprint").alias("dst")).where("src is not null")
    return pairs.unionByName(chained).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are linked.

    Needs ``doc_id`` and ``text``. Returns one row per input row: ``row`` (all
    columns but the text), ``text_id``, ``fingerprint``, ``label`` (the same for
    all of a group) and ``component_id``, the smallest ``doc_id`` reachable over
    links, the document's own included.

    Null, empty and blank texts have the fingerprint zero and are linked like
    any other. Null ids are never the smallest unless a group has no other;
    rows with equal ids keep one row each. Documents with one fingerprint are
    linked once, however many they are."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(F.col("row").getField("doc_id")).alias("least"))
    labels = connected_components(distinct, links(distinct.select("fingerprint"), distance), "fingerprint") \
        .withColumnRenamed("component_id", "label")
    groups = distinct.join(labels, "fingerprint")
    least = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "label").select("fingerprint", "label", "component_id")
    return marked.join(named, "fingerprint").select("row", "text_id", "fingerprint", "label", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: the one with
    the smallest ``doc_id``, a null only if there is no other."""
    groups = near_duplicate_groups(docs, shingle, distance)
    doc_id = F.col("row").getField("doc_id")
    first = groups.groupBy("label").agg(F.min(F.struct(F.isnull(doc_id), doc_id.alias("doc_id"), "text_id")).alias("first")) \
        .select(F.xxhash64("first.doc_id").alias("row_id"), F.col("first.text_id").alias("text_id"))
    kept = keyed(rows_and_text(docs)).join(first, DOCUMENT).dropDuplicates(DOCUMENT)
    return unpacked(kept, docs.columns)
