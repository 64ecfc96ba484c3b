"""Write pages as WARC archives and read them back safely.

An archive is cut wherever the record magic stands, so that many tasks can
read it at once. A payload may hold the magic too. Each cut therefore names
only a candidate record, with the offset at which its successor would begin;
true records are those that a chain of successors reaches from the start of
the file, found by pointer jumping. What lies between two of them is payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import stored
from tillstar.session import fresh_run_folder

MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"

#: Payloads of fewer bytes are never replaced by a reference.
LEAST_SHARED = 100
#: Pages of one archive at most.
ARCHIVE_PAGES = 50_000
#: Tables of up to so many rows, of some 200 bytes each, are sent to every task.
SENT_ROWS = 100_000


def _sent(df: DataFrame) -> DataFrame:
    """``df``, marked to be sent to the tasks of a join if it is small, so that
    page texts need not be shuffled for it."""
    return F.broadcast(df) if df.limit(SENT_ROWS + 1).count() <= SENT_ROWS else df


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is a response; the others are revisit records, which refer to
    it and carry no payload. A null payload is empty. Header values lose line
    breaks."""
    shaped = pages.select(F.col("page_id").cast("string").alias("page"), F.col("page_id").alias("id"),
                          F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload")) \
        .withColumn("size", F.octet_length("payload").cast("long")) \
        .withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    shared = shaped.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    linked = shaped.join(_sent(stored(shared, "shared-payloads")), "digest", "left")
    revisit = F.coalesce((F.col("size") >= LEAST_SHARED) & ~F.col("id").eqNullSafe(F.col("first"))
                         & F.col("first").isNotNull(), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "), F.lit("\r\n")), F.lit(""))

    body = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("page", F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.concat(F.lit("<"), "url", F.lit(">"))),  # so no line of a header ends in the magic
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        line("Payload-Length", F.col("size")), line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"), body)
    linked.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", ARCHIVE_PAGES).text(path)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands between two magics, in file order: where it begins after
    the first magic of its part of the file, its size with one magic, and the
    size of the record if it begins with a whole header."""
    ends: dict[tuple, int] = {}
    for batch in batches:
        begins, sizes, wholes = [], [], []
        for piece, *part in zip(batch.column(2).cast(pa.binary()), *(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
            data = piece.as_py()
            header, blank, _ = data.partition(b"\r\n\r\n")
            length = re.search(rb"(?im)^content-length: *(\d{1,18})\r?$", header) if blank else None
            begins.append(ends.get(tuple(part), 0))
            sizes.append(len(data) + len(MAGIC))
            wholes.append(len(MAGIC) + len(header) + 4 + int(length[1]) + 4 if length else None)
            ends[tuple(part)] = begins[-1] + sizes[-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(x, pa.int64()) for x in (begins, sizes, wholes))],
            names=["file", "part", "data", "place", "size", "whole"])


def _follow(begin: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each candidate its first successor that is no candidate here."""
    while True:
        at = np.minimum(np.searchsorted(begin, after), len(begin) - 1)
        known = begin[at] == after
        if not known.any():
            return after
        after = np.where(known, after[at], after)


def _exits(key: tuple, table: pa.Table) -> pa.Table:
    """Jump over all successors within one part of a file."""
    table = table.sort_by("begin")
    after = _follow(table["begin"].to_numpy(), table["after"].to_numpy())
    return pa.table({"file": table["file"], "begin": table["begin"], "after": after})


def _owners(key: tuple, table: pa.Table) -> pa.Table:
    """Mark what the entries of a part reach within it, and give each piece
    the record in which it lies (null before the first)."""
    table = table.sort_by("begin")
    begin, after = table["begin"].to_numpy(), table["after"].to_numpy()
    true = table["entry"].to_numpy(zero_copy_only=False).astype(bool)
    for at in np.flatnonzero(true).tolist():
        while True:
            place = int(np.searchsorted(begin, after[at]))
            if place == len(begin) or begin[place] != after[at] or true[place]:
                break
            true[place], at = True, place
    last = np.maximum.accumulate(np.where(true, np.arange(len(begin)), -1))
    owner = pa.array(begin[last], pa.int64(), mask=last < 0)
    return pa.table({"file": table["file"], "part": table["part"], "begin": begin, "owner": owner})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all archives in a folder.

    Returns ``page`` (the id in the record's name), ``record_type``, ``digest``,
    ``length`` (bytes of the full payload), ``refers_to`` (a page; null unless a
    revisit) and ``payload`` (empty for a revisit). A record that no chain from
    the start of its file reaches is not returned."""
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.col("value").alias("data"))
    scanned = lines.mapInArrow(_pieces, "file string, part long, data string, place long, size long, whole long")
    pieces = stored(scanned.drop("data"), "archive-pieces")  # texts are read again at the end, not kept twice
    # The parts of a file lie end to end; each begins where those before it end. Parts are few.
    in_file = Window.partitionBy("file").orderBy("part")
    parts = pieces.groupBy("file", "part").agg(F.sum("size").alias("length")).select(
        "file", "part", (F.sum("length").over(in_file) - F.col("length") - F.lit(len(MAGIC))).alias("base"))
    placed = pieces.join(parts, ["file", "part"]).withColumn("begin", F.col("base") + F.col("place"))
    chain = stored(placed.select("file", "part", "begin", F.coalesce(F.col("begin") + F.col("whole"), F.lit(-1)).alias("after")),
                   "archive-chain")

    jump = stored(chain.groupBy("file", "part").applyInArrow(_exits, "file string, begin long, after long"), "archive-jumps")
    entries = jump.where("begin = 0").select("file", "begin")
    count = entries.count()
    while True:  # pointer jumping from part to part: every round doubles the stride
        entries = stored(entries.unionByName(entries.join(jump, ["file", "begin"]).select(
            "file", F.col("after").alias("begin"))).distinct(), "archive-entries")
        before, count = count, entries.count()
        if count == before:
            break
        further = jump.select("file", F.col("begin").alias("after"), F.col("after").alias("further"))
        jump = stored(jump.join(further, ["file", "after"], "left").select(
            "file", "begin", F.coalesce("further", "after").alias("after")), "archive-jumps")

    owned = chain.join(entries.withColumn("entry", F.lit(True)), ["file", "begin"], "left") \
        .select("file", "part", "begin", "after", F.coalesce("entry", F.lit(False)).alias("entry")) \
        .groupBy("file", "part").applyInArrow(_owners, "file string, part long, begin long, owner long")
    owned = stored(owned, "archive-owners")
    # A payload may go on in later parts: there its pieces come before any record.
    open_ = owned.groupBy("file", "part").agg(F.max("owner").alias("last")).select(
        "file", "part", F.last("last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    owned = owned.join(open_, ["file", "part"]).select("file", "begin", F.coalesce("owner", "open").alias("record")) \
        .where("record is not null")
    # Nearly every piece is one whole record. The others are told apart by the part that holds them and their place in it.
    split = owned.groupBy("file", "record").agg(F.count(F.lit(1)).alias("pieces"))
    others = placed.select("file", "part", "place", "begin").join(owned.join(split, ["file", "record"]), ["file", "begin"], "left") \
        .where("record is null or pieces > 1").select("file", "part", "place", "begin", "record", F.lit(True).alias("other"))
    texts = scanned.select("file", "part", "place", "data") \
        .join(_sent(stored(others, "archive-others")), ["file", "part", "place"], "left")
    joined = texts.where("record is not null").groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("begin", "data"))).alias("parts")) \
        .select(F.array_join("parts.data", MAGIC).alias("data"))
    records = texts.where("other is null").select("data").unionByName(joined)

    header = F.substring_index("data", _END, 1)

    def value(pattern: str) -> Column:
        found = F.regexp_extract("header", rf"(?m)^{pattern}\r?$", 1)
        return F.when(found != "", found)

    return records.withColumn("header", header).select(
        value("WARC-Record-ID: <urn:page:(.*)>").alias("page"), value("WARC-Type: (.*?)").alias("record_type"),
        value("WARC-Payload-Digest: sha256:([0-9a-f]{64})").alias("digest"),
        value("Payload-Length: ([0-9]+)").cast("long").alias("length"),
        value("WARC-Refers-To: <urn:page:(.*)>").alias("refers_to"),
        F.expr("substring(data, length(header) + 5, length(data) - length(header) - 8)").alias("payload"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the session's shared folder and read them
    back.

    Returns one row per input row: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` (SHA-256; both of the full payload), ``record_type``
    (``response`` or ``revisit``) and ``refers_to``. What a response holds is
    measured on the payload read back; a revisit states it in its header.

    Null and empty pages are empty responses. Rows with equal ids and payloads
    are all responses if theirs is the smallest id. A null id is read back as
    null and never the smallest."""
    path = fresh_run_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    kind = dict(pages.dtypes)["page_id"]
    read = read_archives(pages.sparkSession, path)
    response = F.col("record_type") == "response"
    return read.select(
        F.col("page").cast(kind).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2(F.col("payload").cast("binary"), 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
