"""Cut a corpus into shards of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text and gathered into a fixed number of hash
cells, the atomic groups.  The smallest shard capacity for which one greedy walk over the
cells needs no more than the wanted shards is found by binary search.  Cuts then stay
within that capacity and as near to equal shares as it allows.  Only the cells' sizes, at
most ``CELLS`` numbers, reach the Spark driver; a document finds its shard by comparing its
hash with the cuts, without a join.  Everything else runs as Spark expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
#: Bytes that each document takes besides its text.
OVERHEAD = 8


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Least capacity with which ``shards`` contiguous runs hold all groups; ``ends`` are running sums."""
    if not ends:
        return 0

    def enough(capacity: int) -> bool:
        done = 0
        for _ in range(shards):
            at = bisect_right(ends, done + capacity)
            if at == len(ends):
                return True
            if at == 0 or ends[at - 1] <= done:
                return False    # the next group alone is larger
            done = ends[at - 1]
        return False

    low, high = ends[-1] // shards, ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def cuts(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of every shard but the first.

    No shard exceeds the smallest capacity that serves; within it, each cut stands
    as near as possible to its equal share of the total.
    """
    ends = list(accumulate(sizes))
    capacity = smallest_capacity(ends, shards)
    total = ends[-1] if ends else 0
    sums = [0, *ends]
    # earliest[i]: the least sum that shard i may start with so that the rest still fits
    earliest = [total] * (shards + 1)
    for i in range(shards - 1, 0, -1):
        earliest[i] = sums[bisect_left(sums, earliest[i + 1] - capacity)]
    out, done = [], 0
    for i in range(1, shards):
        latest = sums[bisect_right(sums, done + capacity) - 1]
        ideal = total * i // shards
        above = bisect_left(sums, ideal)
        near = min((sums[k] for k in (above - 1, above) if 0 <= k < len(sums)), key=lambda s: abs(s - ideal))
        done = min(max(near, earliest[i], done), latest)
        out.append(bisect_right(ends, done))
    return out


def _cell(text_hash: Column) -> Column:
    return F.shiftrightunsigned(text_hash, 48).cast("int")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Add to ``doc_id``: ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus ``OVERHEAD``; a null text is an empty one.
    ``slot`` numbers the documents of a shard from 0 without gaps.  ``grown_shard`` is null:
    balancing bytes moves documents when a shard is added.  Ids may be null or repeated.
    An empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_hash")).checkpoint()
    by_cell = dict(rows.groupBy(_cell(F.col("_hash")).alias("cell")).agg(F.sum("size")).collect())
    starts = cuts([by_cell.get(cell, 0) for cell in range(CELLS)], shards)
    shard = F.lit(0)
    for start in starts:
        shard = shard + (_cell(F.col("_hash")) >= start).cast("int")
    # Slots: documents are counted in cells of their ids, which spread copies of one text too.
    spread = F.shiftrightunsigned(F.xxhash64("doc_id", "_row"), 52).cast("int")
    placed = (rows.withColumn("shard", shard).withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_cell", spread))
    counted = placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("shard", "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("shard", "_cell").orderBy("doc_id", "_row")
    return (placed.withColumn("_at", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "_cell"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("_before") + F.col("_at")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
