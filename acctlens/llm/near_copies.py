"""Group documents that are nearly the same, by weighted signatures of their word shingles.

A document is a weighted set: its runs of ``SHINGLE`` words, each weighing as often as it
occurs.  Similarity is the weight that two documents share over the weight of both.

Signatures come from darts.  Each unit of weight of a shingle is hit at random moments that
depend on the shingle alone, and each dart falls on one of ``DARTS`` coordinates.  A document
keeps the earliest dart of each coordinate.  Two documents agree on a coordinate with a
probability equal to their similarity.  Long documents are hit often, so they need few
moments, and the work hardly depends on the size of the signature.

Documents that agree on a whole band of coordinates may be near copies.  Groups of such
documents are then compared exactly, in bounded blocks, on all their shingles.  A pair of
similarity 0.8 shares no band about 3 times in a million.

Equal texts are copies.  Texts of fewer than ``SHINGLE`` words are one shingle.  Null texts
and texts without words are near copies of nothing.  Ids may be null or repeated: rows are told
apart by a number that they get in a copy of the table, written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.llm import words
from acctlens.llm.blocks import roots
from acctlens.llm.components import components

SHINGLE = 5
BANDS, ROWS = 42, 6
DARTS = BANDS * ROWS
#: Bounds of a block: documents, and shingles of all of them together.
BLOCK, BLOCK_SHINGLES = 512, 1 << 19
_FIRST_MOMENT = 1 / 64


def shingles(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """The units of weight of each text: the text and a hash for every shingle and occurrence."""
    hashed = words.hashes(found)
    n = np.diff(found.first)
    values, owners = words.windows(hashed, SHINGLE), words.owner(found.first)
    inside = words.within(found.first, SHINGLE)
    values, owners = [values[inside]], [owners[:len(values)][inside]]
    for k in range(1, SHINGLE):
        short = np.flatnonzero(n == k)
        values.append(words.windows(hashed, k)[found.first[short]] if len(short) else values[0][:0])
        owners.append(short)
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    place = np.arange(len(value))
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    return owner, words.mix(value + occurrence.astype(np.uint64) * np.uint64(words.BASES[1]))


def signatures(owner: np.ndarray, unit: np.ndarray, n_texts: int) -> np.ndarray:
    """The earliest dart on each of ``DARTS`` coordinates of each text that has any weight."""
    best = np.zeros((n_texts, DARTS), dtype=np.uint64)
    filled = np.zeros((n_texts, DARTS), dtype=bool)
    start, length, stage = 0.0, _FIRST_MOMENT, 0
    while len(unit):
        # The number of darts that hit a unit of weight in this stretch of time.
        chances = np.cumsum(np.exp(-length) * np.cumprod([1.0, *(length / np.arange(1, 24))]))
        cell = words.mix(unit + np.uint64((stage + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        draw = (cell >> np.uint64(11)).astype(np.float64) / float(1 << 53)
        hit = np.flatnonzero(draw >= chances[0])
        count = np.searchsorted(chances, draw[hit], side="right")
        each = np.repeat(hit, count)
        number = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        dart = words.mix(cell[each] ^ words.mix(number.astype(np.uint64) + np.uint64(1)))
        coordinate = (dart % np.uint64(DARTS)).astype(np.int64)
        moment = words.mix(dart)
        free = ~filled[owner[each], coordinate]
        order = np.flatnonzero(free)[np.argsort(moment[free])[::-1]]    # the earliest is written last
        best[owner[each[order]], coordinate[order]] = dart[order]
        filled[owner[each[order]], coordinate[order]] = True
        open_texts = ~filled.all(axis=1)
        going = open_texts[owner]
        owner, unit = owner[going], unit[going]
        start, stage = start + length, stage + 1
        length = min(start, 1.0)
    return best


def _numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of the documents (``doc``), each row with a ``number`` of its own."""
    path = workspace.run_dir(docs.sparkSession, "near-copies")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select("number", F.xxhash64("doc.text").alias("node"), F.col("doc.text").alias("text"))


def _bands(docs: DataFrame) -> DataFrame:
    """Hashes of the bands of each text's signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.small_batches(batch.column("text"), 2 << 20):
                part = batch.slice(begin, end - begin)
                found = words.split(part.column("text"))
                some = np.flatnonzero(np.diff(found.first))
                signature = signatures(*shingles(found), len(part))[some].reshape(len(some), BANDS, ROWS)
                band = np.arange(BANDS, dtype=np.uint64)[None, :]
                for row in range(ROWS):
                    band = words.mix(band * np.uint64(words.BASES[0]) + signature[:, :, row])
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(some)), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), words.signed(band.ravel()))],
                    ["node", "bands"])
    return docs.select("node", "text").mapInArrow(run, "node long, bands array<long>")


def _sets(texts: DataFrame) -> DataFrame:
    """The shingles of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.small_batches(batch.column("text")):
                part = batch.slice(begin, end - begin)
                owner, unit = shingles(words.split(part.column("text")))
                at = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("group"), part.column("node"),
                     pa.ListArray.from_arrays(pa.array(at), words.signed(unit))], ["group", "node", "units"])
    return texts.select("group", "node", "text").mapInArrow(run, "group long, node long, units array<long>")


def _linked(table: pa.Table, threshold: float) -> pa.Table:
    """Tie each text of a pair of blocks to the first one that it reaches."""
    units = table["units"].combine_chunks()
    size = np.diff(units.offsets.to_numpy())
    owner = np.repeat(np.arange(len(size)), size)
    _, column, met = np.unique(units.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = met[column] > 1
    column, owner = (np.cumsum(met > 1) - 1)[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(size), len(size)), dtype=np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        holds = np.zeros((len(size), width), dtype=np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        shared += holds @ holds.T
    both = size[:, None] + size[None, :] - shared
    root = roots(shared >= threshold * both - 1e-6)
    node = table["node"].to_numpy()
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": node[tied], "b": node[root[tied]]})


def _in_blocks(sets: DataFrame) -> DataFrame:
    """Deal the members of each group to blocks, and copy them to each pair of blocks they are in."""
    size = sets.groupBy(F.col("group").alias("_group")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size("units")).alias("weight"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    dealt = sets.join(size, sets["group"] == size["_group"]).withColumn("_blocks", blocks)
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    return (dealt.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select("group", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"),
                    "node", "units"))


def _similar_texts(numbered: DataFrame, threshold: float) -> DataFrame:
    """Classes of different texts tied by similarities of ``threshold`` or more: ``node, component``.

    A node is the hash of a text; texts similar to no other are left out.
    """
    texts = _texts(numbered)
    bands = _bands(texts).checkpoint().select("node", F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").drop("high"))
    maybe = components(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))
    one = texts.groupBy("node").agg(F.min("number").alias("_number")).join(maybe, "node").select(
        "_number", F.col("component").alias("group"))
    members = texts.join(one, texts["number"] == one["_number"])
    pairs = _in_blocks(_sets(members).checkpoint())
    return components(pairs.groupBy("group", "i", "j").applyInArrow(
        lambda table: _linked(table, threshold), "a long, b long"))


def group_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document ``doc_id``, its class ``component_id`` (the smallest id in it) and ``kept``.

    One row of each class is kept: one with the smallest id, or any if all ids are null.
    """
    return _classes(_numbered(docs.select("doc_id", "text")), threshold).select("doc_id", "component_id", "kept")


def _classes(numbered: DataFrame, threshold: float) -> DataFrame:
    worded = F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = numbered.select("number", F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("node"),
                           worded.alias("_worded"))
    similar = _similar_texts(numbered, threshold).withColumnRenamed("node", "_node")
    classed = rows.join(similar, rows["node"] == similar["_node"], "left").withColumn(
        "class", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    least = classed.where("_worded").groupBy(F.col("class").alias("_class")).agg(first.alias("_least"))
    return (classed.join(least, classed["class"] == least["_class"], "left")
            .withColumn("component_id", F.when(F.col("_worded"), F.col("_least.doc_id")).otherwise(F.col("doc_id")))
            .withColumn("kept", ~F.col("_worded") | (F.col("number") == F.col("_least.number"))))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without those that ``group_near_copies`` does not keep; columns stay."""
    numbered = _numbered(docs)      # columns of any name stay apart in ``doc``
    extra = _classes(numbered, threshold).where("not kept").select(F.col("number").alias("_number"))
    return numbered.join(extra, numbered["number"] == extra["_number"], "left_anti").select("doc.*")
