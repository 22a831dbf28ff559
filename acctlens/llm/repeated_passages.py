"""Remove passages that occur more than once in a corpus, by compacting a De Bruijn graph.

The graph's edges are all windows of ``k`` words.  Most edges lie on paths without branches
where one edge stands for its neighbours, so the edges are never listed one by one:

1. Neighbouring windows that share their smallest inner words (the anchor) form one path
   piece, kept as a single row with a hash of the whole stretch.
2. Pieces are joined on their anchors.  An anchor met once belongs to no repeat.  If all
   pieces of an anchor are the same, the path does not branch there and all of it repeats.
3. Where pieces differ, the path branches.  One source position for each different piece
   leads back to the text, and its windows are compared one by one.

Every word under a repeated window is then removed.  The result is that of comparing all
windows with all others; hashes of 128 bits stand for words.

A word is a run of bytes other than space and tab to carriage return.  A null text has none.
Ids may be null or repeated.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm import rows, words

ANCHOR = 10


def _pieces(texts: DataFrame, k: int) -> DataFrame:
    """Path pieces: the row, first window, number of windows, anchor and hash of the stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.small_batches(batch.column("text")):
                part = batch.slice(start, end - start)
                found = words.split(part.column("text"))
                runs = words.runs(found.first, words.hashes(found), k, ANCHOR)
                other = words.hashes(found, words.BASES[1])
                stretch = words.stretch_hashes(other, runs.start, runs.start + runs.count + k - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(runs.text)),
                     pa.array((runs.start - found.first[runs.text]).astype(np.int32)),
                     pa.array(runs.count.astype(np.int32)), words.signed(runs.key),
                     words.signed(words.mix(stretch + (runs.anchor - runs.start).astype(np.uint64)))],
                    ["row", "start", "n", "anchor", "stretch"])
    return texts.select("row", "text").mapInArrow(
        run, "row long, start int, n int, anchor long, stretch long")


def _windows(texts: DataFrame, k: int) -> DataFrame:
    """Window hashes of the chosen pieces (``wanted``) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("wanted").is_valid())
            for begin, end in words.small_batches(batch.column("text")):
                part = batch.slice(begin, end - begin)
                found = words.split(part.column("text"))
                hashed = words.windows(words.hashes(found, words.BASES[1]), k)
                wanted = part.column("wanted")
                of = np.repeat(np.arange(len(part)), np.diff(wanted.offsets.to_numpy()))
                piece = wanted.flatten()
                start, n, anchor, stretch, copies = (f.to_numpy(zero_copy_only=False) for f in piece.flatten())
                each = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[each]), pa.array(stretch[each]), pa.array(copies[each]),
                     pa.array(offset.astype(np.int32)),
                     words.signed(hashed[found.first[of[each]] + start[each] + offset])],
                    ["anchor", "stretch", "copies", "offset", "window"])
    return texts.select("text", "wanted").mapInArrow(
        run, "anchor long, stretch long, copies long, offset int, window long")


def repeated_spans(texts: DataFrame, k: int = 35) -> DataFrame:
    """Per ``row`` of ``texts(row, text)`` the runs of repeated windows: ``spans``, an array of (start, n) in words.

    What has one row for each key is stored before it is joined, so that a passage that very
    many documents share is spread over tasks.
    """
    pieces = _pieces(texts, k)
    anchors = rows.stored(
        pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("met"), (F.min("stretch") != F.max("stretch")).alias("branches"))
        .where("met > 1").drop("met"), "anchors")
    repeated = rows.stored(
        pieces.join(anchors, "anchor").select("row", "start", "n", "anchor", "stretch", "branches"), "pieces")
    straight = repeated.where("not branches").select("row", "start", "n")
    branching = repeated.where("branches")
    different = branching.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "n")).alias("at"))
    wanted = different.groupBy(F.col("at.row").alias("_row")).agg(F.collect_list(F.struct(
        F.col("at.start").alias("start"), F.col("at.n").alias("n"), "anchor", "stretch", "copies")).alias("wanted"))
    windows = _windows(texts.join(wanted, texts["row"] == wanted["_row"], "left"), k)
    twice = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("met")).where("met > 1").drop("met")
    marked = rows.stored(windows.join(twice, ["anchor", "window"]).groupBy("anchor", "stretch")
                         .agg(F.collect_set("offset").alias("offsets")), "marked")
    forked = (branching.join(marked, ["anchor", "stretch"])
              .select("row", F.explode("offsets").alias("offset"), "start")
              .select("row", (F.col("start") + F.col("offset")).alias("start"), F.lit(1).alias("n")))
    return straight.union(forked).groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, k: int = 35) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_removed`` and the words left, joined by spaces (``kept``)."""
    texts = rows.numbered(docs)
    spans = repeated_spans(texts, k).withColumnRenamed("row", "_row")
    joined = texts.join(spans, texts["row"] == spans["_row"], "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.small_batches(batch.column("text")):
                part = batch.slice(begin, end - begin)
                total, removed, kept = [], [], []
                for text, spans in zip(part.column("text"), part.column("spans")):
                    each = (text.as_py() or "").encode().split()
                    total.append(len(each))
                    if spans.is_valid:
                        start, n = (f.to_numpy() for f in spans.values.flatten())
                        change = (np.bincount(start, minlength=len(each) + 1)
                                  - np.bincount(start + n + k - 1, minlength=len(each) + 1))
                        left = np.cumsum(change)[:-1] == 0
                        each = [each[i] for i in np.flatnonzero(left)]
                    removed.append(total[-1] - len(each))
                    kept.append(b" ".join(each).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")
