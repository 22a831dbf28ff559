"""Find long passages that repeat in a corpus, and keep one of each, with a sparse suffix array.

Sorting the suffixes at every word of a large corpus is too much.  Here a suffix is kept only
where it starts with the smallest ``ANCHOR`` words of some window of ``length`` words.  That
choice depends on the words alone, so every copy of a repeated window keeps the same suffix.

1. Suffixes whose first ``ANCHOR`` words occur once are dropped.
2. The others fetch the words around their anchor, and are sorted by the words that follow it.
   Comparing neighbours tells how far each match goes on to the right.
3. They are also sorted by the words before the anchor, read backwards.  Comparing neighbours
   there tells how far each match extends to the left.
4. Suffixes that lie in one run of equal words in both orders share a window.  The nearest
   neighbour to the right is often not the nearest to the left, so neither order will do alone.

Matches longer than a window go on at the next anchor, and what touches is merged, so passages
have their full length.  The result is that of comparing all windows of ``length`` words.

An anchor that very many documents share is dealt to several tasks.  Each names every window
it has met once, and these few names are compared in a second step.

Of equal windows, the first one in the table stays whole.  Words that lie only in other repeated
windows can be removed.

A word is a run of bytes other than space and tab to carriage return.  A null text has none.
Ids may be null or repeated.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.llm import rows, words

ANCHOR = 32
#: Suffixes that a task gathers before it sorts them, beyond those of the last anchor.
_GATHER = 200_000
#: Suffixes of one anchor that a task compares; more are dealt to several tasks.
CROWD = 25_000


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The kept suffixes: row, where the anchor starts, the windows around it, hash of the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.small_batches(batch.column("text")):
                part = batch.slice(begin, end - begin)
                found = words.split(part.column("text"))
                runs = words.runs(found.first, words.hashes(found), length, ANCHOR)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(runs.text)),
                     pa.array((runs.anchor - found.first[runs.text]).astype(np.int32)),
                     pa.array((runs.anchor - runs.start).astype(np.int32)),
                     pa.array(runs.count.astype(np.int32)), words.signed(runs.key)],
                    ["row", "at", "back", "n", "anchor"])
    return texts.select("row", "text").mapInArrow(
        run, "row long, at int, back int, n int, anchor long")


def _surroundings(texts: DataFrame, reach: int) -> DataFrame:
    """Hashes of the ``reach`` words before each wanted anchor and after it, nearest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("wanted").is_valid())
            for begin, end in words.small_batches(batch.column("text")):
                part = batch.slice(begin, end - begin)
                found = words.split(part.column("text"))
                hashed = (words.hashes(found, words.BASES[1]) >> np.uint64(32)).astype(np.uint32)
                padded = np.concatenate([np.zeros(reach, np.uint32), hashed, np.zeros(reach + ANCHOR, np.uint32)])
                wanted = part.column("wanted")
                of = np.repeat(np.arange(len(part)), np.diff(wanted.offsets.to_numpy()))
                at, back, n, anchor, part_no = (
                    f.to_numpy(zero_copy_only=False) for f in wanted.flatten().flatten())
                place = (found.first[of] + at + reach)[:, None]
                # words of neighbouring texts may get in, but no window of this text reaches them
                before = padded[place - 1 - np.arange(reach)]
                after = padded[place + ANCHOR + np.arange(reach)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(of)), pa.array(at), pa.array(back), pa.array(n),
                     pa.array(anchor), pa.array(part_no), _packed(before), _packed(after)],
                    ["row", "at", "back", "n", "anchor", "part", "before", "after"])
    return texts.select("row", "text", "wanted").mapInArrow(
        run, "row long, at int, back int, n int, anchor long, part int, before binary, after binary")


def _packed(side: np.ndarray) -> pa.Array:
    """Rows of word hashes as binary values that sort word by word."""
    width = side.shape[1] * side.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(side), [None, pa.py_buffer(np.ascontiguousarray(side))]).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, reach: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), reach)


def shared_words(side: np.ndarray, group: np.ndarray) -> np.ndarray:
    """How many words each row of a sorted side shares with the row before it, or -1 if that is of another group."""
    same = np.logical_and.accumulate(side[1:] == side[:-1], axis=1).sum(axis=1)
    return np.concatenate([[-1], np.where(group[1:] == group[:-1], same, -1)])[:len(side)]


def _matches(table: pa.Table, reach: int) -> pa.RecordBatch:
    """Windows that also occur at another suffix of the table: ``row, start``, and whether it is the ``first``.

    The table is sorted by anchor, part and the words after the anchor.  Suffixes of a divided
    anchor (``part`` above 0) list no first ones.  They also name each ``window`` once, at its
    least place, and tell whether it is ``met`` again in the table.
    """
    row, at, back, n, anchor, part = (table[c].to_numpy() for c in ("row", "at", "back", "n", "anchor", "part"))
    before, after = (_unpacked(table[c], reach) for c in ("before", "after"))
    group = np.cumsum(np.concatenate([[0], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]))
    to_right = shared_words(after, group)
    backwards = np.argsort(np.ascontiguousarray(before).view(f"S{4 * reach}").ravel(), kind="stable")
    backwards = backwards[np.argsort(group[backwards], kind="stable")]
    to_left = shared_words(before[backwards], group[backwards])
    left_run = np.empty(len(table), np.int64)

    divided = part > 0
    names = _window_names(anchor[divided], before[divided], after[divided])
    place_of = np.cumsum(divided) - 1
    ranked = np.lexsort((at, row))
    listed, named = [], []      # (row, start, first), and (row, start, anchor, window, met)
    for left in range(reach + 1):       # words of the window that stand before the anchor
        left_run[backwards] = np.cumsum(to_left < left)
        right_run = np.cumsum(to_right < reach - left)
        here = ranked[((left <= back) & (left > back - n))[ranked]]
        window = right_run[here] * (len(table) + 1) + left_run[here]
        order = np.argsort(window, kind="stable")
        here, window = here[order], window[order]
        new = np.ones(len(here) + 1, dtype=bool)
        new[1:-1] = window[1:] != window[:-1]
        found = ~(new[:-1] & new[1:])
        listed.append((row[here[found]], at[here[found]] - left, (new[:-1] & ~divided[here])[found]))
        name = np.flatnonzero(new[:-1] & divided[here])
        named.append((row[here[name]], at[here[name]] - left, anchor[here[name]],
                      names(left)[place_of[here[name]]], found[name]))
    found_rows, starts, first = (np.concatenate(c) for c in zip(*listed))
    name_rows, name_starts, anchors, windows, met = (np.concatenate(c) for c in zip(*named))
    none = pa.nulls(len(found_rows), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(found_rows, name_rows)), pa.array(np.append(starts, name_starts).astype(np.int32)),
         pa.array(np.append(first, np.zeros(len(met), bool))), pa.concat_arrays([none, pa.array(anchors)]),
         pa.concat_arrays([none, pa.array(windows)]), pa.concat_arrays([pa.nulls(len(found_rows), pa.bool_()), pa.array(met)])],
        ["row", "start", "first", "anchor", "window", "met"])


def _window_names(anchor: np.ndarray, before: np.ndarray, after: np.ndarray) -> Callable[[int], np.ndarray]:
    """Names of the windows that start some words before each anchor, the same in every task."""
    step, reach = np.uint64(words.BASES[0]), before.shape[1]

    def growing(side: np.ndarray) -> list[np.ndarray]:
        """Hash of the first 0, 1, 2, ... words of a side."""
        out = [anchor.view(np.uint64)]
        for column in side.T:
            out.append(words.mix(out[-1] * step + column + np.uint64(1)))
        return out
    lefts, rights = growing(before), growing(after)
    return lambda left: words.mix(lefts[left] * step + rights[reach - left]).view(np.int64)


def _passages(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Per row (``_row``) the repeated ``spans``, and those ``extra`` to one occurrence of each passage."""
    reach = length - ANCHOR
    suffixes = _suffixes(texts, length)
    shared = rows.stored(suffixes.groupBy("anchor").agg(F.count(F.lit(1)).alias("met")).where("met > 1"), "anchors")
    part = F.when(F.col("met") > crowd, 1 + F.pmod(F.xxhash64("row", "at"), F.ceil(F.col("met") / crowd))).otherwise(0)
    wanted = (suffixes.join(shared, "anchor").groupBy(F.col("row").alias("_row"))
              .agg(F.collect_list(F.struct("at", "back", "n", "anchor", part.cast("int").alias("part"))).alias("wanted")))
    around = _surroundings(texts.join(wanted, texts["row"] == wanted["_row"], "left"), reach)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < _GATHER:
                continue
            table = pa.Table.from_batches(held)
            anchor, part = table["anchor"].to_numpy(), table["part"].to_numpy()
            ended = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))
            done = int(ended[-1]) + 1 if len(ended) else 0      # the last part may go on
            if done:
                yield _matches(table.slice(0, done), reach)
            held = table.slice(done).combine_chunks().to_batches()
        if held:
            yield _matches(pa.Table.from_batches(held), reach)

    compared = (around.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "after")
                .mapInArrow(run, "row long, start int, first boolean, anchor long, window long, met boolean"))
    if shared.where(F.col("met") > crowd).isEmpty():
        starts = compared.select("row", "start", "first")
    else:
        compared = rows.stored(compared, "windows")
        # A window has at most one name for each part of its anchor, so these lists are short.
        place = F.struct("row", "start")
        elsewhere = (compared.where("window is not null").groupBy("anchor", "window")
                     .agg(F.count(F.lit(1)).alias("n"), F.max("met").alias("met"), F.min(place).alias("least"),
                          F.collect_list(place).alias("at"))
                     .where("n > 1 or met").select("least", F.inline("at"))
                     .select("row", "start", (F.col("least") == place).alias("first")))
        starts = compared.where("window is null").select("row", "start", "first").union(elsewhere)
    found = starts.groupBy(F.col("row").alias("_row")).agg(
        _merged(F.sort_array(F.collect_set("start")), length).alias("spans"),
        _merged(F.sort_array(F.collect_set(F.when(F.col("first"), F.col("start")))), length).alias("own"))
    # What stays lies within the spans, so sorted edges pair up to what is between.
    between = F.zip_with(F.sort_array(F.concat("spans.first", "own.end")), F.sort_array(F.concat("own.first", "spans.end")),
                         lambda a, b: F.struct(a.alias("first"), b.alias("end")))
    return found.select("_row", "spans", F.filter(between, lambda s: s.first < s.end).alias("extra"))


def _merged(starts: Column, length: int) -> Column:
    """Windows that touch or overlap form one passage."""
    return F.aggregate(starts, F.expr("cast(array() as array<struct<first:int, end:int>>)"), lambda acc, s: F.when(
        (F.size(acc) > 0) & (s <= F.element_at(acc, -1).end),
        F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
            F.element_at(acc, -1).first.alias("first"), (s + length).alias("end")))))
        .otherwise(F.concat(acc, F.array(F.struct(s.alias("first"), (s + length).alias("end"))))))


def repeated_passages(docs: DataFrame, length: int = 50, crowd: int = CROWD) -> DataFrame:
    """One row for each document that shares a passage: ``doc_id``, ``n_repeated`` words, ``spans``, ``removed``.

    ``spans`` lists the passages as (first word, word after the last), in order and apart, and
    ``removed`` what ``keep_one_of_each`` takes out.  Passages count if at least ``length`` words
    long, within one document too.  ``crowd`` bounds the suffixes of one anchor that a task
    compares and does not change the result.
    """
    texts = rows.numbered(docs)
    passages = _passages(texts, length, crowd)
    return texts.join(passages, texts["row"] == passages["_row"]).select(
        "doc_id", F.aggregate("spans", F.lit(0), lambda acc, s: acc + s.end - s.first).cast("long").alias("n_repeated"),
        "spans", F.col("extra").alias("removed"))


def keep_one_of_each(docs: DataFrame, length: int = 50) -> DataFrame:
    """All documents (``doc_id, text``) without repeated passages, of which one occurrence each stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.small_batches(batch.column("text")):
                part = batch.slice(begin, end - begin)
                left = [_without(t, s) if s else t for t, s in zip(
                    part.column("text").to_pylist(), part.column("extra").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(left, pa.string())], ["doc_id", "text"])
    texts = rows.numbered(docs)
    passages = _passages(texts, length, CROWD)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(passages, texts["row"] == passages["_row"], "left").select("doc_id", "text", "extra")
            .mapInArrow(run, f"doc_id {kind}, text string"))


def _without(text: str, spans: list[dict]) -> str:
    """The text without some spans of words; the space after a word goes with it."""
    starts = [m.start() for m in re.finditer(r"[^ \t-\r]+", text)] + [len(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:starts[span["first"]]])
        at = starts[span["end"]]
    return "".join([*kept, text[at:]])
