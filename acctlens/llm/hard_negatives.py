"""Mine hard negatives: rows of another label that are almost as similar to an anchor as its positives.

Vectors are sorted by label and then along a Hilbert curve over the dimensions in which they
spread most, and written as Parquet in blocks of ``BLOCK`` neighbours.  Each block keeps a zone
map: the least and greatest value of every dimension, and of the label.  From an anchor and a
zone map follow the least and the greatest score that any vector of the block can reach.  An
anchor reads a block only if these bounds touch one of the score windows it looks for, so no
result is lost.

An anchor's first window is open at the top: its positives score at least as much as the best
ones of its own block.  Each positive then sets a window for negatives.  Anchors are dealt into
tiles of ``TILE`` blocks, and a task compares one tile with one block, whatever the size of the
table.  The work is that of the anchors times the blocks that their bounds can't exclude.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.operators.ordering import number_rows

BLOCK = 4096
#: Blocks whose anchors are searched for together, and zone maps that are read together.
TILE, SHELF = 64, 1024
#: Dimensions of the curve, and bits of each.
CURVE, BITS = 8, 7
#: Anchors scored at a time within a task.
ROWS = 256
#: Whole components are held within this, so that 100 times a score fits a long.
MOST = 1 << 23


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of grid ``cells`` on a Hilbert curve through all their dimensions."""
    axes = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):        # undo the turns of each subcube, the largest first
        top, low = 1 << bit, (1 << bit) - 1
        for axis in axes:
            inverted = (axis & top) != 0
            swap = np.where(inverted, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(inverted, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):    # to Gray code
        axis ^= before
    turn = np.zeros(len(cells), np.int64)
    for bit in range(1, bits):
        turn ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    axes ^= turn
    place = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | axis >> bit & 1
    return place


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices, in the fastest type that holds them."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def reach(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def best(scores: np.ndarray, allowed: np.ndarray, take: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``take`` highest allowed scores of each row; ties go to the first columns."""
    if scores.shape[1] > take:
        floor = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
        held = np.where(allowed, scores, floor)
        allowed = allowed & (held >= np.partition(held, -take, axis=1)[:, -take, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < take], column[place < take]


def _spread(rows: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dimensions in which vectors vary most, and the least and greatest value in each."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(0)).astype(np.float64)
            if len(v):
                parts = [np.arange(v.shape[1]), np.full(v.shape[1], len(v)), v.sum(0), (v * v).sum(0), v.min(0), v.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["i", "n", "s", "q", "low", "high"])

    parts = rows.select("v").mapInArrow(partial, "i long, n long, s double, q double, low double, high double")
    variance = F.sum("q") / F.sum("n") - F.pow(F.sum("s") / F.sum("n"), 2)
    widest = (parts.groupBy("i").agg(variance.alias("variance"), F.min("low"), F.max("high"))
              .orderBy(F.desc("variance"), "i").limit(dimensions).collect())
    i, _, low, high = zip(*widest)
    return np.array(i), np.array(low), np.array(high)


def _write_blocks(rows: DataFrame, path: str, positives: int) -> None:
    """Write ``id, label, v, anchor`` in blocks; the first row of each block holds its zone map."""
    axes, low, high = _spread(rows, CURVE)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"))[:, axes]
            cells = ((v - low) * ((1 << BITS) - 1) / np.maximum(high - low, 1)).astype(np.int64)
            yield batch.append_column("curve", pa.array(hilbert(cells, BITS)))

    columns = "id long, label long, v array<int>, anchor boolean"
    placed = rows.select("id", "label", "v", "anchor").mapInArrow(place, f"{columns}, curve long")
    sorted_rows = number_rows(placed, [F.col(c) for c in ("label", "curve", "id", "v")])

    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("position", "ascending")]).combine_chunks()
        v, label, ids = _matrix(table["v"]), table["label"].to_numpy(), table["id"].to_numpy()
        first = np.arange(len(v)) == 0
        zone = {name: pa.array([value.tolist()] + [None] * (len(v) - 1), pa.list_(pa.int32()))
                for name, value in (("low", v.min(0)), ("high", v.max(0)))}
        zone |= {name: pa.array(np.full(len(v), value), mask=~first)
                 for name, value in (("low_label", label.min()), ("high_label", label.max()))}
        # No positive of an anchor scores less than the last of the best ones in its own block.
        least = np.full(len(v), np.iinfo(np.int64).min)
        anchors = np.flatnonzero(table["anchor"].to_numpy(zero_copy_only=False))
        for at in range(0, len(anchors), ROWS):
            some = anchors[at:at + ROWS]
            scores = products(v[some], v)
            row, column = best(scores, (label[some, None] == label) & (ids[some, None] != ids), positives)
            full = np.bincount(row, minlength=len(some)) == positives
            lowest = np.full(len(some), np.iinfo(np.int64).max)
            np.minimum.at(lowest, row, scores[row, column].astype(np.int64))
            least[some[full]] = lowest[full]
        out = {c: table[c] for c in ("block", "position", "id", "label", "v", "anchor")}
        return pa.table(out | {"least": pa.array(least)} | zone)

    (sorted_rows.withColumn("block", F.floor((F.col("position") - 1) / BLOCK)).groupBy("block").applyInArrow(
        finish, f"block long, position long, {columns}, least long, low array<int>, high array<int>, "
                "low_label long, high_label long").write.parquet(path))


def _search(anchors: DataFrame, blocks: DataFrame, last_block: int, take: int, same_label: bool) -> DataFrame:
    """The ``take`` best vectors in each of the anchors' score windows: ``anchor, window, id, score``.

    ``anchors`` has ``anchor`` (a number of its own), ``id, label, v, tile`` and ``windows``, a list
    of first and last scores; ``same_label`` says whether to search the anchor's label or the others.
    """
    zones = blocks.where("low is not null").select("block", "low", "high", "low_label", "high_label").withColumn(
        "shelf", F.floor(F.col("block") / SHELF))
    tiles, shelves = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_block // n).cast("long")))
                      for n in (TILE, SHELF))

    def windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """First and last scores, one row per anchor; missing windows are empty."""
        lists = table["windows"].to_pylist()
        both = np.full((2, len(lists), max(map(len, lists))), 1)
        both[1] = 0
        for i, one in enumerate(lists):
            for j, w in enumerate(one):
                both[:, i, j] = w["first"], w["last"]
        return both[0], both[1]

    def choose(a: pa.Table, z: pa.Table) -> pa.Table:
        if not len(a) or not len(z):
            return wanted.empty_table()
        least, most = reach(_matrix(a["v"]), _matrix(z["low"]), _matrix(z["high"]))
        first, last = windows(a)
        label, low, high = (t.to_numpy() for t in (a["label"], z["low_label"], z["high_label"]))
        within = (low <= label[:, None]) & (label[:, None] <= high)
        needed = within if same_label else ~((low == label[:, None]) & (high == label[:, None]))
        meets = np.zeros_like(needed)
        for f, l in zip(first.T, last.T):
            meets |= (f <= l)[:, None] & (most >= f[:, None]) & (least <= l[:, None])
        row, column = np.nonzero(needed & meets)
        chosen = a.select(["anchor", "id", "label", "v", "tile", "windows"]).take(pa.array(row))
        return chosen.append_column("block", z["block"].take(pa.array(column))).cast(wanted)

    window = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    wanted = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("label", pa.int64()), ("v", pa.list_(pa.int32())),
                        ("tile", pa.int64()), ("windows", window), ("block", pa.int64())])
    chosen = (anchors.select("*", shelves.alias("shelf")).groupBy("tile", "shelf")
              .cogroup(zones.select("*", tiles.alias("tile")).groupBy("tile", "shelf"))
              .applyInArrow(choose, "anchor long, id long, label long, v array<int>, tile long, "
                                    "windows array<struct<first: long, last: long>>, block long").checkpoint())

    def score(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if len(a) and len(b):
            b = b.sort_by([("id", "ascending"), ("position", "ascending")])
            vectors, ids, labels = _matrix(b["v"]), b["id"].to_numpy(), b["label"].to_numpy()
            for at in range(0, len(a), ROWS):
                some = a.slice(at, ROWS)
                own, number = some["id"].to_numpy()[:, None], some["anchor"].to_numpy()
                scores = products(_matrix(some["v"]), vectors)
                allowed = ((some["label"].to_numpy()[:, None] == labels) == same_label) & (own != ids)
                for w, (f, l) in enumerate(zip(*(x.T for x in windows(some)))):
                    row, column = best(scores, allowed & (scores >= f[:, None]) & (scores <= l[:, None]), take)
                    found.append((number[row], np.full(len(row), w), ids[column], scores[row, column].astype(np.int64)))
        parts = zip(*found) if found else [[np.zeros(0, np.int64)]] * 4
        return pa.table({n: pa.array(np.concatenate(list(p)).astype(np.int64))
                         for n, p in zip(("anchor", "window", "id", "score"), parts)})

    pairs = chosen.select(F.col("tile").alias("_tile"), F.col("block").alias("_block")).distinct()
    members = blocks.select("block", "position", "id", "label", "v").join(
        pairs, F.col("block") == F.col("_block")).drop("_block")
    found = chosen.groupBy("tile", "block").cogroup(members.groupBy("_tile", "block")).applyInArrow(
        score, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
         share: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and positive of ``vec_id, embedding, label``.

    ``anchors`` says which rows are anchors.  A row's score is the inner product with the anchor
    of components ``floor(scale * x)``.  An anchor's positives are its best ``positives`` rows of
    the same label.  For each of them come the best ``negatives`` rows of other labels whose score
    lies within ``share`` percent of the positive's.  Equal scores go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows
    with a null id or label, or whose vector is null or holds a null or a number that is not finite,
    take no part.  Vectors are compared with those of their own length.  Rows that repeat an id are
    rows of their own, but never results for an anchor of that id.
    """
    spark = vectors.sparkSession
    base = workspace.run_dir(spark, "hard-negatives")
    x = F.col("embedding")
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & (F.size(x) > 0)
             & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    whole = F.transform(x, lambda c: F.greatest(F.lit(-MOST), F.least(
        F.lit(MOST), F.floor(c.cast("double") * scale))).cast("int"))
    rows = vectors.where(sound).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"))
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                      "positive_score long, negative_score long")
    for (length,) in rows.select(F.size("v")).distinct().orderBy(F.size("v")).collect():
        found = found.union(_mine_equal_lengths(
            rows.where(F.size("v") == length), f"{base}/length-{length}", positives, negatives, share))
    return found


def _mine_equal_lengths(rows: DataFrame, path: str, positives: int, negatives: int, share: tuple[int, int]) -> DataFrame:
    _write_blocks(rows, path, positives)
    blocks = rows.sparkSession.read.parquet(path)
    last_block = blocks.agg(F.max("block")).first()[0]
    anchors = blocks.where("anchor").select(
        F.col("position").alias("anchor"), "id", "label", "v", F.floor(F.col("block") / TILE).alias("tile"), "least")
    top = F.lit(int(np.iinfo(np.int64).max))
    open_top = F.array(F.struct(F.col("least").alias("first"), top.alias("last")))
    good = _search(anchors.withColumn("windows", open_top).drop("least"), blocks, last_block, positives, True)
    good = good.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                       (F.col("rank") - 1).alias("window")).checkpoint()

    def percent(p: int, up: bool) -> Column:
        """``p`` percent of the positive's score in whole numbers, rounded into the window."""
        part = F.col("positive_score") * p
        even = part + F.pmod(-part, F.lit(100)) if up else part - F.pmod(part, F.lit(100))
        return F.call_function("div", even, F.lit(100))

    bounds = F.struct("window", percent(share[0], True).alias("first"), percent(share[1], False).alias("last"))
    windows = good.groupBy("anchor").agg(F.sort_array(F.collect_list(bounds)).alias("w")).select(
        F.col("anchor").alias("_anchor"), F.transform("w", lambda w: F.struct(w.first, w.last)).alias("windows"))
    seeking = anchors.drop("least").join(windows, F.col("anchor") == F.col("_anchor")).drop("_anchor")
    bad = _search(seeking, blocks, last_block, negatives, False).select(
        "anchor", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    ids = anchors.select("anchor", F.col("id").alias("anchor_id"))
    return bad.join(good, ["anchor", "window"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
