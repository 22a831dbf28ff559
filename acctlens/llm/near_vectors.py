"""Link vectors of nearly the same direction, exactly, with an epsilon grid order join.

Unit vectors whose cosine reaches the threshold lie within a distance ``epsilon``.  Vectors
are sorted by the cells of a grid of that width over their leading principal dimensions, and
cut into sequences of ``BLOCK``.  Two sequences are compared only if some of their cells
touch.  A comparison halves both sequences again and again and skips halves whose bounding
boxes lie further apart than ``epsilon``.

What remains is first compared in brief: by the leading dimensions and the length of the
rest.  The product of two such briefs is never below the cosine, so only pairs whose briefs
reach the threshold need the whole vectors, in double precision.  No link is lost.

The principal dimensions are fitted to at most ``FITTED`` vectors, a bound that affects speed
only.  Vectors that are equal are compared once.  Vectors that are null, zero, or hold nulls
or numbers that are not finite link with nothing.  Vectors of different lengths never link;
each length present is joined by itself.

A task holds two sequences.  Each vector is sent once for every sequence that its own one
touches, so vectors without leading dimensions cost the square of their number, over ``BLOCK``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.components import components
from acctlens.operators.ordering import number_rows

BLOCK = 16_384
LEAF = 512
#: Principal dimensions of a brief, and those of them that the grid sorts by.
LEADING, SORTED = 16, 4
FITTED = 20_000
#: More than the error of a product of two briefs in single precision.
SLACK = 1e-4


def principal(sample: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """Directions, as columns, along which the unit vectors of a sample spread most."""
    _, _, axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
    return axes[:leading].T


def _units(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)   # squares of huge numbers stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class _Comparison:
    """Counts of links and the groups they form, over the vectors of one or two sequences."""

    def __init__(self, unit: np.ndarray, axes: np.ndarray, copies: np.ndarray, threshold: float, epsilon: float):
        self.unit, self.copies, self.threshold, self.epsilon = unit, copies, threshold, epsilon
        spot = unit @ axes
        rest = np.sqrt(np.maximum(1 - (spot * spot).sum(axis=1), 0))
        self.brief = np.column_stack([spot, rest]).astype(np.float32)
        self.links = np.zeros(len(unit), dtype=np.int64)
        self.root = np.arange(len(unit))

    def compare(self, a: slice, b: slice) -> None:
        """Link two sequence intervals that are the same or apart, skipping what is provably distant."""
        x, y = self.brief[a, :-1], self.brief[b, :-1]
        gap = np.maximum(x.min(axis=0), y.min(axis=0)) - np.minimum(x.max(axis=0), y.max(axis=0))
        if (np.maximum(gap, 0) ** 2).sum() > self.epsilon ** 2 + SLACK:
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            self._link(a, b)
        elif a == b:
            low, high = _halves(a)
            self.compare(low, low)
            self.compare(low, high)
            self.compare(high, high)
        else:
            for one in _halves(a) if a.stop - a.start > LEAF else [a]:
                for other in _halves(b) if b.stop - b.start > LEAF else [b]:
                    self.compare(one, other)

    def _link(self, a: slice, b: slice) -> None:
        maybe = self.brief[a] @ self.brief[b].T >= self.threshold - SLACK
        if a == b:
            np.fill_diagonal(maybe, False)
            maybe |= maybe.T
        rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if not len(rows):
            return
        rows, columns = rows + a.start, columns + b.start
        linked = self.unit[rows] @ self.unit[columns].T >= self.threshold
        if a == b:
            np.fill_diagonal(linked, False)     # rows and columns are the same vectors
        else:
            self.links[columns] += self.copies[rows] @ linked
        self.links[rows] += linked @ self.copies[columns]
        x, y = np.nonzero(linked)
        self._join(rows[x], columns[y])

    def _join(self, x: np.ndarray, y: np.ndarray) -> None:
        """Give linked vectors, and all that share a root with them, one root."""
        while True:
            one, other = self.root[x], self.root[y]
            apart = one != other
            if not apart.any():
                return
            to = np.arange(len(self.root))
            np.minimum.at(to, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
            self.root = to[self.root]


def _halves(s: slice) -> list[slice]:
    middle = (s.start + s.stop) // 2
    return [slice(s.start, middle), slice(middle, s.stop)]


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per row of ``vec_id, embedding``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of cosine ``threshold`` or more, and ``component_id``
    is the smallest id reachable over links.  A row is kept if that is its own.
    """
    direction = F.col("embedding")
    sound = (direction.isNotNull() & ~F.exists(direction, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
             & F.exists(direction, lambda x: x != 0))
    length = F.when(sound, F.size("embedding"))
    linked = vectors.where(length.isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
        F.lit(True).alias("kept"))
    for (d,) in vectors.select(length.alias("d")).where("d is not null").distinct().orderBy("d").collect():
        linked = linked.union(_link_equal_lengths(vectors.where(length == d), threshold))
    return linked


def _link_equal_lengths(vectors: DataFrame, threshold: float) -> DataFrame:
    """The links of vectors that all have one length and a direction."""
    epsilon = math.sqrt(2 - 2 * threshold) + 1e-9
    same = F.struct(F.xxhash64("embedding").alias("x"), F.hash("embedding").alias("y"))
    rows = vectors.select("vec_id", "embedding", same.alias("same"))
    distinct = rows.groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    sample = distinct.orderBy(F.col("same.x")).limit(FITTED).select("embedding").toArrow()["embedding"].combine_chunks()
    axes = principal(_units(sample))
    cells = [f"c{i}" for i in range(min(SORTED, axes.shape[1]))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.floor(_units(batch.column("embedding")) @ axes[:, :len(cells)] / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cell.T)], [*batch.schema.names, *cells])

    real = vectors.schema["embedding"].dataType.simpleString()
    columns = f"node long, copies long, embedding {real}, " + ", ".join(f"{c} int" for c in cells)
    placed = distinct.select(F.col("node").cast("long").alias("node"), "copies", "embedding").mapInArrow(place, columns)
    # The node parts a crowded cell between tasks.
    blocks = number_rows(placed, [F.col(c) for c in (*cells, "node")]).withColumn(
        "block", F.floor((F.col("position") - 1) / BLOCK))

    # Blocks meet if they hold cells that touch in the first two dimensions.
    grid = cells[:2]
    held = blocks.select("block", *grid).distinct()
    near = held.select(F.col("block").alias("other"), *[
        F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) if c == grid[0] else F.col(c) for c in grid])
    if len(grid) > 1:
        near = near.select("other", grid[0], F.explode(F.sequence(F.col(grid[1]) - 1, F.col(grid[1]) + 1)).alias(grid[1]))
    pairs = held.join(near, grid).where("block <= other").select("block", "other").distinct()
    sides = pairs.select("block", "other", F.explode(F.array_distinct(F.array("block", "other"))).alias("_side"))
    members = blocks.join(sides.withColumnRenamed("block", "first"), F.col("block") == F.col("_side")).select(
        "first", "other", "block", "position", "node", "copies", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        table = table.select(["block", "position", "node", "copies", "embedding"]).sort_by("position").combine_chunks()
        both = _Comparison(_units(table["embedding"].combine_chunks()), axes, table["copies"].to_numpy(),
                           threshold, epsilon)
        block = table["block"].to_numpy()
        split = int(np.searchsorted(block, block[0], side="right"))
        one, other = slice(0, split), slice(split, len(block))
        both.compare(one, other if split < len(block) else one)
        some, node = np.flatnonzero(both.links), table["node"].to_numpy()
        return pa.table({"node": node[some], "links": both.links[some], "root": node[both.root[some]]})

    found = members.groupBy("first", "other").applyInArrow(compare, "node long, links long, root long").checkpoint()
    reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (distinct.select("same", "node", "copies").join(links, "node", "left").join(reached, "node", "left")
             .select(F.col("same").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "node").alias("least")))
    result = rows.select("vec_id", "same").join(known, F.col("same") == F.col("_same"), "left")
    component = F.coalesce("least", "vec_id").cast("long")
    return result.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
