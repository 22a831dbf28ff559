"""Accounts whose followers developed alike, for every account.

An account's series is its followers on every Monday, and two accounts are as similar as their
series correlate.  Comparing all pairs would cost the square of their number.  Instead, accounts
are hashed by the signs of random projections of their series, several times over with other
projections, and sorted by hash.  Each account is compared, exactly, with the ``BLOCK`` accounts
that share its place in some of the orders.  A crowd of accounts with one hash is cut into
blocks like any other, so no block grows with the table.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.operators.ordering import number_rows

#: Accounts compared with each other at a time, orders they are sorted in, and signs of a hash.
BLOCK, ORDERS, SIGNS = 2048, 12, 24
#: Similarities that agree in so many decimals are ties.
DECIMALS = 12


def weekly_shapes(snaps: DataFrame) -> DataFrame:
    """``name, shape``: followers on every Monday of the table, centred and scaled to length 1.

    A Monday takes the latest count up to that day; Mondays before the first one take the first.
    Accounts whose series is constant have no shape and are left out.
    """
    known = snaps.where("followers_count is not null")
    first, last = known.agg(F.min("date"), F.max("date")).first()
    schema = "name string, shape array<double>"
    if first is None:
        return snaps.sparkSession.createDataFrame([], schema)
    monday = first + datetime.timedelta(-first.weekday() % 7)
    weeks = max((last - monday).days // 7 + 1, 0)

    # The week that a snapshot counts for ends on the next Monday; its last snapshot stands for it.
    week = F.greatest(F.ceil(F.date_diff("date", F.lit(monday)) / 7), F.lit(0))
    closings = known.groupBy("name", week.alias("week")).agg(
        F.max(F.struct("date", "followers_count")).alias("closing"), F.min(F.struct("date", "followers_count")).alias("opening"))
    series = closings.groupBy("name").agg(
        F.min("opening").followers_count.alias("first"),
        F.sort_array(F.collect_list(F.struct("week", "closing.followers_count"))).alias("closings"))

    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("closings")
            week, count = (x.to_numpy() for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            values = np.full((len(lists), weeks + 1), np.nan)
            values[:, 0] = batch.column("first").to_numpy()
            inside = week < weeks
            values[row[inside], week[inside] + 1] = count[inside]
            at = np.maximum.accumulate(np.where(np.isnan(values), 0, np.arange(weeks + 1)), axis=1)
            values = np.take_along_axis(values, at, axis=1)[:, 1:]
            changing = (values != values[:, :1]).any(axis=1)
            values = values[changing] - values[changing].mean(axis=1, keepdims=True)
            values /= np.sqrt((values * values).sum(axis=1, keepdims=True))
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * weeks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("name").filter(pa.array(changing)), pa.ListArray.from_arrays(ends, values.ravel())],
                ["name", "shape"])

    return series.mapInArrow(shape, schema)


def _matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(shapes, pa.ChunkedArray):
        shapes = shapes.combine_chunks()
    return shapes.flatten().to_numpy().reshape(len(shapes), -1)


def nearest(shapes: np.ndarray, names: np.ndarray, peers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, other row and similarity of the ``peers`` most similar others; ties go to the first names."""
    order = np.argsort(names, kind="stable")
    close = np.round(np.clip(shapes @ shapes[order].T, -1, 1), DECIMALS)
    close[order, np.arange(len(order))] = -np.inf
    take = min(peers, len(names) - 1)
    if take <= 0:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    picked = np.argsort(-close, axis=1, kind="stable")[:, :take]
    row = np.repeat(np.arange(len(names)), take)
    return row, order[picked.ravel()], close[row, picked.ravel()]


def similar_accounts(snaps: DataFrame, peers: int = 5, seed: int = 7) -> DataFrame:
    """The ``peers`` most similar accounts of each account: ``name, peer, position, similarity``."""
    shapes = weekly_shapes(snaps).checkpoint()
    weeks, common = shapes.select(F.posexplode("shape").alias("week", "x")).groupBy("week").agg(
        F.avg("x").alias("x")).agg(F.count(F.lit(1)), F.sort_array(F.collect_list(F.struct("week", "x"))).x).first()
    # Most accounts grow; what tells them apart is how they leave the common shape.
    planes = np.random.default_rng(seed).normal(size=(weeks, ORDERS * SIGNS))
    middle, bits = np.array(common), 1 << np.arange(SIGNS, dtype=np.int64)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = ((_matrix(batch.column("shape")) - middle) @ planes > 0).reshape(-1, ORDERS, SIGNS)
            for order, code in enumerate((signs @ bits).T):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(code), order, np.int32)), pa.array(code)],
                    ["name", "shape", "sorting", "code"])

    if not weeks:
        return shapes.sparkSession.createDataFrame([], "name string, peer string, position long, similarity double")
    coded = shapes.mapInArrow(hashed, "name string, shape array<double>, sorting int, code long")
    placed = number_rows(coded, [F.col("code"), F.col("name")], by=["sorting"])

    def compare(table: pa.Table) -> pa.Table:
        names = np.array([n.encode() for n in table["name"].to_pylist()], dtype=object)
        row, other, close = nearest(_matrix(table["shape"]), names, peers)
        return pa.table({"name": table["name"].take(pa.array(row)), "peer": table["name"].take(pa.array(other)),
                         "similarity": pa.array(close)})

    found = placed.groupBy("sorting", F.floor((F.col("position") - 1) / BLOCK).alias("block")).applyInArrow(
        compare, "name string, peer string, similarity double")
    best = Window.partitionBy("name").orderBy(F.desc("similarity"), "peer")
    return (found.groupBy("name", "peer").agg(F.max("similarity").alias("similarity"))
            .withColumn("position", F.row_number().over(best).cast("long")).where(F.col("position") <= peers)
            .select("name", "peer", "position", "similarity"))
