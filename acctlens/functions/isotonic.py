"""Isotonic regression of an array column, as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def isotonic(values: Column) -> Column:
    """The non-decreasing array with the least sum of squared differences from ``values``.

    Neighbours that fall are pooled into blocks of one mean.  Each value starts a block and takes
    in the blocks before it for as long as their mean is greater than its own.
    """
    blocks = "array<struct<total: double, n: int>>"

    def mean(block: Column) -> Column:
        return block.total / block.n

    def take_in(state: Column, before: Column) -> Column:
        """Walk back over earlier blocks: pool those above the new one, keep the rest."""
        pooled = F.struct((state.new.total + before.total).alias("total"), (state.new.n + before.n).alias("n"))
        falls = (F.size(state.kept) == 0) & (mean(before) > mean(state.new))
        return F.struct(F.when(falls, pooled).otherwise(state.new).alias("new"),
                        F.when(falls, state.kept).otherwise(F.concat(F.array(before), state.kept)).alias("kept"))

    def add(done: Column, value: Column) -> Column:
        new = F.struct(value.cast("double").alias("total"), F.lit(1).alias("n"))
        start = F.struct(new.alias("new"), F.array().cast(blocks).alias("kept"))
        walked = F.aggregate(F.reverse(done), start, take_in)
        return F.concat(walked.kept, F.array(walked.new))

    pooled = F.aggregate(values, F.array().cast(blocks), add)
    return F.flatten(F.transform(pooled, lambda b: F.array_repeat(mean(b), b.n)))
