"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges(a, b)``: ``node, component``.

    Edges are turned into stars step by step.  First each node's larger neighbours are tied
    to its smallest neighbour, then its smaller ones; the graph keeps its components and
    settles after a few steps, about the logarithm of the longest path.  Each step is cut off
    from the ones before it by a checkpoint, so a lost executor repeats one step only.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = tidy(edges).checkpoint()
    before = state(now)
    while before[0]:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = tidy(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        joined = wide.join(low, "a")
        now = tidy(joined.select("b", "m").toDF("a", "b").union(low.select("a", "m").toDF("a", "b"))).checkpoint()
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
