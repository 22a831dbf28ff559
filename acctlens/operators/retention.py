"""How many accounts that posted in one period also posted in another, from small daily summaries.

A day's summary is a sketch of the accounts that posted on it.  Sketches of days can be united
into any period and two periods intersected, so no post is read again.  Below ``2 ** SIZE``
accounts the counts are exact; above, they are off by less than one percent as a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 14


def daily_posters(posts: DataFrame) -> DataFrame:
    """One sketch of posting accounts per upload day: ``day, posters``."""
    return posts.groupBy(F.to_date("timestamp").alias("day")).agg(F.theta_sketch_agg("name", SIZE).alias("posters"))


def in_both(first: Column, second: Column) -> list[Column]:
    """``posters_a, posters_b, posters_both`` of two periods' sketches."""
    a, b = F.theta_sketch_estimate(first), F.theta_sketch_estimate(second)
    both = F.theta_sketch_estimate(F.theta_intersection(first, second))
    return [a.alias("posters_a"), b.alias("posters_b"), F.least(a, b, both).alias("posters_both")]


def retained(summaries: DataFrame, first: Column, second: Column) -> DataFrame:
    """The counts of any two periods, each a condition on ``day``; periods may overlap."""
    def period(days: Column) -> Column:
        none = F.theta_sketch_agg(F.lit(None).cast("string"), SIZE)
        return F.coalesce(F.theta_union_agg(F.when(days, F.col("posters")), SIZE), none)
    return summaries.agg(period(first).alias("a"), period(second).alias("b")).select(*in_both(F.col("a"), F.col("b")))


def retained_by_month(summaries: DataFrame) -> DataFrame:
    """The counts of every pair of calendar months with posts."""
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.theta_union_agg("posters", SIZE).alias("posters"))
    a, b = (months.select(F.col("month").alias(f"month_{x}"), F.col("posters").alias(x)) for x in "ab")
    return a.join(b, F.col("month_a") < F.col("month_b")).select("month_a", "month_b", *in_both(F.col("a"), F.col("b")))
