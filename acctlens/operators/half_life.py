"""How fast posts collect engagement, from repeated fetches of their counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions.isotonic import isotonic


def first_reach(ages: Column, values: Column, level: Column) -> Column:
    """Smallest age at which a non-decreasing series, joined by straight lines, reaches ``level``.

    NULL if its first value lies above ``level`` already, or its last one below.
    """
    after = F.array_position(F.transform(values, lambda v: v >= level), True).cast("int")

    def at(series: Column, i: Column) -> Column:
        return F.get(series, i - 1)

    step = F.try_divide(level - at(values, after - 1), at(values, after) - at(values, after - 1))
    between = at(ages, after - 1) + step * (at(ages, after) - at(ages, after - 1))
    return F.when((after == 1) & (at(values, after) == level), at(ages, after).cast("double")).when(after > 1, between)


def engagement_half_life(fetches: DataFrame) -> DataFrame:
    """Per post: the age in days at which it had half of the likes and comments it has reached.

    Counts can fall between fetches, so each post's series is first replaced by the closest one
    that never falls.  A day's last fetch with both counts stands for the day; days before the
    upload are left out.  Name and upload time are those of the newest fetch, whatever its counts.
    ``half_life_days`` is NULL if the first known value is above half of the last, or the last is 0.
    """
    engagement = F.col("like_count") + F.col("comments_count")
    days = fetches.groupBy("media_id", "date").agg(
        F.max(F.struct("fetched_at", "name", "timestamp")).alias("seen"),
        F.max(F.when(engagement.isNotNull(), F.struct("fetched_at", engagement.alias("engagement")))).alias("counted"))
    posts = days.groupBy("media_id").agg(
        F.max(F.struct("date", "seen")).seen.alias("seen"),
        F.sort_array(F.collect_list(F.when(F.col("counted").isNotNull(), F.struct("date", "counted.engagement"))))
        .alias("series"))
    age = lambda day: F.date_diff(day.date, F.to_date("seen.timestamp"))
    aged = posts.withColumn("series", F.filter("series", lambda day: age(day) >= 0)).where(F.size("series") > 0).select(
        "media_id", "seen.name", F.transform("series", age).alias("ages"),
        isotonic(F.transform("series", lambda day: day.engagement)).alias("repaired"))
    final = F.element_at("repaired", -1)
    half_life = F.when(final > 0, first_reach(F.col("ages"), F.col("repaired"), final / 2))
    return aged.select("media_id", "name", F.size("ages").cast("long").alias("n_ages"),
                       F.element_at("ages", -1).cast("long").alias("last_age"), final.alias("final_engagement"),
                       half_life.alias("half_life_days"))
