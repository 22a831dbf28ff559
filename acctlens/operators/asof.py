"""As-of joins: give each event the latest fact known at its time.

All events and facts of one key may be a large share of the table (an account can own a tenth
of all posts), so a key is parted by time.  Each part opens with the last fact of the parts
before it, and is then complete by itself: within a part, one window carries the facts on.
The opening facts come from one row per key and part, a table far smaller than the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, facts: DataFrame, *, key: str, event_time: Column, fact_time: Column,
                  out: str, part: str = "month") -> DataFrame:
    """Add ``out``, a struct of all columns of ``facts`` but ``key``, to every row of ``events``.

    It is the fact of the same key with the greatest ``fact_time`` at or before ``event_time``,
    NULL if there is none.  Times are ``timestamp_ntz``; no two facts of a key share one.  ``part``
    is the unit of time that a key is parted by: ``week``, ``month``, ``quarter`` or ``year``.  Events with a NULL
    key or time get NULL.
    """
    values = F.struct(*[F.col(c) for c in facts.columns if c != key])
    known = facts.where(fact_time.isNotNull()).select(
        F.col(key).alias("_key"), fact_time.alias("_at"), values.alias("_fact"))
    known = known.withColumn("_part", F.trunc(F.to_date("_at"), part))
    happened = events.select(F.struct("*").alias("_event"), F.col(key).alias("_key"), event_time.alias("_at"))
    happened = happened.withColumn("_part", F.trunc(F.to_date("_at"), part))

    # Every part that holds events or facts opens with the last fact of the parts before it.
    parts = (known.select("_key", "_part", F.struct("_at", "_fact").alias("_last"))
             .unionByName(happened.select("_key", "_part"), allowMissingColumns=True)
             .groupBy("_key", "_part").agg(F.max_by("_last", "_last._at").alias("_last")))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    opening = (parts.select("_key", "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_last"))
               .where("_last is not null").select("_key", "_part", "_last._at", "_last._fact"))

    rows = known.unionByName(opening).unionByName(happened, allowMissingColumns=True)
    so_far = (Window.partitionBy("_key", "_part").orderBy("_at", F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("_fact", F.last("_fact", ignorenulls=True).over(so_far)).where("_event is not null")
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    return found.select("_event.*", F.when(timed, F.col("_fact")).alias(out))
