"""Building the stored tables from landed fetches.

Account fetches and post fetches land several times a day, with retries,
repeats and late arrivals.  The daily table takes one account fetch per
account and day (the latest) and sums likes and comments over the account's
post fetches of that day; the post table keeps each post's newest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.operators.posts import POST_COLUMNS, latest_posts
from acctlens.operators.snapshots import COUNTERS, PROFILE

DAILY_COLUMNS = ("id", "name", "date") + COUNTERS + PROFILE


def latest_per(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (copies count once)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def resolve_account_fetches(fetches: DataFrame) -> DataFrame:
    """Latest account fetch per ``(name, date)``."""
    return latest_per(fetches, ["name", "date"], "fetched_at")


def resolve_post_fetches(fetches: DataFrame) -> DataFrame:
    """Latest fetch of each post per fetch day ``(permalink, date)``."""
    return latest_per(fetches, ["permalink", "date"], "fetched_at")


def daily_rollup(account_fetches: DataFrame, post_fetches: DataFrame, *, resolved: bool = False) -> DataFrame:
    """Daily snapshots from landed fetches.

    One row per account fetch ``(name, date)``; ``like_count`` and
    ``comments_count`` are sums over that account's post fetches of the same
    day (NULLs ignored, 0 when there are none).  Post fetches of accounts
    without an account fetch that day are dropped.  Post sums are aggregated
    per ``(name, date)`` before the join, so a prolific account contributes
    one row per day to the join, not one per post.

    ``resolved`` says that both tables hold the latest fetches only, so that
    they need not be searched for them again.
    """
    accounts = account_fetches if resolved else resolve_account_fetches(account_fetches)
    sums = ((post_fetches if resolved else resolve_post_fetches(post_fetches))
            .groupBy("name", "date")
            .agg(F.sum("like_count").alias("like_count"),
                 F.sum("comments_count").alias("comments_count")))
    joined = accounts.join(sums, ["name", "date"], "left")
    return joined.select(
        "id", "name", "date", "follows_count", "followers_count", "media_count",
        F.coalesce(F.col("like_count"), F.lit(0)).cast("long").alias("like_count"),
        F.coalesce(F.col("comments_count"), F.lit(0)).cast("long").alias("comments_count"),
        *PROFILE)


def merge_latest_posts(stored: DataFrame, landed_fetches: DataFrame) -> DataFrame:
    """Stored posts upserted with the newest landed fetch of each post.

    The landed row wins when its fetch date is on or after the stored date;
    posts seen only in the landing area are inserted.
    """
    landed = latest_posts(landed_fetches).withColumn("_landed", F.lit(1))
    both = stored.select(*POST_COLUMNS).withColumn("_landed", F.lit(0)).unionByName(landed)
    w = Window.partitionBy("permalink").orderBy(F.col("date").desc(), F.col("_landed").desc())
    return both.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*POST_COLUMNS)
