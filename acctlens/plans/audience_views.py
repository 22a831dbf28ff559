"""Jobs on how audiences and engagement develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.functions.exprs import percent_of
from acctlens.operators import breaks, half_life, outlook, similar
from acctlens.operators.asof import latest_before
from acctlens.plans import inputs


def post_rate_at_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement rate of every stored post against the audience it was published to.

    That is its account's followers at the latest snapshot before the upload.  A day's snapshot
    shows the account at 09:00 wall-clock time, when the daily fetch runs.
    """
    posts = inputs.posts(spark, folder).select("permalink", "name", "timestamp", "like_count", "comments_count")
    snaps = (inputs.snapshots(spark, folder, columns=("followers_count",)).where("followers_count is not null")
             .select("name", F.col("date").alias("snapshot_date"), "followers_count"))
    fetched = F.col("snapshot_date").cast("timestamp_ntz") + F.expr("interval 9 hours")
    rated = latest_before(posts, snaps, key="name", event_time=F.col("timestamp"), fact_time=fetched, out="audience")
    return rated.select(
        "permalink", "name", "timestamp", "audience.snapshot_date", "audience.followers_count",
        percent_of(F.col("like_count") + F.col("comments_count"), "audience.followers_count").alias("post_rate"))


def engagement_half_life(spark: SparkSession, folder: str) -> DataFrame:
    """Age at which every landed post had half of the likes and comments it has reached."""
    return half_life.engagement_half_life(inputs.table(spark, folder, "media_fetches"))


def follower_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which an account's followers grew at one level, for every account."""
    return breaks.follower_breaks(inputs.snapshots(spark, folder, columns=("followers_count",)))


def similar_accounts(spark: SparkSession, folder: str, *, peers: int = 5) -> DataFrame:
    """The accounts whose followers developed most like each account's, to compare it with."""
    workspace.shared_dir(spark)
    return similar.similar_accounts(inputs.snapshots(spark, folder, columns=("followers_count",)), peers)


def follower_outlook(spark: SparkSession, folder: str, *, mondays: int = 4) -> DataFrame:
    """Every account's followers forecast for next Monday, and the forecasts for the latest Mondays beside what came."""
    workspace.shared_dir(spark)
    latest = inputs.table(spark, folder, "daily_summary").agg(F.max("date")).first()[0]
    return outlook.follower_outlook(inputs.snapshots(spark, folder, columns=("followers_count",)), latest, mondays)
