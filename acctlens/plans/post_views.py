"""Jobs behind the post feed, weekly post lists and top posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.operators import hashtags, posts as post_ops, retention
from acctlens.operators.posts import POST_COLUMNS
from acctlens.plans import inputs
from acctlens.schemas import LATEST_MEDIA
from acctlens.sources.csv_io import read_csv, write_csv

REPORT_DATE = "2024-06-24"
TARGET = "vinoteca.daily"
FIRST_MONDAY, LAST_MONDAY = "2024-01-08", "2024-07-01"


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Newest landed fetch of every post."""
    return post_ops.latest_posts(inputs.table(spark, folder, "media_fetches"))


def post_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Likes plus comments of every stored post."""
    return (post_ops.post_engagement(inputs.posts(spark, folder))
            .select("permalink", "name", "like_count", "comments_count", "engagement"))


def post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored posts per account."""
    return post_ops.post_counts(inputs.posts(spark, folder))


def post_feed(spark: SparkSession, folder: str, *, sort_key: str = "like_count") -> DataFrame:
    """Every account's posts, most liked first (or by another ``sort_key``), numbered per account."""
    return post_ops.post_feed(inputs.posts(spark, folder), sort_key=sort_key)


def post_page(spark: SparkSession, folder: str, *, account: str = TARGET, n_view: int = 3,
              offset: int = 10, sort_key: str = "date") -> DataFrame:
    """One page of an account's posts: the newest, most liked or most commented."""
    return post_ops.post_page(inputs.posts(spark, folder), account, n_view=n_view, offset=offset,
                              sort_key=sort_key)


def media_display(spark: SparkSession, folder: str) -> DataFrame:
    """Display URL and kind of every stored post."""
    return post_ops.media_display(inputs.posts(spark, folder))


def post_browser(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with its display fields and its place by newest, most liked and most commented."""
    return post_ops.post_browser(inputs.posts(spark, folder))


def posts_in_week(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE) -> DataFrame:
    """Posts of one report week with engagement."""
    week = post_ops.posts_in_week(inputs.posts(spark, folder, week=report_date), report_date)
    return week.select("permalink", "name", "timestamp", "like_count", "comments_count",
                       "engagement", "media_type", "caption")


def posts_with_followers(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE) -> DataFrame:
    """One week's posts with the account's followers on the report Monday and the post rate."""
    week = post_ops.posts_in_week(inputs.posts(spark, folder, week=report_date), report_date)
    snaps = inputs.snapshots(spark, folder)
    rated = post_ops.posts_with_followers(week, snaps, report_date)
    return rated.select("permalink", "name", "engagement", "followers_count", "post_rate")


def _week_rated(spark: SparkSession, folder: str, report_date: str) -> DataFrame:
    week = post_ops.posts_in_week(inputs.posts(spark, folder, week=report_date), report_date)
    snaps = inputs.snapshots(spark, folder)
    return post_ops.posts_with_followers(week, snaps, report_date)


def top_posts(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE,
              target: str = TARGET, k: int = 3) -> DataFrame:
    """Top posts of a report week by rate, overall and for the target account."""
    return post_ops.top_posts(_week_rated(spark, folder, report_date), k=k, target=target)


def weekly_top_posts(spark: SparkSession, folder: str, *, first: str = FIRST_MONDAY,
                     last: str = LAST_MONDAY, k: int = 3) -> DataFrame:
    """Top posts by rate for every report Monday at once."""
    rated = post_ops.rate_posts(inputs.posts(spark, folder), inputs.snapshots(spark, folder))
    return post_ops.weekly_top_posts(rated, k=k, first=first, last=last)


def post_engagement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every stored post on its report Monday's followers."""
    rated = post_ops.rate_posts(inputs.posts(spark, folder), inputs.snapshots(spark, folder))
    return rated.select("permalink", "report_date", "post_rate")


def weekly_post_activity(spark: SparkSession, folder: str, *, first: str = FIRST_MONDAY,
                         last: str = LAST_MONDAY) -> DataFrame:
    """Posts, engagement and mean post rate per account and report week."""
    return post_ops.weekly_post_activity(inputs.posts(spark, folder), inputs.snapshots(spark, folder),
                                         first=first, last=last)


def approx_weekly_posters(spark: SparkSession, folder: str, *, first: str = FIRST_MONDAY,
                          last: str = LAST_MONDAY) -> DataFrame:
    """Approximate posting accounts and posts per report week."""
    return post_ops.approx_weekly_posters(inputs.posts(spark, folder), first=first, last=last)


def csv_round_trip(spark: SparkSession, folder: str, *, out: str | None = None) -> DataFrame:
    """Export stored posts to headered CSV and read them back with the declared schema."""
    path = out or f"{workspace.run_dir(spark, 'posts-csv')}/posts"
    write_csv(inputs.posts(spark, folder).select(*POST_COLUMNS), path)
    return read_csv(spark, path, LATEST_MEDIA)


#: A hashtag starts with a letter, digit or underscore of any script; marks may follow.
HASHTAG = r"#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)"


def hashtag_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, accounts and mean engagement rate of every caption hashtag, whatever its case.

    A post counts once for each of its hashtags; posts without a rate count
    among the posts but not in the mean.
    """
    posts = inputs.posts(spark, folder)
    tags = F.array_distinct(F.transform(F.regexp_extract_all("caption", F.lit(HASHTAG), F.lit(1)), F.lower))
    tagged = posts.select("permalink", "name", F.explode(tags).alias("hashtag"))
    rates = post_engagement_rate(spark, folder).select("permalink", "post_rate")
    return (tagged.join(rates, "permalink", "left").groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("name").alias("n_accounts"),
                 F.count("post_rate").alias("n_rated"), F.avg("post_rate").alias("mean_post_rate")))


def hashtag_sets(spark: SparkSession, folder: str, *, share: float = 0.005) -> DataFrame:
    """Hashtags used together in at least ``share`` of all tagged posts, with their mean engagement rate."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all("caption", F.lit(HASHTAG), F.lit(1)), F.lower))
    posts = inputs.posts(spark, folder).select("permalink", "name", tags.alias("tags"))
    rates = post_engagement_rate(spark, folder).select("permalink", "post_rate")
    return hashtags.hashtag_sets(posts.join(rates, "permalink", "left"), share)


def retained_posters(spark: SparkSession, folder: str, *, table: str | None = None) -> DataFrame:
    """Accounts that posted in one month and in another, for every pair of months.

    The daily summaries behind it are written to ``table``; ``retention.retained`` answers any other
    two periods from there.
    """
    table = table or f"{workspace.run_dir(spark, 'daily-posters')}/summaries"
    retention.daily_posters(inputs.posts(spark, folder)).sortWithinPartitions("day").write.mode("overwrite").parquet(table)
    return retention.retained_by_month(spark.read.parquet(table))
