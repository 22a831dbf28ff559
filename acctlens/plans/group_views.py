"""Jobs comparing an account with its peer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions.exprs import date_lit
from acctlens.operators import accounts, businesses, groups as group_ops, metrics
from acctlens.plans import inputs

FOCUS = "grape_and_glass"
GROUP = "core"


def peer_accounts(spark: SparkSession, folder: str, *, focus: str = FOCUS, group: str = GROUP) -> DataFrame:
    """All tracked accounts, and the preset group's members, minus the focus account."""
    return group_ops.peer_accounts(inputs.table(spark, folder, "daily_summary"),
                                   inputs.table(spark, folder, "account_groups"), focus, group=group)


def comparison_set(spark: SparkSession, folder: str, *, focus: str = FOCUS, group: str = GROUP) -> DataFrame:
    """Focus account and peers with every snapshot's followers, labelled by role."""
    return group_ops.comparison_set(inputs.snapshots(spark, folder),
                                    inputs.table(spark, folder, "account_groups"), focus, group=group)


def account_trend_compare(spark: SparkSession, folder: str, *, focus: str = FOCUS, group: str = GROUP,
                          first: str = "2024-04-01", last: str = "2024-06-30",
                          periods: int = 7) -> DataFrame:
    """Followers and seven-snapshot growth of the focus account against its peers."""
    roles = group_ops.comparison_roles(inputs.table(spark, folder, "account_groups"), focus, group=group)
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,))
    picked = summary.where(F.col("date").between(date_lit(first), date_lit(last)))
    return (roles.join(picked, "name", "inner")
            .select("role", "name", "date", "followers_count", "followers_diff", "followers_pct_change"))


def _latest_enriched(spark: SparkSession, folder: str) -> DataFrame:
    snaps = inputs.snapshots(spark, folder)
    return accounts.latest_snapshot(metrics.enrich_snapshots(snaps), inputs.latest_date(spark, folder))


def group_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day totals per peer group with a grand total."""
    return group_ops.group_rollup(_latest_enriched(spark, folder),
                                  inputs.table(spark, folder, "account_groups"))


def group_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day positions within each peer group beside the global rank."""
    return group_ops.group_leaderboard(_latest_enriched(spark, folder),
                                       inputs.table(spark, folder, "account_groups"))


def posts_of_accounts(spark: SparkSession, folder: str, *, group: str = GROUP) -> DataFrame:
    """Stored posts of one peer group's accounts."""
    found = group_ops.posts_of_accounts(inputs.posts(spark, folder),
                                        inputs.table(spark, folder, "account_groups"), group)
    return found.select("permalink", "name", "timestamp", "like_count", "comments_count")


#: Audience sizes and the followers from which they start.
AUDIENCES = (("s", None), ("m", 1_000), ("l", 10_000), ("xl", 100_000))


def leaderboard_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day accounts per peer group and audience size, with their mean engagement rates.

    An account counts in each of its groups; the row without a group name
    holds every account once.
    """
    latest = _latest_enriched(spark, folder).select("name", "followers_count", "engagementrate")
    members = group_ops.group_members(inputs.table(spark, folder, "account_groups"))
    rows = (latest.join(members, "name").select("group_name", *latest.columns)
            .unionByName(latest.withColumn("group_name", F.lit(None).cast("string"))))
    size = F.when(F.col("followers_count").isNull(), F.lit("unknown"))
    for name, least in reversed(AUDIENCES):
        size = size.otherwise(F.lit(name)) if least is None else size.when(F.col("followers_count") >= least, F.lit(name))
    names = [name for name, _ in AUDIENCES]
    return rows.withColumn("size", size).groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        *[F.count(F.when(F.col("size") == s, 1)).alias(f"n_{s}") for s in [*names, "unknown"]],
        *[F.avg(F.when(F.col("size") == s, F.col("engagementrate"))).alias(f"rate_{s}") for s in names])


def same_business(spark: SparkSession, folder: str, *, most_ids: int = 20) -> DataFrame:
    """The business of every account id, from all names, websites and pictures it ever had."""
    columns = ["id", "name", "website", "profile_picture_url"]
    profiles = inputs.table(spark, folder, "daily_summary").select(*columns).unionByName(
        inputs.table(spark, folder, "account_snapshots").select(*columns))
    return businesses.same_business(profiles, most_ids)
