"""Peer groups: focus-versus-peers comparisons and per-group leaderboards.

Group lists are kept by hand, so member names are normalised (trimmed and
lower-cased) before they are matched to snapshot names, and each member counts
once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.operators.ordering import number_rows

BLANKS = " \t\n\x0b\x0c\r"


def group_members(groups: DataFrame, group: str | None = None) -> DataFrame:
    """Distinct ``(group_name, name)`` with names trimmed and lower-cased."""
    df = groups if group is None else groups.where(F.col("group_name") == F.lit(group))
    return (df.select("group_name", F.lower(F.btrim(F.col("name"), F.lit(BLANKS))).alias("name"))
            .where(F.col("name").isNotNull()).distinct())


def peer_accounts(snaps: DataFrame, groups: DataFrame, focus: str, *, group: str = "core") -> DataFrame:
    """Comparison accounts for ``focus``: scope ``all`` (every tracked name) and the preset group."""
    everyone = snaps.select("name").distinct().withColumn("scope", F.lit("all"))
    members = group_members(groups, group).select(F.lit(group).alias("scope"), "name")
    return (everyone.select("scope", "name").unionByName(members)
            .where(F.col("name") != F.lit(focus)).select("scope", "name"))


def comparison_roles(groups: DataFrame, focus: str, *, group: str = "core") -> DataFrame:
    """``role`` ``focus`` for the focus account and ``peer`` for the group's other members."""
    spark = groups.sparkSession
    focus_row = spark.range(1).select(F.lit("focus").alias("role"), F.lit(focus).alias("name"))
    peers = (group_members(groups, group).where(F.col("name") != F.lit(focus))
             .select(F.lit("peer").alias("role"), "name"))
    return focus_row.unionByName(peers)


def comparison_set(snaps: DataFrame, groups: DataFrame, focus: str, *, group: str = "core") -> DataFrame:
    """Every snapshot (date, followers) of the focus account and its peers, labelled by role."""
    roles = comparison_roles(groups, focus, group=group)
    return (roles.join(snaps.select("name", "date", "followers_count"), "name", "inner")
            .select("role", "name", "date", "followers_count"))


def group_rollup(latest: DataFrame, groups: DataFrame) -> DataFrame:
    """Latest-day totals per group plus a grand-total row (``group_name`` NULL).

    An account in two groups counts in both groups but once in the total.
    The latest-day rows are read once: each row joined to its memberships is
    tagged with the totals it feeds (its group, and the grand total for one
    row per account), and a single aggregation produces every row.
    """
    members = group_members(groups)
    joined = latest.join(members, "name", "left")
    once = F.row_number().over(Window.partitionBy("name").orderBy(F.col("group_name").asc_nulls_first())) == 1
    targets = F.array_compact(F.array(
        F.when(F.col("group_name").isNotNull(),
               F.struct(F.col("group_name").alias("g"), F.lit(False).alias("total"))),
        F.when(F.col("_once"), F.struct(F.lit(None).cast("string").alias("g"), F.lit(True).alias("total")))))
    tagged = (joined.withColumn("_once", once)
              .withColumn("_t", F.explode(targets)))
    return (tagged.groupBy(F.col("_t.g").alias("group_name"), F.col("_t.total").alias("_total"))
            .agg(F.count(F.lit(1)).alias("n_accounts"),
                 F.sum("followers_count").alias("followers_sum"),
                 F.sum("like_count").alias("likes_sum"),
                 F.avg("engagementrate").alias("avg_engagementrate"))
            .select("group_name", "n_accounts", "followers_sum", "likes_sum", "avg_engagementrate"))


def group_leaderboard(latest: DataFrame, groups: DataFrame) -> DataFrame:
    """Per-group positions on the latest day, keeping the global rank beside them."""
    joined = (latest.select("name", "rank", "followers_count", "engagementrate")
              .join(group_members(groups), "name", "inner"))
    numbered = number_rows(joined, [F.col("rank").asc_nulls_last(), F.col("name").asc()],
                           by=["group_name"], out="group_position")
    return numbered.select("group_name", "name", "group_position", "rank",
                           "followers_count", "engagementrate")


def posts_of_accounts(posts: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Posts whose account is a member of ``group`` (semi join; a member listed twice counts once)."""
    members = group_members(groups, group).select("name")
    return posts.join(members, "name", "left_semi")
