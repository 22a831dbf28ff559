"""Hashtags that are used together.

The sets are mined level by level: a set is extended by each tag that enough of its posts also
hold, and at once by all tags that every one of these posts holds.  A block of tags that is always
pasted whole is thus one step and one result, not one for each of its parts.  Sets without enough
posts are not extended, as no larger set can have more.

Posts with the same tags are one row with a count, so popular combinations cost nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens import workspace


def frequent_sets(uses: DataFrame, least: int) -> DataFrame:
    """``members, tags`` of rows ``tags, n``: each set found in ``least`` posts, with the tags of each row it lies in.

    A set is left out if all its posts hold a further tag.  ``tags`` are sorted lists, each once.
    """
    rows = uses.select(F.array().cast("array<string>").alias("members"), "tags", "n")
    levels = [rows.where("false")]
    while True:
        longer = rows.withColumn("tag", F.explode(F.array_except("tags", "members")))
        beside = (longer.select("members", "tag", "n", F.explode("tags").alias("other"))
                  .groupBy("members", "tag", "other").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        # Whatever stands in all posts of the extended set belongs to it.
        closed = beside.groupBy("members", "tag").agg(
            F.max("n").alias("most"), F.collect_list(F.struct("other", "n")).alias("others")).select(
            "members", "tag", F.expr("sort_array(transform(filter(others, o -> o.n = most), o -> o.other))").alias("found"))
        known = reduce(DataFrame.union, [level.select("members") for level in levels]).distinct()
        steps = (closed.groupBy("found").agg(F.min(F.struct("members", "tag")).alias("step"))
                 .join(known.withColumnRenamed("members", "found"), "found", "left_anti")
                 .select("found", "step.members", "step.tag"))
        rows = longer.join(steps, ["members", "tag"]).select(F.col("found").alias("members"), "tags", "n").checkpoint()
        if rows.isEmpty():
            return reduce(DataFrame.union, levels).select("members", "tags")
        levels.append(rows)


def hashtag_sets(posts: DataFrame, share: float = 0.005) -> DataFrame:
    """Sets of two or more hashtags that stand together in at least ``share`` of all tagged posts.

    ``posts`` has ``name``, ``tags`` (each once) and ``post_rate``, one row per post.  The result has
    one row per set: its tags, and how many posts, accounts and rated posts hold them all, with the
    mean rate.  A set is listed only if no further tag stands in each of its posts.
    """
    workspace.shared_dir(posts.sparkSession)
    used = (posts.where(F.size("tags") > 0).groupBy(F.sort_array("tags").alias("tags"), "name")
            .agg(F.count(F.lit(1)).alias("n"), F.count("post_rate").alias("rated"), F.sum("post_rate").alias("rates"))
            .checkpoint())
    uses = used.groupBy("tags").agg(F.sum("n").alias("n")).checkpoint()
    # The smallest count that reaches the share; the margin is for the product's last digits.
    tagged = uses.agg(F.sum("n")).first()[0] or 0
    least = max(1, -int(-(tagged * share - 1e-6) // 1))
    sets = frequent_sets(uses, least).where(F.size("members") > 1)
    return sets.join(used, "tags").groupBy("members").agg(
        F.sum("n").alias("n_posts"), F.count_distinct("name").alias("n_accounts"), F.sum("rated").alias("n_rated"),
        F.try_divide(F.sum("rates"), F.sum("rated")).alias("mean_post_rate")).select(
        F.array_join("members", " ").alias("hashtags"), F.size("members").cast("long").alias("n_hashtags"),
        "n_posts", "n_accounts", "n_rated", "mean_post_rate")
