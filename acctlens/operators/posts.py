"""Post tables: newest fetch per post, engagement, feeds, pages and weekly top posts.

A post's report week is ``[R - 7 days 00:00, R 00:00)`` of upload wall-clock
time, ``R`` being a Monday, so each post belongs to exactly one week.  Its
engagement rate divides likes plus comments by the account's followers on
``R`` (not on the upload day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions.exprs import date_lit, in_week, is_monday, percent_of, report_monday
from acctlens.functions.labels import korean_date
from acctlens.operators.ordering import number_rows

POST_COLUMNS = ("permalink", "media_id", "name", "timestamp", "date", "like_count",
                "comments_count", "media_type", "media_url", "caption")
WEEKLY_MEDIA_COLUMNS = ("report_date", "permalink", "name", "timestamp", "date", "like_count",
                        "comments_count", "engagement", "media_type", "media_url", "caption")

NO_MEDIA_URL = "about:blank#no-image"


def resolve_posts(raw: DataFrame) -> DataFrame:
    """One row per permalink: the stored row with the latest fetch ``date``.

    Rows sharing permalink and date are copies, so any of them will do.  The
    window is keyed by permalink, which spreads evenly however many posts one
    account has, and its top-1 filter lets Spark drop older rows before the
    shuffle.
    """
    w = Window.partitionBy("permalink").orderBy(F.col("date").desc())
    return raw.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def latest_posts(fetches: DataFrame) -> DataFrame:
    """Newest fetch of every post from landed post fetches.

    Per permalink the fetch with the greatest ``date``, then the greatest
    ``fetched_at``; exact repeats count once and an edited caption is kept as
    fetched.
    """
    w = Window.partitionBy("permalink").orderBy(F.col("date").desc(), F.col("fetched_at").desc())
    return (fetches.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*POST_COLUMNS))


def post_engagement(posts: DataFrame) -> DataFrame:
    """``engagement = like_count + comments_count``; NULL if either count is hidden."""
    return posts.withColumn("engagement", F.col("like_count") + F.col("comments_count"))


def post_counts(posts: DataFrame) -> DataFrame:
    """Number of distinct posts per account (partial counts before the shuffle)."""
    return posts.groupBy("name").agg(F.count_distinct("permalink").alias("n_posts"))


FEED_KEYS = ("like_count", "comments_count", "date")


def post_feed(posts: DataFrame, *, sort_key: str = "like_count") -> DataFrame:
    """Every account's posts, largest ``sort_key`` first, numbered per account without gaps.

    ``sort_key`` is ``like_count`` (default), ``comments_count`` or ``date``
    (newest fetch first).  Ties go by permalink; NULL keys go last.  The
    numbering splits a large account across tasks (see ``number_rows``).
    """
    if sort_key not in FEED_KEYS:
        raise ValueError(f"sort_key must be one of {FEED_KEYS}")
    cols = posts.select("name", "permalink", "like_count", "comments_count", "timestamp", "date")
    numbered = number_rows(cols, [F.col(sort_key).desc_nulls_last(), F.col("permalink").asc()],
                           by=["name"])
    return numbered.select("name", "position", "permalink", "like_count", "comments_count", "timestamp")


def post_page(posts: DataFrame, account: str, *, n_view: int = 3, offset: int = 0,
              sort_key: str = "date") -> DataFrame:
    """A page of ``n_view`` consecutive posts of ``account`` from ``offset``, newest first.

    Newest means latest fetch ``date``, then latest upload time, then
    permalink.  ``sort_key`` can also be ``like_count`` or ``comments_count``,
    largest first and hidden counts last.  The offset is clamped to ``max(n -
    n_view, 0)`` so the last page is always full when the account has enough
    posts.  The account's posts are numbered by a distributed sort, so a deep
    page costs what a shallow one does.
    """
    if n_view < 1 or offset < 0:
        raise ValueError("n_view must be >= 1 and offset >= 0")
    if sort_key not in FEED_KEYS:
        raise ValueError(f"sort_key must be one of {FEED_KEYS}")
    cols = ("permalink", "timestamp", "media_type", "like_count", "comments_count", "caption")
    order = [F.col(sort_key).desc_nulls_last()]
    if sort_key == "date":
        order.append(F.col("timestamp").desc())
    numbered = number_rows(posts.where(F.col("name") == F.lit(account)).select(*cols, "date"),
                           [*order, F.col("permalink").asc()])
    start = min(offset, max(numbered.count() - n_view, 0))
    return (numbered.where(F.col("position").between(start + 1, start + n_view))
            .select("position", *cols))


def _display_fields() -> list[Column]:
    return [F.coalesce(F.col("media_url"), F.lit(NO_MEDIA_URL)).alias("display_url"),
            F.when(F.col("media_type") == "VIDEO", F.lit("video")).otherwise(F.lit("image")).alias("display_kind")]


def media_display(posts: DataFrame) -> DataFrame:
    """Display URL with a placeholder for missing media, and video or image."""
    return posts.select("permalink", *_display_fields())


def post_browser(posts: DataFrame) -> DataFrame:
    """Display fields of every post and its place in its account's three orders.

    Any page of an order is a run of consecutive positions.  Only keys and
    counts are sorted; captions and addresses join the positions at the end.
    """
    by_key = F.col("permalink").asc()
    orders = {"newest_position": [F.col("date").desc(), F.col("timestamp").desc(), by_key],
              "liked_position": [F.col("like_count").desc_nulls_last(), by_key],
              "commented_position": [F.col("comments_count").desc_nulls_last(), by_key]}
    placed = posts.select("permalink", "name", "date", "timestamp", "like_count", "comments_count")
    for position, order in orders.items():
        placed = number_rows(placed, order, by=["name"], out=position)
    shown = posts.select("permalink", "name", korean_date(F.to_date("timestamp")).alias("upload_label"),
                         *_display_fields(), "like_count", "comments_count", "caption")
    return (shown.join(placed.select("permalink", *orders), "permalink")
            .join(post_counts(posts), "name")
            .select("permalink", "name", "n_posts", *orders, "upload_label", "display_url", "display_kind",
                    "like_count", "comments_count", "caption"))


def posts_in_week(posts: DataFrame, report_date, *, inclusive: str = "left") -> DataFrame:
    """Posts uploaded in report week ``report_date`` with their engagement."""
    return post_engagement(posts.where(in_week("timestamp", report_date, inclusive)))


def with_report_date(posts: DataFrame) -> DataFrame:
    """Tag every post with its report Monday."""
    return posts.withColumn("report_date", report_monday("timestamp"))


def posts_with_followers(week_posts: DataFrame, snaps: DataFrame, report_date) -> DataFrame:
    """Join one week's posts to the account's followers on report Monday ``R``.

    Posts of accounts without a snapshot on ``R`` drop out (inner join).
    ``post_rate = 100 * engagement / followers_count``.
    """
    on_r = snaps.where(F.col("date") == date_lit(report_date)).select("name", "followers_count")
    return (post_engagement(week_posts).join(on_r, "name", "inner")
            .withColumn("post_rate", percent_of("engagement", "followers_count").cast("double")))


def rate_posts(posts: DataFrame, snaps: DataFrame) -> DataFrame:
    """Every post with its report Monday and its rate on that Monday's followers.

    Posts whose account has no snapshot on their Monday drop out.  Only
    Monday snapshots can match, so the others are dropped before the join
    (and, with day-clustered resolution, before the snapshot shuffle).  The
    join key ``(name, report_date)`` spreads a large account's posts over its
    weeks.
    """
    tagged = with_report_date(post_engagement(posts))
    followers = (snaps.where(is_monday("date"))
                 .select("name", F.col("date").alias("report_date"), "followers_count"))
    return (tagged.join(followers, ["name", "report_date"], "inner")
            .withColumn("post_rate", percent_of("engagement", "followers_count").cast("double")))


def top_posts(rated: DataFrame, *, k: int = 3, target: str | None = None) -> DataFrame:
    """Top ``k`` posts by ``post_rate``, overall (scope ``all``) and for ``target``.

    NULL rates are not ranked; ties go by permalink.  Each scope is a top-k
    (each task keeps only its best ``k`` rows before the final merge).
    """
    ranked = rated.where(F.col("post_rate").isNotNull())
    order = [F.col("post_rate").desc(), F.col("permalink").asc()]
    scopes = [F.lit("all")]
    if target is not None:
        scopes.append(F.when(F.col("name") == F.lit(target), F.lit("target")))
    both = ranked.withColumn("scope", F.explode(F.array_compact(F.array(*scopes))))
    w = Window.partitionBy("scope").orderBy(*order)
    return (both.withColumn("position", F.row_number().over(w).cast("long"))
            .where(F.col("position") <= k)
            .select("scope", "position", "permalink", "name", "like_count", "comments_count", "post_rate"))


def weekly_top_posts(rated: DataFrame, *, k: int = 3, first=None, last=None) -> DataFrame:
    """Top ``k`` posts by rate for every report Monday between ``first`` and ``last``.

    ``row_number() <= k`` per Monday is planned as a group limit, so each task
    forwards at most ``k`` rows per Monday to the shuffle.
    """
    df = rated.where(F.col("post_rate").isNotNull())
    if first is not None:
        df = df.where(F.col("report_date") >= date_lit(first))
    if last is not None:
        df = df.where(F.col("report_date") <= date_lit(last))
    w = Window.partitionBy("report_date").orderBy(F.col("post_rate").desc(), F.col("permalink").asc())
    return (df.withColumn("position", F.row_number().over(w).cast("long"))
            .where(F.col("position") <= k)
            .select("report_date", "position", "permalink", "name", "post_rate"))


def weekly_post_activity(posts: DataFrame, snaps: DataFrame, *, first=None, last=None) -> DataFrame:
    """Posting activity per account and report week.

    Per ``(name, report_date)``: posts uploaded that week, their summed
    engagement (hidden counts ignored), the account's followers on the report
    Monday (NULL without a snapshot) and the mean post rate on those
    followers.  Posts are aggregated per account and week before the join, so
    a prolific account adds one row per week to the join, not one per post.
    """
    df = with_report_date(post_engagement(posts))
    if first is not None:
        df = df.where(F.col("report_date") >= date_lit(first))
    if last is not None:
        df = df.where(F.col("report_date") <= date_lit(last))
    weekly = df.groupBy("name", "report_date").agg(
        F.count_distinct("permalink").alias("n_posts"),
        F.sum("engagement").alias("engagement_sum"),
        F.count("engagement").alias("_rated"))
    followers = (snaps.where(is_monday("date"))
                 .select("name", F.col("date").alias("report_date"), "followers_count"))
    joined = weekly.join(followers, ["name", "report_date"], "left")
    # The mean of 100 * e / f over a week's rated posts is 100 * sum(e) / (n * f).
    mean_rate = F.try_divide(F.lit(100) * F.col("engagement_sum"),
                             F.col("_rated") * F.col("followers_count")).cast("double")
    return joined.select("name", "report_date", "n_posts", "engagement_sum", "followers_count",
                         F.when(F.col("_rated") > 0, mean_rate).alias("avg_post_rate"))


def approx_weekly_posters(posts: DataFrame, *, first=None, last=None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct posting accounts and posts per report week (HyperLogLog++).

    Sketches merge across tasks, so the cost is one pass with no shuffle of
    the posts themselves.
    """
    df = with_report_date(posts)
    if first is not None:
        df = df.where(F.col("report_date") >= date_lit(first))
    if last is not None:
        df = df.where(F.col("report_date") <= date_lit(last))
    return (df.groupBy("report_date")
            .agg(F.approx_count_distinct("name", rsd).cast("long").alias("posters"),
                 F.approx_count_distinct("permalink", rsd).cast("long").alias("posts")))
