"""Account views: latest snapshot, leaderboard, status card, lookups and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions.exprs import date_lit
from acctlens.operators.metrics import SUMMARY_COLUMNS
from acctlens.operators.ordering import number_rows
from acctlens.operators.snapshots import COUNTERS, PROFILE


def latest_date(snaps: DataFrame):
    """The global latest snapshot date, as a scalar subquery column."""
    return snaps.select(F.max("date")).scalar()


def latest_snapshot(snaps: DataFrame, latest=None) -> DataFrame:
    """Rows on the single latest date of the whole table.

    The date is global, not per account: an account missing that day drops
    out.  ``latest`` defaults to ``max(date)`` of ``snaps`` as a scalar
    subquery; callers that hold the raw table can pass its cheaper
    single-column maximum (resolution never removes a date).  With
    day-clustered resolution the filter reaches the Parquet scan.
    """
    return snaps.where(F.col("date") == (latest if latest is not None else latest_date(snaps)))


LEADERBOARD_COLUMNS = ("rank", "name", "followers_count", "follows_count", "media_count",
                       "like_count", "comments_count", "like_media_ratio",
                       "comments_media_ratio", "engagementrate")


def leaderboard(latest_enriched: DataFrame) -> DataFrame:
    """Latest-day leaderboard: position by rank (NULLs last), ties by name, ten display columns."""
    cols = latest_enriched.select(*LEADERBOARD_COLUMNS)
    numbered = number_rows(cols, [F.col("rank").asc_nulls_last(), F.col("name").asc()])
    return numbered.select("position", *LEADERBOARD_COLUMNS)


CARD_STEMS = ("rank", "followers", "follows", "media", "like", "comments", "engagementrate")


def account_card(summary: DataFrame, *, profiles: DataFrame | None = None, n_accounts=None,
                 latest=None) -> DataFrame:
    """Status card for every account on the latest date.

    ``summary`` holds the change summary over all snapshots.  Profile fields
    come from ``profiles`` (resolved snapshots; only the latest day is read,
    as the date filter reaches their scan) or, when it is None, from
    ``summary`` itself.  ``n_accounts`` (distinct names over all snapshots)
    and ``latest`` default to scalar subqueries over ``summary``; callers
    holding the raw table can pass cheaper ones (resolution never removes a
    name or a date).
    """
    if n_accounts is None:
        n_accounts = summary.select(F.count_distinct("name")).scalar()
    if latest is None:
        latest = latest_date(summary)
    card = latest_snapshot(summary, latest)
    if profiles is not None:
        day = latest_snapshot(profiles, latest).select("name", "date", *PROFILE)
        card = card.join(day, ["name", "date"], "inner")
    return card.select(
        "name", "date", *PROFILE, n_accounts.alias("n_accounts"), "rank", *COUNTERS, "engagementrate",
        *[f"{s}_diff" for s in CARD_STEMS], *[f"{s}_pct_change" for s in CARD_STEMS])


def account_lookup(summary: DataFrame, account: str) -> DataFrame:
    """Full history of one account; an unknown name gives no rows."""
    return summary.where(F.col("name") == F.lit(account)).select(*SUMMARY_COLUMNS)


def account_date_range(summary: DataFrame, accounts: Sequence[str], first, last) -> DataFrame:
    """Chosen accounts within ``[first, last]``; changes still use history before ``first``."""
    return (summary.where(F.col("name").isin(*accounts)
                          & F.col("date").between(date_lit(first), date_lit(last)))
            .select(*SUMMARY_COLUMNS))


def trend_series(summary: DataFrame, first, last, *, accounts: Sequence[str] | None = None,
                 levels: Sequence[str] = ("followers_count", "engagementrate"),
                 changes: Sequence[str] = ("followers_diff", "engagementrate_pct_change")) -> DataFrame:
    """Long ``(name, date, metric, value)`` series for charts.

    Level rows are kept even when NULL.  Change rows exist only for snapshots
    where every chosen change is non-NULL, so each plotted change series has
    the same points.
    """
    df = summary.where(F.col("date").between(date_lit(first), date_lit(last)))
    if accounts is not None:
        df = df.where(F.col("name").isin(*accounts))
    df = df.select("name", "date", *[F.col(c).cast("double").alias(c) for c in (*levels, *changes)])
    long_levels = df.unpivot(["name", "date"], list(levels), "metric", "value")
    parts = long_levels
    if changes:
        complete = F.lit(True)
        for c in changes:
            complete = complete & F.col(c).isNotNull()
        long_changes = df.where(complete).unpivot(["name", "date"], list(changes), "metric", "value")
        parts = parts.unionByName(long_changes)
    return parts.select("name", "date", "metric", "value")


def engagement_rate_quantiles(enriched: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Per date: number of rates, and approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per task, so one date's
    values are never gathered in one place.  ``accuracy = 10000`` bounds the
    rank error by ``n / 10000``.
    """
    rates = enriched.select("date", "engagementrate")
    return (rates.groupBy("date")
            .agg(F.count("engagementrate").alias("n"),
                 F.percentile_approx("engagementrate", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("engagementrate", 0.9, accuracy).alias("p90")))


def followers_pivot(snaps: DataFrame, *, n_dates: int = 7, dates: DataFrame | None = None) -> DataFrame:
    """Followers over the ``n_dates`` latest snapshot dates, one column per date.

    The latest dates are found with a top-k over distinct dates (bounded by
    ``n_dates``) and turned into a day index with a broadcast join; the pivot
    then has a fixed set of columns known before the data is read.  ``dates``
    may supply the snapshot dates from the unresolved table (the same set).
    """
    dates = (dates if dates is not None else snaps).select("date").distinct()
    w = Window.orderBy(F.col("date").desc())
    latest = (dates.orderBy(F.col("date").desc()).limit(n_dates)
              .withColumn("_d", (F.row_number().over(w) - 1).cast("int")))
    # The cutoff is a scalar subquery, so the date filter reaches the scan
    # below the resolution window and older days are never read.
    cutoff = latest.select(F.min("date")).scalar()
    picked = (snaps.where(F.col("date") >= cutoff).select("name", "date", "followers_count")
              .join(F.broadcast(latest), "date", "inner"))
    wide = picked.groupBy("name").pivot("_d", list(range(n_dates))).agg(F.first("followers_count"))
    return wide.select("name", *[F.col(str(i)).cast("long").alias(f"followers_d{i}")
                                 for i in range(n_dates)])



def follower_tier(followers) -> "F.Column":
    """Order of magnitude of a follower count: 0 for 0-9, 1 for 10-99, ...; NULL stays NULL."""
    c = F.col(followers) if isinstance(followers, str) else followers
    return F.when(c >= 0, (F.length(c.cast("string")) - 1).cast("int"))


def follower_tiers(latest_enriched: DataFrame) -> DataFrame:
    """Leaderboard rows grouped by follower tier, with a grand-total row (``level`` 1).

    A rollup over the tier gives the per-tier rows and the total in one
    aggregation with partial aggregates per task.
    """
    from acctlens.operators.tables import grid_group

    tiers = latest_enriched.withColumn("tier", follower_tier("followers_count"))
    out = grid_group(tiers, ["tier"], ["followers_count", "like_count", "engagementrate"],
                     ("sum", "avg", "max"))
    return out.select("tier", F.col("level").cast("int").alias("level"),
                      F.col("n_rows").alias("n_accounts"),
                      F.col("followers_count_sum").alias("followers_sum"),
                      F.col("followers_count_max").alias("followers_max"),
                      F.col("like_count_sum").alias("likes_sum"),
                      F.col("engagementrate_avg").alias("avg_engagementrate"))
