"""Jobs behind the status and trend views and the per-snapshot metric tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions import labels
from acctlens.operators import accounts, metrics, snapshots as snap_ops
from acctlens.operators.metrics import METRICS, change_columns
from acctlens.operators.snapshots import COUNTERS, PROFILE, SNAPSHOT_COLUMNS
from acctlens.plans import inputs

FOCUS_ACCOUNTS = ("vinoteca.daily", "grape_and_glass", "cellar_notes_kr")


def snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account and day: the latest load, exact repeats collapsed."""
    return inputs.snapshots(spark, folder, columns=None).select(*SNAPSHOT_COLUMNS)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots on the single latest date of the whole table."""
    snaps = inputs.snapshots(spark, folder)
    latest = accounts.latest_snapshot(snaps, inputs.latest_date(spark, folder))
    return latest.select("name", "date", "id", *COUNTERS)


def daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Follower rank of every account on every date (ties share the lowest rank)."""
    snaps = inputs.snapshots(spark, folder).select("name", "date", "followers_count")
    return metrics.daily_rank(snaps)


def engagement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement rate of every resolved snapshot."""
    snaps = inputs.snapshots(spark, folder)
    return metrics.engagement_rate(snaps).select("name", "date", "engagementrate")


def count_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Likes and comments per post for every resolved snapshot."""
    snaps = inputs.snapshots(spark, folder)
    for a in ("like", "comments"):
        snaps = metrics.count_ratio(snaps, a, "media")
    return snaps.select("name", "date", "like_media_ratio", "comments_media_ratio")


def enrich_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved snapshots with rank, engagement rate and per-post ratios."""
    snaps = inputs.snapshots(spark, folder)
    return metrics.enrich_snapshots(snaps).select("name", "date", *COUNTERS, *metrics.DERIVED)


def change_summary(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Enriched snapshots with absolute and percent changes of all nine metrics."""
    return metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,))


def period_diff(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Absolute change of every metric against ``periods`` rows earlier."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,), funcs=("diff",))
    return summary.select("name", "date", *change_columns(METRICS, ("diff",)))


def period_pct_change(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Percent change of every metric against ``periods`` rows earlier, NULLs carried forward."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,),
                                     funcs=("pct_change",))
    return summary.select("name", "date", *change_columns(METRICS, ("pct_change",)))


def rank_movement(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Rank and rank movement (positive when climbing) against ``periods`` rows earlier."""
    snaps = inputs.snapshots(spark, folder).select("name", "date", "followers_count")
    ranked = metrics.daily_rank(snaps)
    moved = metrics.add_changes(ranked, periods=(periods,), funcs=("diff",), metrics=["rank"])
    return moved.select("name", "date", "rank", "rank_diff")


def multi_period_changes(spark: SparkSession, folder: str, *, periods: Sequence[int] = (1, 7)) -> DataFrame:
    """Changes for several periods at once, each column suffixed with its period."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=tuple(periods))
    return summary.select("name", "date", *change_columns(METRICS, metrics.FUNCS, tuple(periods)))


def calendar_period_change(spark: SparkSession, folder: str, *, days: int = 7) -> DataFrame:
    """Changes against the same account exactly ``days`` calendar days earlier."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=(days,), calendar_days=True)
    return summary.select("name", "date", *change_columns())


def fill_changes(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Change summary with every missing change set to 0."""
    return metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,), fill=True)


def account_card(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Status card of every account on the latest date: profile, rank, KPIs and changes."""
    stored = inputs.table(spark, folder, "daily_summary")
    summary = metrics.change_summary(inputs.resolved(stored), periods=(periods,))
    return accounts.account_card(summary, profiles=inputs.resolved(stored, PROFILE),
                                 n_accounts=stored.select(F.count_distinct("name")).scalar(),
                                 latest=accounts.latest_date(stored.select("date")))


def kpi_labels(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Formatted status-card texts with units for every account."""
    return labels.kpi_texts(account_card(spark, folder, periods=periods))


def status_card_texts(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """All seven figures of every status card as texts with units, each with its change."""
    stored = inputs.table(spark, folder, "daily_summary")
    summary = metrics.change_summary(inputs.resolved(stored), periods=(periods,))
    return labels.card_texts(accounts.latest_snapshot(summary, accounts.latest_date(stored.select("date"))))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day leaderboard ordered by follower rank."""
    stored = inputs.table(spark, folder, "daily_summary")
    latest = accounts.latest_snapshot(metrics.enrich_snapshots(inputs.resolved(stored)),
                                      accounts.latest_date(stored.select("date")))
    return accounts.leaderboard(latest)


def follower_tier_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day leaderboard grouped by follower tier (order of magnitude) with a grand total."""
    snaps = inputs.snapshots(spark, folder)
    latest = accounts.latest_snapshot(metrics.enrich_snapshots(snaps), inputs.latest_date(spark, folder))
    return accounts.follower_tiers(latest)


def account_lookup(spark: SparkSession, folder: str, *, account: str = "grape_and_glass",
                   periods: int = 1) -> DataFrame:
    """Full enriched history with changes for one account."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,))
    return accounts.account_lookup(summary, account)


def account_date_range(spark: SparkSession, folder: str, *,
                       names: Sequence[str] = FOCUS_ACCOUNTS,
                       first: str = "2024-03-01", last: str = "2024-03-31",
                       periods: int = 7) -> DataFrame:
    """Chosen accounts over a date range with changes that use earlier history."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,))
    return accounts.account_date_range(summary, names, first, last)


def trend_series(spark: SparkSession, folder: str, *, first: str = "2024-04-01",
                 last: str = "2024-06-30", periods: int = 1,
                 levels: Sequence[str] = ("followers_count", "engagementrate"),
                 changes: Sequence[str] = ("followers_diff", "engagementrate_pct_change"),
                 names: Sequence[str] | None = None) -> DataFrame:
    """Long-format level and change series per account and date."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,))
    return accounts.trend_series(summary, first, last, accounts=names, levels=levels, changes=changes)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of accounts and dates, and the largest valid change period."""
    return snap_ops.distinct_counts(inputs.table(spark, folder, "daily_summary").select("name", "date"))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date per account and overall."""
    return snap_ops.date_bounds(inputs.table(spark, folder, "daily_summary").select("name", "date"))


def account_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts in name order with the id of their latest row."""
    return snap_ops.account_roster(inputs.table(spark, folder, "daily_summary"))


def snapshot_gaps(spark: SparkSession, folder: str, *, periods: int = 7) -> DataFrame:
    """Per account: snapshot coverage, gaps and how many row lags span more than the period."""
    return snap_ops.snapshot_gaps(inputs.snapshots(spark, folder), periods=periods)


def name_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(id, name) pairs where a name changed under one id or a name has several ids."""
    return snap_ops.name_id_conflicts(inputs.table(spark, folder, "daily_summary"))


def engagement_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of engagement rates per date."""
    snaps = inputs.snapshots(spark, folder)
    return accounts.engagement_rate_quantiles(metrics.engagement_rate(snaps))


def followers_pivot(spark: SparkSession, folder: str, *, n_dates: int = 7) -> DataFrame:
    """Followers over the latest snapshot dates, one column per date."""
    return accounts.followers_pivot(inputs.snapshots(spark, folder), n_dates=n_dates,
                                    dates=inputs.table(spark, folder, "daily_summary").select("date"))


def date_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Korean and dashed labels for every snapshot date."""
    dates = inputs.table(spark, folder, "daily_summary").select("date").distinct()
    return labels.date_labels(dates)


def week_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Week-of-month label for every snapshot date."""
    dates = inputs.table(spark, folder, "daily_summary").select("date").distinct()
    return labels.week_of_month(dates)
