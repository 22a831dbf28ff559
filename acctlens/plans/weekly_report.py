"""Weekly report jobs: Monday sample, movers, spotlight, exports and stored weekly tables.

Write jobs (``weekly_summary_refresh``, ``weekly_media_refresh``) keep the
stored weekly tables equal to recomputation: every report week whose stored rows
are missing or differ is (re)written with dynamic partition overwrite, so
backfills and restatements are covered and a rerun writes nothing.  Read-only report
queries (movers, spotlight, top posts, exports) never write.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.functions import labels
from acctlens.functions.exprs import as_date, date_lit, row_hash
from acctlens.operators import metrics, posts as post_ops, weekly
from acctlens.operators.metrics import WEEKLY_COLUMNS
from acctlens.operators.ordering import number_rows
from acctlens.operators.posts import WEEKLY_MEDIA_COLUMNS
from acctlens.plans import inputs
from acctlens.sources.csv_io import write_csv
from acctlens.sources.stored import overwrite_partitions, read_stored

REPORT_DATE = "2024-06-24"
TARGET = "vinoteca.daily"
AS_OF = "2024-07-01T12:00:00+09:00"
COMPARED = ("vinoteca.daily", "grape_and_glass", "cellar_notes_kr")

MEDIA_EXPORT_COLUMNS = ("name", "permalink", "media_type", "like_count", "comments_count",
                        "engagement", "timestamp", "caption")


def weekday_sample(spark: SparkSession, folder: str, *, periods: int = 7) -> DataFrame:
    """Monday snapshots with seven-snapshot changes."""
    return weekly.weekly_rows(inputs.snapshots(spark, folder), periods=periods)


def report_date_slice(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE) -> DataFrame:
    """Weekly rows of one report Monday."""
    return weekly.report_date_slice(weekday_sample(spark, folder), report_date)


def best_worst_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst seven-snapshot movers per Monday for followers, engagement rate and posts."""
    return weekly.best_worst_movers(weekday_sample(spark, folder))


def weekly_spotlight(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE,
                     target: str = TARGET) -> DataFrame:
    """Target, best and worst account per metric on one report Monday."""
    return weekly.weekly_spotlight(weekday_sample(spark, folder), report_date, target)


def weekly_report_cards(spark: SparkSession, folder: str, *, target: str = TARGET) -> DataFrame:
    """The printed spotlight cards of every report Monday."""
    return weekly.report_cards(weekday_sample(spark, folder), target)


def report_comparison_charts(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE) -> DataFrame:
    """Levels and changes of all accounts on a report Monday and the one before, for six charts."""
    return weekly.comparison_charts(weekday_sample(spark, folder), report_date)


def week_over_week(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE,
                   names: Sequence[str] = COMPARED) -> DataFrame:
    """Chosen accounts on a report Monday and seven days earlier."""
    snaps = inputs.snapshots(spark, folder)
    return weekly.week_over_week(metrics.enrich_snapshots(snaps), report_date, list(names))


def change_direction(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE) -> DataFrame:
    """Direction wording of every account's weekly follower change on a report Monday."""
    day = report_date_slice(spark, folder, report_date=report_date)
    return day.select("name", "followers_diff", labels.change_direction("followers_diff").alias("direction"))


def missing_report_weeks(spark: SparkSession, folder: str, *, as_of: str = AS_OF) -> DataFrame:
    """Calendar Mondays without a successful write, per weekly table."""
    calendar = weekly.report_calendar(spark, as_of)
    return weekly.missing_report_weeks(calendar, inputs.table(spark, folder, "report_log"))


def late_row_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weekly reports written before rows they depend on were loaded."""
    return weekly.late_row_impact(inputs.table(spark, folder, "daily_summary"),
                                  inputs.table(spark, folder, "report_log"))


def _export_summary(day: DataFrame, path: str) -> DataFrame:
    """Write one Monday's weekly rows as a single CSV in rank order; return them with their position."""
    numbered = number_rows(day, [F.col("rank").asc_nulls_last(), F.col("name").asc()])
    rows = numbered.select("position", *WEEKLY_COLUMNS)
    write_csv(rows.orderBy("position").select(*WEEKLY_COLUMNS), path,
              headers=labels.localized(WEEKLY_COLUMNS), single_file=True)
    return rows


def weekly_summary_export(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE,
                          out: str | None = None) -> DataFrame:
    """One report Monday's weekly summary as a single UTF-8 CSV with localised headers.

    The file holds the 29 weekly columns in position order (no index column);
    the returned rows carry the position too.
    """
    path = out or f"{workspace.run_dir(spark, 'weekly-summary-csv')}/weekly_summary_{report_date}"
    return _export_summary(report_date_slice(spark, folder, report_date=report_date), path)


def _export_media(week: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    rows = week.select(*MEDIA_EXPORT_COLUMNS)
    write_csv(rows.orderBy("permalink"), path, headers=labels.localized(MEDIA_EXPORT_COLUMNS),
              single_file=single_file)
    return rows


def weekly_media_export(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE,
                        out: str | None = None, single_file: bool = False) -> DataFrame:
    """One report week's posts with engagement as UTF-8 CSV with localised headers, a file per task."""
    path = out or f"{workspace.run_dir(spark, 'weekly-media-csv')}/weekly_media_{report_date}"
    week = post_ops.posts_in_week(inputs.posts(spark, folder, week=report_date), report_date)
    return _export_media(week, path, single_file)


def _due_weeks(rows: DataFrame, stored: DataFrame | None, col: str) -> list[datetime.date]:
    """Weeks whose stored rows differ from ``rows``: missing, restated or changed since.

    Weeks are compared by the number and hashes of their rows.  The list has
    one entry per report week, so it is small however large the tables grow.
    """
    def digest(df: DataFrame) -> DataFrame:
        row = row_hash(rows.columns).cast("decimal(38,0)")
        return df.groupBy(F.col(col).alias("week")).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("h"))

    now = digest(rows)
    due = now if stored is None else now.join(digest(stored), ["week", "n", "h"], "left_anti")
    return sorted(r["week"] for r in due.select("week").collect())


def _bring_up_to_date(spark: SparkSession, rows: DataFrame, path: str, name: str, col: str) -> DataFrame:
    """Rewrite the weeks of the table at ``path`` that differ from ``rows``, log them, return the table."""
    schema = rows.schema
    due = _due_weeks(rows, read_stored(spark, path, schema), col)
    if due:
        chosen = F.col(col).isin(*[date_lit(d) for d in due])
        overwrite_partitions(rows.where(chosen), path, col)
        _ledger_rows(spark, name, spark.read.schema(schema).parquet(path).where(chosen), col) \
            .write.mode("append").parquet(f"{path}_log")
    stored = read_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def _ledger_rows(spark: SparkSession, table_name: str, written: DataFrame, col: str) -> DataFrame:
    return (written.groupBy(F.col(col).alias("report_date")).agg(F.count(F.lit(1)).alias("row_count"))
            .select("report_date", F.lit(table_name).alias("table_name"),
                    F.current_timestamp().alias("written_at"), "row_count",
                    F.lit("ok").alias("status")))


def weekly_summary_refresh(spark: SparkSession, folder: str, *, table: str | None = None) -> DataFrame:
    """Bring the stored weekly summary up to date and return it.

    Every Monday whose stored rows differ from what the snapshots give now is
    written, partitioned by its date: missing weeks, and weeks that a late or
    restated snapshot changed.  A run without such weeks writes nothing.  The
    weeks written are logged beside the table.
    """
    path = table or f"{workspace.run_dir(spark, 'weekly-summary')}/weekly_summary"
    rows = weekly.weekly_rows(inputs.snapshots(spark, folder))
    return _bring_up_to_date(spark, rows, path, "weekly_summary", "date").select(*WEEKLY_COLUMNS)


def weekly_media_rows(spark: SparkSession, folder: str, *, as_of: str = AS_OF) -> DataFrame:
    """Every stored post with its report Monday and engagement, for calendar Mondays."""
    calendar = weekly.report_calendar(spark, as_of).select("report_date")
    tagged = post_ops.with_report_date(post_ops.post_engagement(inputs.posts(spark, folder)))
    return (tagged.join(F.broadcast(calendar), "report_date", "left_semi")
            .select(*WEEKLY_MEDIA_COLUMNS))


def weekly_media_refresh(spark: SparkSession, folder: str, *, as_of: str = AS_OF,
                         table: str | None = None) -> DataFrame:
    """Bring the stored weekly post table up to date, as ``weekly_summary_refresh`` does, and return it."""
    path = table or f"{workspace.run_dir(spark, 'weekly-media')}/weekly_media"
    rows = weekly_media_rows(spark, folder, as_of=as_of)
    return _bring_up_to_date(spark, rows, path, "weekly_media", "report_date").select(*WEEKLY_MEDIA_COLUMNS)


def weekly_report(spark: SparkSession, folder: str, *, report_date: str = REPORT_DATE,
                  target: str = TARGET, out: str | None = None) -> DataFrame:
    """Whole weekly report run for one Monday.

    Refreshes both stored weekly tables, then builds the spotlight and both CSV
    exports from them, and the top posts, under ``out``.  Returns one row per
    artifact with its location and row count.
    """
    from acctlens.plans.post_views import top_posts

    base = out or workspace.run_dir(spark, f"weekly-report-{report_date}")
    r = as_date(report_date)
    as_of = f"{r.isoformat()}T12:00:00+09:00"
    summary = weekly_summary_refresh(spark, folder, table=f"{base}/weekly_summary")
    media = weekly_media_refresh(spark, folder, as_of=as_of, table=f"{base}/weekly_media")
    day = weekly.report_date_slice(summary, report_date)    # one partition of each table
    week = media.where(F.col("report_date") == date_lit(r))
    spotlight = weekly.weekly_spotlight(day, report_date, target)
    spotlight.write.mode("overwrite").parquet(f"{base}/spotlight")
    best = top_posts(spark, folder, report_date=report_date, target=target)
    best.write.mode("overwrite").parquet(f"{base}/top_posts")
    s_rows = _export_summary(day, f"{base}/weekly_summary_{report_date}_csv")
    m_rows = _export_media(week, f"{base}/weekly_media_{report_date}_csv")
    parts = [
        ("weekly_summary", f"{base}/weekly_summary", day),
        ("weekly_media", f"{base}/weekly_media", week),
        ("spotlight", f"{base}/spotlight", spark.read.parquet(f"{base}/spotlight")),
        ("top_posts", f"{base}/top_posts", spark.read.parquet(f"{base}/top_posts")),
        ("weekly_summary_csv", f"{base}/weekly_summary_{report_date}_csv", s_rows),
        ("weekly_media_csv", f"{base}/weekly_media_{report_date}_csv", m_rows),
    ]
    out_df = None
    for name, where, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            date_lit(r).alias("report_date"), F.lit(name).alias("artifact"),
            F.lit(where).alias("location"), "n_rows")
        out_df = one if out_df is None else out_df.unionByName(one)
    return out_df
