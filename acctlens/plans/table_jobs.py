"""Jobs that run one building block over the stored tables.

Scans, sinks, projections, groupings and pivots are the pieces the reports are
made of; each job here applies one of them to whole tables, so the piece can be
run, timed and checked on its own.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.functions import labels
from acctlens.operators import accounts, groups as group_ops, metrics, tables, weekly
from acctlens.operators.accounts import LEADERBOARD_COLUMNS
from acctlens.operators.metrics import SUMMARY_COLUMNS, WEEKLY_COLUMNS
from acctlens.operators.ordering import number_rows
from acctlens.operators.snapshots import SNAPSHOT_COLUMNS
from acctlens.plans import inputs
from acctlens.sources import csv_io, stored
from acctlens.sources.tables import scan_query as run_query
from acctlens.sources.tables import scan_table as read_table

MEDIA_TYPES = ("IMAGE", "VIDEO", "CAROUSEL_ALBUM")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot table read with its declared schema (missing required columns fail)."""
    return read_table(spark, folder, "daily_summary")


def scan_query(spark: SparkSession, folder: str, *, start: str = "2024-06-17",
               end: str = "2024-06-24") -> DataFrame:
    """Posts uploaded in ``[start, end)`` through a parameterised SQL query."""
    query = ("SELECT * FROM {posts} WHERE timestamp >= CAST(:start AS TIMESTAMP_NTZ) "
             "AND timestamp < CAST(:end AS TIMESTAMP_NTZ)")
    return run_query(spark, query, views={"posts": read_table(spark, folder, "latest_media")},
                     args={"start": f"{start} 00:00:00", "end": f"{end} 00:00:00"})


def sink_append(spark: SparkSession, folder: str, *, table: str | None = None) -> DataFrame:
    """Append the newest Monday's weekly rows to a table (created if needed) and return the table."""
    path = table or f"{workspace.run_dir(spark, 'weekly-append')}/weekly_summary"
    rows = weekly.weekly_rows(inputs.snapshots(spark, folder))
    newest = rows.select(F.max("date")).scalar()
    stored.append_table(rows.where(F.col("date") == newest), path)
    return spark.read.parquet(path).select(*WEEKLY_COLUMNS)


def sink_csv(spark: SparkSession, folder: str, *, out: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the latest-day leaderboard as CSV with localised headers; return it read back.

    Several tasks write a file each, unless a small table is wanted as a single file.
    """
    from acctlens.plans.account_views import leaderboard

    board = leaderboard(spark, folder)
    path = out or f"{workspace.run_dir(spark, 'leaderboard-csv')}/leaderboard"
    headers = labels.localized(board.columns)
    csv_io.write_csv(board.orderBy("position"), path, headers=headers, single_file=single_file)
    return csv_io.read_csv(spark, path, board.schema, headers=headers)


def normalize_times(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts with ``date`` as a day and ``timestamp`` as UTC+9 wall-clock time."""
    return tables.normalize_times(read_table(spark, folder, "latest_media"))


def select_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Name, date and the metric columns (rank, counts, ratios, rates) of enriched snapshots."""
    enriched = metrics.enrich_snapshots(inputs.snapshots(spark, folder))
    return enriched.select("name", "date", *metrics.metric_columns(enriched))


def select_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Name, date and every numeric snapshot column except the id: the trend features."""
    snaps = inputs.snapshots(spark, folder)
    return snaps.select("name", "date", *metrics.numeric_features(snaps))


def localize_columns(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """The change summary under localised column names."""
    return labels.localize_columns(metrics.change_summary(inputs.snapshots(spark, folder), periods=(periods,)))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day rows projected onto the leaderboard's display columns (lenient)."""
    latest = accounts.latest_snapshot(metrics.enrich_snapshots(inputs.snapshots(spark, folder)),
                                      inputs.latest_date(spark, folder))
    return tables.project_columns(latest, list(LEADERBOARD_COLUMNS), strict=False)


def drop_null_changes(spark: SparkSession, folder: str, *,
                      changes=("followers_diff", "engagementrate_pct_change")) -> DataFrame:
    """Change-summary rows where every chosen change is known, as a change chart plots them."""
    summary = metrics.change_summary(inputs.snapshots(spark, folder))
    return summary.na.drop(subset=list(changes))


def attach_changes(spark: SparkSession, folder: str, *, periods: int = 1) -> DataFrame:
    """Every resolved snapshot row with its derived metrics and changes beside it."""
    keep = [c for c in SNAPSHOT_COLUMNS if c not in SUMMARY_COLUMNS]
    return metrics.change_summary(inputs.snapshots(spark, folder, columns=None), periods=(periods,), keep=keep)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct snapshot dates."""
    return tables.distinct_values(read_table(spark, folder, "daily_summary"), "date")


def grid_group(spark: SparkSession, folder: str, *, by=("group_name", "tier"),
               values=("followers_count", "engagementrate"), funcs=("sum", "avg", "min", "max")) -> DataFrame:
    """Latest-day accounts grouped by chosen columns, with subtotals and a grand total.

    ``group_name`` is the peer group and ``tier`` the follower tier; any
    snapshot column serves too.  An account counts in each of its groups but
    once in the grand total, which also holds accounts without a group.
    """
    by, total = list(by), 2 ** len(by) - 1
    latest = (accounts.latest_snapshot(metrics.enrich_snapshots(inputs.snapshots(spark, folder)),
                                       inputs.latest_date(spark, folder))
              .withColumn("tier", accounts.follower_tier("followers_count")))
    if "group_name" not in by:
        return tables.grid_group(latest, by, values, funcs)
    members = group_ops.group_members(inputs.table(spark, folder, "account_groups"))
    grouped = tables.grid_group(latest.join(members, "name", "inner"), by, values, funcs)
    everyone = tables.grid_group(latest.withColumn("group_name", F.lit(None).cast("string")), by, values, funcs)
    return grouped.where(F.col("level") < total).unionByName(everyone.where(F.col("level") == total))


def grid_pivot(spark: SparkSession, folder: str, *, types=MEDIA_TYPES) -> DataFrame:
    """Stored posts per account and media type: one column per listed type, and ``other`` for the rest."""
    kind = F.when(F.col("media_type").isin(*types), F.col("media_type")).otherwise(F.lit("other"))
    posts = inputs.posts(spark, folder).withColumn("media_type", kind)
    columns = [*types, "other"]
    wide = tables.grid_pivot(posts, ["name"], "media_type", "permalink", columns, func="count")
    return wide.select("name", *[F.coalesce(F.col(t), F.lit(0)).alias(t.lower()) for t in columns])


def ordered_comparison(spark: SparkSession, folder: str, *, report_date: str = "2024-06-24",
                       names=("vinoteca.daily", "grape_and_glass", "cellar_notes_kr"),
                       metric: str = "followers_count") -> DataFrame:
    """Week-over-week rows in chart order (date, then ascending metric, then name), numbered."""
    rows = weekly.week_over_week(metrics.enrich_snapshots(inputs.snapshots(spark, folder)),
                                 report_date, list(names))
    numbered = number_rows(rows, [F.col("date").asc(), F.col(metric).asc_nulls_last(), F.col("name").asc()])
    return numbered.select("position", *rows.columns)


def report_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report Mondays from the anchor up to noon (UTC+9) of the latest snapshot date."""
    last = read_table(spark, folder, "daily_summary").agg(F.max("date")).first()[0]
    as_of = datetime.datetime.combine(last, datetime.time(12), weekly.REPORT_ZONE)
    return weekly.report_calendar(spark, as_of)
