"""Resolved inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctlens.functions.exprs import in_week
from acctlens.operators import accounts
from acctlens.operators.posts import resolve_posts
from acctlens.operators.snapshots import COUNTERS, resolve_snapshots
from acctlens.sources.tables import scan_table


METRIC_INPUTS = ("id",) + COUNTERS


def snapshots(spark: SparkSession, folder: str, *, columns: tuple[str, ...] | None = METRIC_INPUTS) -> DataFrame:
    """Stored daily snapshots resolved to the latest load per account and day.

    Only ``name``, ``date``, ``loaded_at`` and ``columns`` are resolved (the id
    and the five counters by default, which is all the metric jobs read);
    ``columns=None`` resolves every column, profile text included.
    """
    return resolved(scan_table(spark, folder, "daily_summary"), columns)


def resolved(raw: DataFrame, columns: tuple[str, ...] | None = METRIC_INPUTS) -> DataFrame:
    """``snapshots`` of a stored table that is open already, for jobs that use it several times."""
    if columns is not None:
        raw = raw.select("name", "date", *columns, "loaded_at")
    return resolve_snapshots(raw)


def posts(spark: SparkSession, folder: str, *, week=None) -> DataFrame:
    """Stored posts resolved to the latest fetch date per permalink.

    With a report Monday as ``week``, only posts with some stored row uploaded
    in that week are resolved, all their rows included; the upload time is
    filtered in the scan.
    """
    raw = scan_table(spark, folder, "latest_media")
    if week is not None:
        touched = raw.where(in_week("timestamp", week)).select("permalink").distinct()
        raw = raw.join(touched, "permalink", "left_semi")
    return resolve_posts(raw)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_table(spark, folder, name)


def latest_date(spark: SparkSession, folder: str):
    """Latest snapshot date as a scalar subquery over the stored table's date column."""
    return accounts.latest_date(scan_table(spark, folder, "daily_summary").select("date"))
