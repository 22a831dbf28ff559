"""Changes of every account and day, kept stored, so that cards and reports look rows up.

Computing a change needs an account's history and everybody's ranks.  Here that is done once per
landed batch, from the earliest day that differs, and a card or a report reads its rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.functions.exprs import date_lit, row_hash
from acctlens.operators import metrics
from acctlens.operators.snapshots import COUNTERS
from acctlens.sources.stored import COMPRESSION, is_complete, overwrite_partitions
from acctlens.streaming import jobs

SHOWN = ("rank", "engagementrate", "followers_diff", "followers_pct_change", "rank_diff")


def _first_difference(a: DataFrame, b: DataFrame):
    """The earliest date on which two tables hold other accounts or counters, or None.

    Only one sum of row hashes per date and table is compared.
    """
    def days(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("date").agg(F.sum(row_hash(["name", *COUNTERS]).cast("decimal(38,0)")).alias(name))
    differs = ~F.col("_a").eqNullSafe(F.col("_b"))
    return days(a, "_a").join(days(b, "_b"), "date", "full").where(differs).agg(F.min("date")).first()[0]


def look_up(spark: SparkSession, base: str, *, account: str | None = None, date=None) -> DataFrame:
    """Stored changes of one account, one day or both; no history is computed.

    A day is a partition of its own, and an account's rows are found by the names' range in each file.
    """
    rows = spark.read.parquet(f"{base}/changes").select(*metrics.SUMMARY_COLUMNS)
    if date is not None:
        rows = rows.where(F.col("date") == date_lit(date))
    return rows if account is None else rows.where(F.col("name") == account)


def stored_changes(spark: SparkSession, folder: str, *, base: str | None = None,
                   files_per_batch: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Fold landed fetches into the stored changes and return the rows that this added or altered.

    A landed snapshot also alters its account's next changes and other accounts' ranks of its day.
    ``base`` holds the daily table, the changes and the streams' progress; a second run over the
    same fetches returns nothing.

    New rows and the list of alterations are staged before the stored table is touched.  A run
    that stopped after that is finished first and its list returned; fetches that landed since
    then wait for the next run.
    """
    base = base or workspace.run_dir(spark, "stored-changes")
    daily, table = f"{base}/accounts/daily_summary", f"{base}/changes"
    if not is_complete(spark, table):
        if not is_complete(spark, daily):
            jobs.seed_daily_table(spark, folder, daily)
        rows = metrics.changes_since(spark.read.schema(jobs.DAILY_SCHEMA).parquet(daily), None, None, periods=1)
        (rows.repartition("date").sortWithinPartitions("date", "name")
         .write.mode("overwrite").option("compression", COMPRESSION).partitionBy("date").parquet(table))

    number = 0
    while is_complete(spark, f"{base}/runs/{number}/done"):
        number += 1
    run = f"{base}/runs/{number}"
    if not is_complete(spark, f"{run}/altered"):
        jobs.incremental_refresh(spark, folder, base=f"{base}/accounts", files_per_batch=files_per_batch,
                                 file_pattern=file_pattern)
        _stage_changes(spark, daily, table, run)
    overwrite_partitions(spark.read.parquet(f"{run}/rows"), table, "date")
    spark.range(0).write.mode("overwrite").parquet(f"{run}/done")
    return spark.read.parquet(f"{run}/altered")


def _stage_changes(spark: SparkSession, daily: str, table: str, run: str) -> None:
    """Write the changes from the first altered day on, then which of them are new or differ."""
    snaps, stored = spark.read.schema(jobs.DAILY_SCHEMA).parquet(daily), spark.read.parquet(table)
    since = _first_difference(snaps, stored)
    if since is None:
        rows = stored.where("false")
    else:
        rows = metrics.changes_since(snaps, stored.select(*metrics.STATE_COLUMNS), since, periods=1)
    rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{run}/rows")

    now = F.struct(*metrics.SUMMARY_COLUMNS)
    before = (stored if since is None else stored.where(F.col("date") >= date_lit(since))).select(
        "name", "date", now.alias("_before"))
    both = spark.read.parquet(f"{run}/rows").select("name", "date", *SHOWN, now.alias("_now")).join(
        before, ["name", "date"], "left")
    action = F.when(F.col("_before").isNull(), "inserted").otherwise("updated")
    (both.where(~F.col("_now").eqNullSafe(F.col("_before"))).select("name", "date", action.alias("action"), *SHOWN)
     .write.mode("overwrite").parquet(f"{run}/altered"))
