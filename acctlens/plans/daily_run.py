"""The scheduled daily run: bring every stored table up to date and report what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.functions.exprs import row_hash
from acctlens.operators import weekly
from acctlens.plans import maintenance
from acctlens.sources.stored import read_stored
from acctlens.streaming import jobs

KEYS = {"daily_summary": ("name", "date"), "latest_media": ("permalink",),
        "weekly_summary": ("name", "date"), "weekly_media": ("permalink",)}
#: The day or week by which each table is partitioned.
PARTS = {"daily_summary": "date", "latest_media": "report_date", "weekly_summary": "date", "weekly_media": "report_date"}


def _stored_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    daily = spark.read.schema(jobs.DAILY_SCHEMA).parquet(f"{base}/accounts/daily_summary")
    weeks = weekly.weekly_rows(daily)
    return {"daily_summary": daily,
            "latest_media": spark.read.schema(maintenance.STORED_POSTS).parquet(f"{base}/latest_media"),
            "weekly_summary": read_stored(spark, f"{base}/accounts/weekly_summary", weeks.schema).select(*weeks.columns),
            "weekly_media": jobs.weekly_posts(spark, f"{base}/weekly_media/posts")}


def _digests(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Each stored row as its key, its day or week and a hash of all its columns."""
    return {name: rows.select(*KEYS[name], F.col(PARTS[name]).alias("part"), row_hash(rows.columns).alias("row"))
            for name, rows in _stored_tables(spark, base).items()}


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after, and how many keys are new or have another row.

    Most days and weeks stay as they are.  Only those whose rows differ in number or in the sum of
    their hashes are compared row by row, and with them rows without a key, which always count as new.
    """
    value = F.col("row").cast("decimal(38,0)")
    parts = (before.select("part", F.lit(1).alias("old"), F.lit(0).alias("new"), (-value).alias("value"))
             .union(after.select("part", F.lit(0), F.lit(1), value))
             .groupBy("part").agg(F.sum("old"), F.sum("new"), F.sum("value")).collect())
    altered = [part for part, n_old, n_new, difference in parts if part and (n_old != n_new or difference)]
    compared = F.col("part").isin(altered) | F.col("part").isNull()
    for key in KEYS[name]:
        compared |= F.col(key).isNull()
    old, new = (df.where(compared).select(*KEYS[name], F.col("row").alias(side))
                for df, side in ((before, "old"), (after, "new")))
    return (old.join(new, list(KEYS[name]), "full")
            .agg(F.count_if(F.col("old").isNull()).alias("n_inserted"),
                 F.count_if(F.col("old") != F.col("new")).alias("n_changed"))
            .select(F.lit(name).alias("table_name"), F.lit(sum(p[1] for p in parts)).cast("long").alias("n_before"),
                    F.lit(sum(p[2] for p in parts)).cast("long").alias("n_after"), "n_inserted", "n_changed"))


def daily_run(spark: SparkSession, folder: str, *, base: str | None = None) -> DataFrame:
    """Fold landed fetches into the stored snapshots, posts and both weekly tables.

    Returns, per table, its rows before and after and how many were inserted
    or changed.  ``base`` holds the tables and the progress of the streams.
    Tables that are missing there, or whose first write was cut short, start
    from the stored tables of ``folder``.  Every step can be repeated, so a run
    that stopped midway is simply started again, and a run without new fetches
    changes nothing.
    """
    base = base or workspace.run_dir(spark, "daily-run")
    jobs.seed_account_tables(spark, folder, f"{base}/accounts")
    weekly_posts = f"{base}/weekly_media/posts"
    # Just written and not merged with any fetch, it holds the stored posts as they are.
    new = jobs.seed_weekly_posts(spark, folder, weekly_posts)
    maintenance.seed_posts(spark, folder, f"{base}/latest_media", like=weekly_posts if new else None)
    # The run replaces files of these tables, so what they held is noted first.
    noted = workspace.run_dir(spark, "daily-run-before")
    for name, rows in _digests(spark, base).items():
        rows.write.parquet(f"{noted}/{name}")

    jobs.incremental_refresh(spark, folder, base=f"{base}/accounts")
    jobs.weekly_media_stream(spark, folder, base=f"{base}/weekly_media")
    maintenance.latest_media_merge(spark, folder, table=f"{base}/latest_media")
    return reduce(DataFrame.unionByName, [
        _changes(name, spark.read.schema(rows.schema).parquet(f"{noted}/{name}"), rows)
        for name, rows in _digests(spark, base).items()])
