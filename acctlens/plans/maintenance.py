"""Jobs that build or repair the stored tables from landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctlens import schemas, workspace
from acctlens.operators import ingest, renames, snapshots as snap_ops
from acctlens.functions.exprs import report_monday
from acctlens.operators.posts import POST_COLUMNS, latest_posts
from acctlens.plans import inputs
from acctlens.sources.stored import COMPRESSION, is_complete, upsert, write_whole
from acctlens.sources.tables import scan_table


STORED_POSTS = T.StructType(schemas.LATEST_MEDIA.fields + [T.StructField("report_date", T.DateType())])


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily account snapshots built from landed account and post fetches."""
    return ingest.daily_rollup(inputs.table(spark, folder, "account_snapshots"),
                               inputs.table(spark, folder, "media_fetches"))


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshots against those built from landed fetches, per shared day and counter."""
    landed = daily_rollup(spark, folder)
    first = inputs.table(spark, folder, "account_snapshots").select(F.min("date")).scalar()
    return snap_ops.reconcile(inputs.snapshots(spark, folder).where(F.col("date") >= first), landed)


def seed_posts(spark: SparkSession, folder: str, path: str, *, like: str | None = None) -> None:
    """Write the stored posts as a table partitioned by report week, unless it is complete already.

    ``like`` names a table that holds the same posts by report week.  They are copied from there
    as they lie, without being resolved and gathered by week once more.
    """
    if is_complete(spark, path):    # a first write that was cut short is not
        return
    if like is not None:
        (spark.read.schema(STORED_POSTS).parquet(like).write.mode("overwrite").option("compression", COMPRESSION)
         .partitionBy("report_date").parquet(path))
        return
    seed = inputs.posts(spark, folder).select(*POST_COLUMNS).withColumn("report_date", report_monday("timestamp"))
    write_whole(seed, path, "report_date")


def latest_media_merge(spark: SparkSession, folder: str, *, table: str | None = None) -> DataFrame:
    """Upsert the newest landed post fetches into the stored post table and return it.

    The stored table is partitioned by report week (the Monday after the
    upload day), the grain every weekly job reads.  Landed fetches concern
    recently uploaded posts, so a merge reads and rewrites only those weeks
    (plus any week where a landed post's stored row sits, should its upload
    time have changed).  A landed row replaces the stored one when its fetch
    date is on or after the stored date; posts seen only in the landing area
    are inserted.  When ``table`` does not exist yet it is seeded from the
    stored posts of ``folder``; merging the same landing data again leaves
    the table unchanged.
    """
    path = table or f"{workspace.run_dir(spark, 'posts')}/latest_media"
    seed_posts(spark, folder, path)
    landed = (latest_posts(inputs.table(spark, folder, "media_fetches"))
              .withColumn("report_date", report_monday("timestamp")))
    stage = f"{workspace.run_dir(spark, 'posts-merge')}/stage"
    upsert(spark, landed, path, keys=["permalink"], partition_col="report_date",
           prefer=[F.col("date").desc(), F.col("_landed").desc()], stage=stage, schema=STORED_POSTS,
           keys_may_move=True)
    return spark.read.schema(STORED_POSTS).parquet(path).select(*POST_COLUMNS)


def snapshot_validation(spark: SparkSession, folder: str, *, out: str | None = None) -> DataFrame:
    """Validate stored snapshots: write clean rows and quarantined rows, return the quarantine.

    The table is read with its declared schema and fails when a required
    column is missing.
    """
    raw = scan_table(spark, folder, "daily_summary")
    clean, quarantine = snap_ops.validate_snapshots(raw)
    base = out or workspace.run_dir(spark, "snapshot-validation")
    clean.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{base}/snapshots")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("name", "date", "loaded_at", "reason", "n_rows")


RENAME_COLUMNS = ("id", "date", "name", "stored_name") + snap_ops.COUNTERS + snap_ops.PROFILE


def account_rename_repair(spark: SparkSession, folder: str, *, out: str | None = None) -> DataFrame:
    """Write snapshots and posts of renamed accounts under their current name; return the snapshots.

    Changes over time and joins of posts to followers then survive a rename.
    """
    base = out or workspace.run_dir(spark, "rename-repair")
    raw = scan_table(spark, folder, "daily_summary")
    (renames.join_histories(raw).select(*RENAME_COLUMNS, "loaded_at").hint("rebalance", "date")
     .write.mode("overwrite").partitionBy("date").parquet(f"{base}/daily_summary"))
    (renames.rename_posts(scan_table(spark, folder, "latest_media"), raw)
     .write.mode("overwrite").parquet(f"{base}/latest_media"))
    fields = {**{f.name: f for f in schemas.DAILY_SUMMARY}, "stored_name": T.StructField("stored_name", T.StringType())}
    schema = T.StructType([fields[c] for c in RENAME_COLUMNS])
    return spark.read.schema(schema).parquet(f"{base}/daily_summary").select(*RENAME_COLUMNS)
