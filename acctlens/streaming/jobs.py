"""Streaming jobs: account-fetch dedup, post-fetch freshness, the incremental refresh and weekly posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from acctlens import schemas, workspace
from acctlens.functions.exprs import date_lit, is_monday, report_monday
from acctlens.operators import ingest, metrics
from acctlens.operators.posts import WEEKLY_MEDIA_COLUMNS, post_engagement, resolve_posts
from acctlens.operators.snapshots import resolve_snapshots
from acctlens.sources.stored import (COMPRESSION, drop_folder, is_complete, is_committed, keep_first,
                                     overwrite_partitions, read_stored, upsert, write_whole)
from acctlens.sources.tables import scan_table
from acctlens.streaming.landing import landing_stream

DEDUP_COLUMNS = ("id", "name", "date", "fetched_at", "follows_count", "followers_count",
                 "media_count", "profile_picture_url", "biography", "website")
DEDUP_SCHEMA = T.StructType([schemas.ACCOUNT_SNAPSHOTS[c] for c in DEDUP_COLUMNS])


def _run(stream: DataFrame, handler, base: str) -> None:
    """Process everything available now, then stop; progress is kept below ``base``.

    A batch is read once and kept for its several uses.  The staged rows of a
    batch serve a replay of that batch only, so they go when the next one is done.
    """
    spark = stream.sparkSession
    done: list[int] = []

    def once(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.DISK_ONLY)
        try:
            handler(kept, batch_id)
        finally:
            kept.unpersist()
        done.append(batch_id)
        if len(done) > 1:
            drop_folder(spark, _stage(base, done.pop(0)))

    query = (stream.writeStream.foreachBatch(once)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table; before its first row it is empty."""
    stored = read_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def _pattern(file_pattern: str | None, table: str) -> str | None:
    """Landing file glob for ``table``; ``{table}`` in ``file_pattern`` is replaced by the table name."""
    return None if file_pattern is None else file_pattern.replace("{table}", table)


def _stage(base: str, batch_id: int) -> str:
    return f"{base}/_stage/batch={batch_id}"


def snapshot_stream_dedup(spark: SparkSession, folder: str, *, base: str | None = None,
                          files_per_batch: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Latest account fetch per ``(name, date)`` over the landing stream.

    A late fetch replaces an earlier one for its own date only; exact repeats
    collapse.  The table is partitioned by date and ``base`` holds the table
    and the stream checkpoint, so running again with the same ``base``
    resumes where the last run stopped.
    """
    base = base or workspace.run_dir(spark, "account-fetch-dedup")
    table = f"{base}/table"
    prefer = [F.col("fetched_at").desc()]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*DEDUP_COLUMNS)
        upsert(spark, rows, table, keys=["name", "date"], partition_col="date",
               prefer=prefer, stage=_stage(base, batch_id), schema=DEDUP_SCHEMA)

    _run(landing_stream(spark, folder, "account_snapshots", files_per_batch=files_per_batch,
                        file_pattern=_pattern(file_pattern, "account_snapshots")),
         merge, base)
    return _table(spark, table, DEDUP_SCHEMA).select(*DEDUP_COLUMNS)


FETCH_KEYS = T.StructType([schemas.MEDIA_FETCHES[c] for c in ("date", "fetched_at", "media_id", "permalink")])
FRESHNESS = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_posts", T.LongType()), T.StructField("n_late", T.LongType()),
    T.StructField("max_delay_hours", T.DoubleType())])


def freshness_by_day(fetch_keys: DataFrame) -> DataFrame:
    """Volume and delay per fetch day from distinct fetch rows.

    The delay is measured from the fetch day's midnight UTC in microseconds,
    so it does not depend on the session time zone.
    """
    midnight_us = F.unix_date(F.col("date")).cast("long") * F.lit(86_400_000_000)
    delay_us = F.unix_micros(F.col("fetched_at")) - midnight_us
    return (fetch_keys.groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("permalink").alias("n_posts"),
                 F.count(F.when(delay_us >= F.lit(86_400_000_000), 1)).alias("n_late"),
                 (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def fetch_freshness(spark: SparkSession, folder: str, *, base: str | None = None,
                    files_per_batch: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Streaming freshness monitor of landed post fetches, one row per fetch day.

    Distinct fetch keys are kept in a date-partitioned table (a late fetch
    lands in its own day's partition however late it arrives).  After each
    merge the statistics of the touched days are recomputed from that table,
    so a replayed batch neither loses nor double counts rows.
    """
    base = base or workspace.run_dir(spark, "fetch-freshness")
    keys_table, stats_table = f"{base}/fetch_keys", f"{base}/freshness"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FETCH_KEYS.fieldNames()).dropDuplicates(["date", "fetched_at", "media_id"])
        stage = _stage(base, batch_id)
        days = upsert(spark, rows, keys_table, keys=["date", "fetched_at", "media_id"], partition_col="date",
                      prefer=[F.col("_landed").desc()], stage=f"{stage}/keys", schema=FETCH_KEYS)
        keys = spark.read.schema(FETCH_KEYS).parquet(keys_table).where(F.col("date").isin(*days))
        stats = freshness_by_day(keys)
        stats.write.mode("overwrite").parquet(f"{stage}/stats")
        overwrite_partitions(spark.read.schema(FRESHNESS).parquet(f"{stage}/stats"), stats_table, "date")

    _run(landing_stream(spark, folder, "media_fetches", files_per_batch=files_per_batch,
                        file_pattern=_pattern(file_pattern, "media_fetches")),
         merge, base)
    return _table(spark, stats_table, FRESHNESS).select(*FRESHNESS.fieldNames())


DAILY_SCHEMA = T.StructType([schemas.DAILY_SUMMARY[c] for c in ingest.DAILY_COLUMNS])
#: Of a landed post the daily table needs counts only, not its address, caption and kind.
LANDED_POSTS = T.StructType([f for f in schemas.MEDIA_FETCHES if f.name not in ("media_type", "media_url", "caption")])


def seed_daily_table(spark: SparkSession, folder: str, table: str) -> None:
    """Write the resolved stored snapshots as the daily table, partitioned by date."""
    stored = resolve_snapshots(scan_table(spark, folder, "daily_summary")).select(*ingest.DAILY_COLUMNS)
    write_whole(stored, table, "date")


def seed_account_tables(spark: SparkSession, folder: str, base: str) -> None:
    """Write the daily, change-state and weekly tables of ``incremental_refresh`` that are not complete yet."""
    daily, state, weeks = (f"{base}/{t}" for t in ("daily_summary", "change_state", "weekly_summary"))
    if not is_complete(spark, daily):
        seed_daily_table(spark, folder, daily)
    if not (is_complete(spark, state) and is_complete(spark, weeks)):
        _refresh_weekly(spark, daily, state, weeks, None, f"{base}/_stage/seed")


def incremental_refresh(spark: SparkSession, folder: str, *, base: str | None = None,
                        files_per_batch: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Fold landed account and post fetches into the daily table, read as streams.

    Both landing streams feed one streaming query (a union tagged by kind),
    so every micro-batch is folded in one step: account fetches and post
    fetches go to date-partitioned landing tables that keep the latest fetch
    per ``(name, date)`` and per ``(permalink, date)``; the days the batch
    touched are rolled up again from those tables (account counters plus post
    likes and comments of the same day) and upserted into the daily table, a
    landed row replacing the stored row of its ``(name, date)`` while other
    stored rows stay as they are.  The weekly summary rows of every Monday on
    or after the earliest changed day are then rewritten, because one late
    row changes that day's ranks and every later change.  A change-state
    table (enriched metrics and carried-forward values per account and day)
    lets that rewrite read only each account's last seven rows before the
    changed day instead of its whole history.

    ``base`` holds the tables and the stream checkpoint; running again with
    the same ``base`` resumes where the last run stopped, and a replayed
    micro-batch rewrites the same partitions with the same rows.
    """
    base = base or workspace.run_dir(spark, "incremental-refresh")
    daily, weekly_table = f"{base}/daily_summary", f"{base}/weekly_summary"
    post_table, acct_table = f"{base}/landed_posts", f"{base}/landed_accounts"
    state_table = f"{base}/change_state"
    if not is_complete(spark, daily):   # also after a first write that was cut short
        seed_daily_table(spark, folder, daily)
    post_schema, acct_schema = LANDED_POSTS, schemas.ACCOUNT_SNAPSHOTS

    def refresh_days(days: list, stage: str) -> None:
        accounts = read_stored(spark, acct_table, acct_schema)
        if accounts is None or not days:
            return
        posts = read_stored(spark, post_table, post_schema)
        if posts is None:
            posts = spark.createDataFrame([], post_schema)
        on_days = F.col("date").isin(*days)
        landed = ingest.daily_rollup(accounts.where(on_days), posts.where(on_days), resolved=True)
        changed = upsert(spark, landed, daily, keys=["name", "date"], partition_col="date",
                         prefer=[F.col("_landed").desc()], stage=f"{stage}/daily", schema=DAILY_SCHEMA)
        if changed:
            _refresh_weekly(spark, daily, state_table, weekly_table, min(changed), f"{stage}/weekly")

    def fold(batch: DataFrame, batch_id: int) -> None:
        stage = _stage(base, batch_id)
        days = set()
        for kind, table, schema, keys in (("post", post_table, post_schema, ["permalink", "date"]),
                                          ("account", acct_table, acct_schema, ["name", "date"])):
            rows = batch.where(F.col("_kind") == kind).select(*schema.fieldNames())
            days |= set(upsert(spark, rows, table, keys=keys, partition_col="date",
                               prefer=[F.col("fetched_at").desc()], stage=f"{stage}/{kind}",
                               schema=schema))
        refresh_days(sorted(days), stage)

    posts = landing_stream(spark, folder, "media_fetches", files_per_batch=files_per_batch,
                           file_pattern=_pattern(file_pattern, "media_fetches"))
    accounts = landing_stream(spark, folder, "account_snapshots", files_per_batch=files_per_batch,
                              file_pattern=_pattern(file_pattern, "account_snapshots"))
    both = (posts.withColumn("_kind", F.lit("post"))
            .unionByName(accounts.withColumn("_kind", F.lit("account")), allowMissingColumns=True))
    _run(both, fold, base)
    return spark.read.schema(DAILY_SCHEMA).parquet(daily).select(*ingest.DAILY_COLUMNS)


def _refresh_weekly(spark: SparkSession, daily: str, state_table: str, weekly_table: str,
                    since, stage: str) -> None:
    """Recompute changes from ``since`` on and replace those days' state and Mondays' weekly rows.

    Unless both tables are complete (first run, or one that was cut short), the
    whole history is computed and both are written in full, after which they are complete.
    Otherwise the new rows are staged first, so the state partitions being replaced are never
    read by the job replacing them.
    """
    snaps = spark.read.schema(DAILY_SCHEMA).parquet(daily)
    complete = is_complete(spark, state_table) and is_complete(spark, weekly_table)
    if complete:
        (metrics.changes_since(snaps, spark.read.parquet(state_table), since)
         .write.mode("overwrite").option("compression", COMPRESSION).parquet(stage))
        rows = spark.read.parquet(stage)
    else:
        rows = metrics.changes_since(snaps, None, None)
    write = overwrite_partitions if complete else write_whole
    write(rows.select(*metrics.STATE_COLUMNS), state_table, "date")
    write(rows.where(is_monday("date")).select(*metrics.WEEKLY_COLUMNS), weekly_table, "date")


WEEKLY_POSTS = T.StructType(schemas.LATEST_MEDIA.fields + [
    schemas.MEDIA_FETCHES["fetched_at"], T.StructField("report_date", T.DateType())])
FIRST_REPORT, LAST_REPORT = "2022-10-03", "2024-07-15"


def seed_weekly_posts(spark: SparkSession, folder: str, table: str) -> bool:
    """Write the stored posts as a table partitioned by report week, unless it is complete already.

    Returns whether it was written now.
    """
    if is_complete(spark, table):
        return False
    stored = resolve_posts(scan_table(spark, folder, "latest_media"))
    write_whole(stored.withColumn("fetched_at", F.lit(None).cast("timestamp"))
                .withColumn("report_date", report_monday("timestamp")).select(*WEEKLY_POSTS.fieldNames()),
                table, "report_date")
    return True


def weekly_posts(spark: SparkSession, table: str, *, last_report: str = LAST_REPORT) -> DataFrame:
    """The posts of all report weeks up to ``last_report``; other weeks' partitions are not read."""
    weeks = F.col("report_date").between(date_lit(FIRST_REPORT), date_lit(last_report))
    return post_engagement(spark.read.schema(WEEKLY_POSTS).parquet(table).where(weeks)).select(*WEEKLY_MEDIA_COLUMNS)


def weekly_media_stream(spark: SparkSession, folder: str, *, base: str | None = None,
                        last_report: str = LAST_REPORT, files_per_batch: int | None = None,
                        file_pattern: str | None = None) -> DataFrame:
    """Keep the weekly post table current from the stream of landed post fetches, and return it.

    A post's fetch of the latest date, then time, stands; a landed fetch also
    replaces the stored post of its own date.  Only weeks that gain, change or
    lose a post are rewritten.  Posts of weeks still to be reported are kept in
    the table and returned once ``last_report`` reaches them.

    ``base`` holds the table and the stream checkpoint, as in
    ``incremental_refresh``.
    """
    base = base or workspace.run_dir(spark, "weekly-media-stream")
    table = f"{base}/posts"
    seed_weekly_posts(spark, folder, table)
    newest = [F.col("date").desc(), F.col("fetched_at").desc_nulls_last()]

    def merge(batch: DataFrame, batch_id: int) -> None:
        landed = keep_first(batch.withColumn("report_date", report_monday("timestamp"))
                            .select(*WEEKLY_POSTS.fieldNames()), ["permalink"], newest)
        known = spark.read.schema(WEEKLY_POSTS).parquet(table).select(
            "permalink", F.col("date").alias("_date"), F.col("fetched_at").alias("_at"))
        newer = (F.col("_date").isNull() | (F.col("date") > F.col("_date"))
                 | ((F.col("date") == F.col("_date")) & (F.col("_at").isNull() | (F.col("fetched_at") > F.col("_at")))))
        stage = f"{_stage(base, batch_id)}/posts"
        changed = f"{_stage(base, batch_id)}/changed"
        if not is_committed(spark, stage):      # stored, as the merge reads them several times
            (landed.join(known, "permalink", "left").where(newer).drop("_date", "_at")
             .write.mode("overwrite").option("compression", COMPRESSION).parquet(changed))
        upsert(spark, spark.read.schema(WEEKLY_POSTS).parquet(changed), table, keys=["permalink"],
               partition_col="report_date", prefer=newest, stage=stage, schema=WEEKLY_POSTS, keys_may_move=True)

    _run(landing_stream(spark, folder, "media_fetches", files_per_batch=files_per_batch,
                        file_pattern=_pattern(file_pattern, "media_fetches")), merge, base)
    return weekly_posts(spark, table, last_report=last_report)
