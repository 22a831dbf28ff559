"""Bursts of posts, kept current from the stream of landed post fetches.

Posts are stored by upload day, and so are the sessions that a day's posts form by themselves.
A micro-batch works out again only the days whose posts it changed.  Of a day's sessions only the
first and the last can go on in another day, so joining days takes two rows per account and day,
however much the account posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctlens import schemas, workspace
from acctlens.functions.exprs import date_lit
from acctlens.sources.stored import keep_first, overwrite_partitions, upsert
from acctlens.streaming.jobs import _pattern, _run, _stage
from acctlens.streaming.landing import landing_stream

POSTS = T.StructType([schemas.MEDIA_FETCHES[c] for c in (
    "media_id", "name", "timestamp", "date", "fetched_at", "like_count", "comments_count")]
    + [T.StructField("day", T.DateType())])
PARTS = "name string, started_at timestamp_ntz, ended_at timestamp_ntz, n_posts long, engagement long, edge boolean, day date"


def _joined(rows: DataFrame, by: list[str], pause_minutes: int) -> DataFrame:
    """Join neighbouring rows ``started_at, ended_at, n_posts, engagement`` that are close enough."""
    order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(pause_minutes))
    apart = F.col("started_at") - F.lag("ended_at").over(order) > pause
    numbered = rows.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_posts").alias("n_posts"), F.sum("engagement").alias("engagement")).drop("_session")


def day_sessions(posts: DataFrame, pause_minutes: int) -> DataFrame:
    """The sessions that each account's posts of one ``day`` form by themselves."""
    single = posts.select("name", "day", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"),
                          F.lit(1).alias("n_posts"), (F.col("like_count") + F.col("comments_count")).alias("engagement"))
    whole_day = Window.partitionBy("name", "day")
    edge = ((F.col("started_at") == F.min("started_at").over(whole_day))
            | (F.col("ended_at") == F.max("ended_at").over(whole_day)))
    return _joined(single, ["name", "day"], pause_minutes).withColumn("edge", edge)


def join_days(parts: DataFrame, pause_minutes: int) -> DataFrame:
    """Whole sessions from those of single days."""
    columns = ["name", "started_at", "ended_at", "n_posts", "engagement"]
    joined = _joined(parts.where("edge"), ["name"], pause_minutes)
    return joined.select(*columns).unionByName(parts.where("not edge").select(*columns))


def posting_sessions(spark: SparkSession, folder: str, *, pause_minutes: int = 60, base: str | None = None,
                     files_per_batch: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Each account's uploads in sessions without a pause of more than ``pause_minutes``.

    A post counts once, with the name, upload time and counts of its latest fetch, however late
    that lands: it may extend a session, join two or form its own.  ``base`` holds the tables and
    the stream checkpoint; running again with the same ``base`` picks up new files only.
    """
    base = base or workspace.run_dir(spark, "posting-sessions")
    posts, sessions = f"{base}/posts", f"{base}/day_sessions"
    newest = [F.col("date").desc(), F.col("fetched_at").desc()]

    def merge(batch: DataFrame, batch_id: int) -> None:
        stage = _stage(base, batch_id)
        landed = keep_first(batch.withColumn("day", F.to_date("timestamp")).select(*POSTS.fieldNames()), ["media_id"], newest)
        days = upsert(spark, landed, posts, keys=["media_id"], partition_col="day", prefer=newest,
                      stage=f"{stage}/posts", schema=POSTS, keys_may_move=True)
        if not days:
            return
        changed = spark.read.schema(POSTS).parquet(posts).where(F.col("day").isin(*days))
        # A row without a name replaces the sessions of a day that has lost all its posts.
        marks = spark.range(1).select(F.explode(F.array(*[date_lit(d) for d in days])).alias("day"))
        (day_sessions(changed, pause_minutes).unionByName(marks, allowMissingColumns=True)
         .write.mode("overwrite").parquet(f"{stage}/sessions"))
        overwrite_partitions(spark.read.schema(PARTS).parquet(f"{stage}/sessions"), sessions, "day")

    _run(landing_stream(spark, folder, "media_fetches", files_per_batch=files_per_batch,
                        file_pattern=_pattern(file_pattern, "media_fetches")), merge, base)
    spark.createDataFrame([], PARTS).write.mode("append").partitionBy("day").parquet(sessions)    # also if nothing landed
    return join_days(spark.read.schema(PARTS).parquet(sessions).where("name is not null"), pause_minutes)
