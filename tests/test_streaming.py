"""Streaming jobs: split input, restarts and replays give the one full result."""

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from acctlens.operators import weekly
from acctlens.plans import daily_run, maintenance, reference_sql, weekly_report
from acctlens.sources.tables import scan_table
from acctlens.streaming import jobs
from tests import compare


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


PATTERN = "{table}-*.parquet"


def _rows(df):
    return compare.normalise(tuple(r) for r in df.collect())


def _split_landing(spark, src, dst, parts=3):
    """Copy the landing tables into ``parts`` files each, in fetch order (late rows land late)."""
    for table in ("account_snapshots", "media_fetches"):
        df = scan_table(spark, src, table).withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at")))
        for i in range(1, parts + 1):
            (df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite")
             .parquet(f"{dst}/_{table}_{i}"))
            part = glob.glob(f"{dst}/_{table}_{i}/part-*.parquet")[0]
            shutil.copy(part, f"{dst}/{table}-{i}.parquet")
    for t in ("daily_summary", "latest_media", "report_log"):
        scan_table(spark, src, t).coalesce(1).write.mode("overwrite").parquet(f"{dst}/{t}.parquet")


def test_dedup_stream_in_batches_and_after_restart(spark, sf001, tmp_path):
    whole = _rows(jobs.snapshot_stream_dedup(spark, sf001, base=str(tmp_path / "one")))
    land = str(tmp_path / "land")
    _split_landing(spark, sf001, land)
    base = str(tmp_path / "split")
    split = _rows(jobs.snapshot_stream_dedup(spark, land, base=base, files_per_batch=1, file_pattern=PATTERN))
    again = _rows(jobs.snapshot_stream_dedup(spark, land, base=base, files_per_batch=1, file_pattern=PATTERN))
    fresh = _rows(jobs.fetch_freshness(spark, land, base=str(tmp_path / "fresh"), files_per_batch=1,
                                       file_pattern=PATTERN))
    assert split == whole and again == whole
    assert fresh == _rows(jobs.fetch_freshness(spark, sf001, base=str(tmp_path / "fresh1")))


def test_incremental_refresh_batches_equal_full_recomputation(spark, sf001, tmp_path):
    full = _rows(jobs.incremental_refresh(spark, sf001, base=str(tmp_path / "full")))
    land = str(tmp_path / "land")
    _split_landing(spark, sf001, land)
    base = str(tmp_path / "split")
    split = _rows(jobs.incremental_refresh(spark, land, base=base, files_per_batch=1, file_pattern=PATTERN))
    rerun = _rows(jobs.incremental_refresh(spark, land, base=base, files_per_batch=1, file_pattern=PATTERN))
    assert split == full and rerun == full
    stored_weekly = spark.read.parquet(f"{base}/weekly_summary")
    expected = weekly.weekly_rows(spark.read.schema(jobs.DAILY_SCHEMA).parquet(f"{base}/daily_summary"))
    assert _rows(stored_weekly.select(*expected.columns)) == _rows(expected)


def test_stored_table_refreshes_are_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "weekly_summary")
    first = _rows(weekly_report.weekly_summary_refresh(spark, sf001, table=table))
    second = _rows(weekly_report.weekly_summary_refresh(spark, sf001, table=table))
    assert first == second
    media = str(tmp_path / "weekly_media")
    m1 = _rows(weekly_report.weekly_media_refresh(spark, sf001, table=media))
    m2 = _rows(weekly_report.weekly_media_refresh(spark, sf001, table=media))
    assert m1 == m2
    posts = str(tmp_path / "posts")
    p1 = _rows(maintenance.latest_media_merge(spark, sf001, table=posts))
    p2 = _rows(maintenance.latest_media_merge(spark, sf001, table=posts))
    assert p1 == p2


def test_upsert_moves_a_key_between_partitions(spark, tmp_path):
    from acctlens.sources.stored import upsert

    schema = "k string, v long, part string"
    path, stage = str(tmp_path / "t"), str(tmp_path / "stage")
    spark.createDataFrame([("a", 1, "p1"), ("b", 1, "p2"), ("c", 1, "p2")], schema) \
        .write.partitionBy("part").parquet(path)
    updates = spark.createDataFrame([("a", 2, "p3"), ("b", 2, "p2")], schema)
    upsert(spark, updates, path, keys=["k"], partition_col="part", prefer=[F.col("_landed").desc()],
           stage=stage, keys_may_move=True)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "part").collect())
    assert got == [("a", 2, "p3"), ("b", 2, "p2"), ("c", 1, "p2")]


def _as_folder(spark, src, dst, tables):
    for table in tables:
        scan_table(spark, src, table).repartition(3).write.parquet(f"{dst}/{table}.parquet")


def test_landing_tables_may_be_folders_of_files(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    _as_folder(spark, sf001, land, ("account_snapshots", "media_fetches", "daily_summary"))
    for job in (jobs.snapshot_stream_dedup, jobs.fetch_freshness, jobs.incremental_refresh):
        one, many = (_rows(job(spark, folder, base=str(tmp_path / f"{job.__name__}-{i}")))
                     for i, folder in enumerate((sf001, land)))
        assert one == many and one


def test_nothing_landed_gives_an_empty_or_the_stored_table(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    _as_folder(spark, sf001, land, ("daily_summary",))
    assert jobs.snapshot_stream_dedup(spark, land, base=str(tmp_path / "a")).count() == 0
    assert jobs.fetch_freshness(spark, land, base=str(tmp_path / "b")).count() == 0
    assert jobs.incremental_refresh(spark, land, base=str(tmp_path / "c")).count() > 0


def test_first_writes_that_were_cut_short_are_done_again(spark, sf001, tmp_path):
    full = _rows(jobs.incremental_refresh(spark, sf001, base=str(tmp_path / "full")))
    base = tmp_path / "cut"
    # What a stopped first write leaves: some partitions, temporary files, no success marker.
    for table in ("daily_summary", "change_state"):
        shutil.copytree(next((tmp_path / "full" / table).glob("date=*")),
                        base / table / next((tmp_path / "full" / table).glob("date=*")).name)
        (base / table / "_temporary").mkdir()
    assert _rows(jobs.incremental_refresh(spark, sf001, base=str(base))) == full
    weeks = [_rows(spark.read.parquet(f"{b}/weekly_summary")) for b in (tmp_path / "full", base)]
    assert weeks[0] == weeks[1]

    merged = _rows(maintenance.latest_media_merge(spark, sf001, table=str(tmp_path / "posts")))
    (tmp_path / "cut-posts" / "_temporary").mkdir(parents=True)
    assert _rows(maintenance.latest_media_merge(spark, sf001, table=str(tmp_path / "cut-posts"))) == merged


def test_restated_snapshots_and_posts_reach_the_stored_weeks(spark, sf001, tmp_path):
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    _as_folder(spark, sf001, before, ("daily_summary", "latest_media"))
    snaps, posts = (scan_table(spark, sf001, t) for t in ("daily_summary", "latest_media"))
    later = F.col("loaded_at") + F.expr("interval 90 days")
    restated = (snaps.where("date = date '2024-03-04'").withColumn("loaded_at", later)
                .withColumn("followers_count", F.col("followers_count") + 1000))
    snaps.union(restated).write.parquet(f"{after}/daily_summary.parquet")
    posts.withColumn("like_count", F.when(F.col("timestamp") < "2024-02-01", F.col("like_count") + 1)
                     .otherwise(F.col("like_count"))).write.parquet(f"{after}/latest_media.parquet")
    for job in (weekly_report.weekly_summary_refresh, weekly_report.weekly_media_refresh):
        table = str(tmp_path / job.__name__)
        job(spark, before, table=table)
        stored = _rows(job(spark, after, table=table))
        assert stored == _rows(job(spark, after, table=f"{table}-anew"))
        log = spark.read.parquet(f"{table}_log").count()
        job(spark, after, table=table)
        assert spark.read.parquet(f"{table}_log").count() == log


def test_weekly_posts_do_not_depend_on_the_split_or_on_replays(spark, sf001, tmp_path):
    whole = _rows(jobs.weekly_media_stream(spark, sf001, base=str(tmp_path / "one")))
    land, base = str(tmp_path / "land"), tmp_path / "split"
    _split_landing(spark, sf001, land)
    assert _rows(jobs.weekly_media_stream(spark, land, base=str(base), files_per_batch=1, file_pattern=PATTERN)) == whole
    files = set(glob.glob(f"{base}/posts/report_date=*/*.parquet"))
    shutil.move(base / "checkpoint", base / "forgotten")     # every fetch is read again
    shutil.move(base / "_stage", base / "forgotten-stage")
    assert _rows(jobs.weekly_media_stream(spark, land, base=str(base), files_per_batch=1, file_pattern=PATTERN)) == whole
    assert set(glob.glob(f"{base}/posts/report_date=*/*.parquet")) == files


def test_a_second_daily_run_changes_nothing(spark, sf001, tmp_path):
    base = str(tmp_path / "run")
    first = {r.table_name: r for r in daily_run.daily_run(spark, sf001, base=base).collect()}
    second = {r.table_name: r for r in daily_run.daily_run(spark, sf001, base=base).collect()}
    assert len(second) == 4 and any(r.n_inserted for r in first.values())
    for name, row in second.items():
        assert (row.n_before, row.n_after, row.n_inserted, row.n_changed) == (
            first[name].n_after, first[name].n_after, 0, 0)


def _small_tables(spark, folder):
    """Twelve days of two accounts, a fetch of each on the last day, and a post fetched again that day."""
    day, counts = "date'2024-01-01' + d", "1L follows_count, 100L + d + a followers_count, 5L media_count"
    text = "string(null) profile_picture_url, 'wine' biography, string(null) website"
    accounts = "range(2) t(a)"
    spark.sql(f"""select a id, 'account' || a name, {day} date, {counts}, 3L like_count, 1L comments_count, {text},
        timestamp'2024-02-01' loaded_at from {accounts}, (select int(id) d from range(12))
        """).write.parquet(f"{folder}/daily_summary.parquet")
    spark.sql(f"""select a id, 'account' || a name, {day} date, timestamp'2024-02-02' fetched_at, {counts}, {text}
        from {accounts}, (select 11 d)""").write.parquet(f"{folder}/account_snapshots.parquet")
    post = """1L media_id, 'https://post/1' permalink, 'account0' name, timestamp_ntz'2024-01-03 10:00:00' timestamp,
        date'2024-01-12' - {ago} date, {likes}L like_count, 0L comments_count, 'IMAGE' media_type,
        string(null) media_url, 'a caption' caption"""
    spark.sql("select " + post.format(ago=2, likes=7)).write.parquet(f"{folder}/latest_media.parquet")
    spark.sql("select timestamp'2024-02-02' fetched_at, " + post.format(ago=0, likes=9)
              ).write.parquet(f"{folder}/media_fetches.parquet")


def test_a_run_stores_only_what_its_fetches_alter(spark, tmp_path):
    folder, base = str(tmp_path / "tables"), str(tmp_path / "base")
    _small_tables(spark, folder)
    jobs.seed_account_tables(spark, folder, f"{base}/accounts")

    def files(before):
        return {f for table in ("change_state", "weekly_summary") for f in glob.glob(f"{base}/accounts/{table}/*/*.parquet")
                if f.split("date=")[1][:10] < before}

    whole, earlier = files("2025"), files("2024-01-12")
    rows = {r.table_name: tuple(r)[1:] for r in daily_run.daily_run(spark, folder, base=base).collect()}
    assert rows == {"daily_summary": (24, 24, 0, 2), "latest_media": (1, 1, 0, 1),
                    "weekly_summary": (4, 4, 0, 0), "weekly_media": (1, 1, 0, 1)}
    assert earlier and files("2024-01-12") == earlier and files("2025") != whole
    assert not {"caption", "media_url"} & set(spark.read.parquet(f"{base}/accounts/landed_posts").columns)


def test_posts_of_renamed_accounts_carry_the_current_name(spark, data_dir, tmp_path):
    for tables in ("sf0.01", "odd"):
        folder, out = os.path.join(data_dir, tables), str(tmp_path / tables)
        maintenance.account_rename_repair(spark, folder, out=out)
        posts = spark.read.parquet(f"{out}/latest_media")
        assert compare.diff(posts, compare.duck(folder), reference_sql.RENAMED_POSTS) is None
