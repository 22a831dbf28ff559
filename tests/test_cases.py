"""Hand-made edge cases for individual rules (all rows below are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from acctlens.operators import accounts, groups, ingest, metrics, snapshots, weekly
from acctlens.schemas import ACCOUNT_SNAPSHOTS, DAILY_SUMMARY, LATEST_MEDIA, MEDIA_FETCHES, REPORT_LOG
from acctlens.streaming.jobs import freshness_by_day

D = dt.date
TS = dt.datetime


def _snap(name, day, followers, loaded, follows=1, media=1, likes=1, comments=1, id_=1):
    return (id_, name, day, follows, followers, media, likes, comments, None, None, None, loaded)


def test_unknown_account_gives_no_rows(spark):
    raw = spark.createDataFrame([_snap("a", D(2024, 1, 1), 5, TS(2024, 1, 2))], DAILY_SUMMARY)
    summary = metrics.change_summary(snapshots.resolve_snapshots(raw))
    assert accounts.account_lookup(summary, "nobody").count() == 0


def test_group_members_are_trimmed_lowercased_and_counted_once(spark):
    g = spark.createDataFrame([("core", " Wine_Bar ", D(2024, 1, 1)), ("core", "wine_bar", D(2024, 1, 2)),
                               ("other", "x", D(2024, 1, 1))], "group_name string, name string, added_on date")
    posts = spark.createDataFrame([("p1", 1, "wine_bar", TS(2024, 1, 1), D(2024, 1, 2), 1, 1, "IMAGE", None, None),
                                   ("p2", 2, "x", TS(2024, 1, 1), D(2024, 1, 2), 1, 1, "IMAGE", None, None)],
                                  LATEST_MEDIA)
    assert [r["permalink"] for r in groups.posts_of_accounts(posts, g, "core").collect()] == ["p1"]
    assert groups.group_members(g, "core").count() == 1


def test_spotlight_single_qualifier_is_best_and_worst_and_missing_target_is_absent(spark):
    day = D(2024, 6, 24)
    weekly_rows = spark.createDataFrame(
        [("a", day, 10, 5, 50.0, 2, 1, 1.0, 1.0, 3.0, 1.0),
         ("b", day, None, None, None, 2, 0, 0.0, None, None, None)],
        "name string, date date, followers_count long, followers_diff long, followers_pct_change double, "
        "media_count long, media_diff long, media_pct_change double, engagementrate double, "
        "engagementrate_diff double, engagementrate_pct_change double")
    rows = {(r["metric"], r["role"]): r["name"]
            for r in weekly.weekly_spotlight(weekly_rows, day, "zzz").collect()}
    assert rows[("followers", "best")] == "a" and rows[("followers", "worst")] == "a"
    assert ("media", "best") in rows and not any(role == "target" for _, role in rows)
    with_target = {(r["metric"], r["role"]): r for r in weekly.weekly_spotlight(weekly_rows, day, "b").collect()}
    assert with_target[("followers", "target")]["pct_change"] is None


def test_validation_reasons(spark):
    t1, t2, t3 = TS(2024, 1, 2), TS(2024, 1, 3), TS(2024, 1, 4)
    raw = spark.createDataFrame([
        _snap("a", D(2024, 1, 1), 10, t1), _snap("a", D(2024, 1, 1), 10, t1),      # superseded x2
        _snap("a", D(2024, 1, 1), 12, t2), _snap("a", D(2024, 1, 1), 12, t2),      # kept + 1 repeat
        _snap("a", D(2024, 1, 1), -1, t3),                                         # invalid (negative)
        _snap("  ", D(2024, 1, 1), 1, t1),                                         # invalid (blank name)
        _snap("b", D(2024, 1, 1), 3, t1),                                          # clean
    ], DAILY_SUMMARY)
    clean, quarantine = snapshots.validate_snapshots(raw)
    got = sorted((r["name"], r["reason"], r["n_rows"]) for r in quarantine.collect())
    assert got == [("  ", "invalid", 1), ("a", "invalid", 1), ("a", "repeat", 1), ("a", "superseded", 2)]
    assert sorted((r["name"], r["followers_count"]) for r in clean.collect()) == [("a", 12), ("b", 3)]


def test_late_rows_mark_only_reports_written_before_them(spark):
    raw = spark.createDataFrame([
        _snap("a", D(2024, 1, 3), 1, TS(2024, 1, 20)),   # late for the 01-08 and 01-15 reports
        _snap("a", D(2024, 1, 10), 1, TS(2024, 1, 11)),  # loaded before the 01-15 write
    ], DAILY_SUMMARY)
    log = spark.createDataFrame([
        (D(2024, 1, 8), "weekly_summary", TS(2024, 1, 8, 3), 5, "ok"),
        (D(2024, 1, 15), "weekly_summary", TS(2024, 1, 15, 3), 5, "failed"),
        (D(2024, 1, 15), "weekly_summary", TS(2024, 1, 15, 4), 5, "ok"),
        (D(2024, 1, 22), "weekly_summary", TS(2024, 1, 22, 3), 5, "ok"),
    ], REPORT_LOG)
    got = sorted((r["report_date"], r["n_late_rows"], r["first_late_date"])
                 for r in weekly.late_row_impact(raw, log).collect())
    assert got == [(D(2024, 1, 8), 1, D(2024, 1, 3)), (D(2024, 1, 15), 1, D(2024, 1, 3))]


def test_rollup_drops_orphan_posts_and_zero_fills(spark):
    acct = spark.createDataFrame([
        (1, "a", D(2024, 6, 20), TS(2024, 6, 20, 1), 1, 100, 5, None, None, None),
        (1, "a", D(2024, 6, 20), TS(2024, 6, 20, 5), 1, 110, 5, None, None, None),   # retry wins
        (2, "b", D(2024, 6, 20), TS(2024, 6, 20, 1), 1, 50, 2, None, None, None),
    ], ACCOUNT_SNAPSHOTS)
    fetches = spark.createDataFrame([
        (1, "p1", "a", TS(2024, 6, 18), D(2024, 6, 20), TS(2024, 6, 20, 1), 5, 1, "IMAGE", None, None),
        (1, "p1", "a", TS(2024, 6, 18), D(2024, 6, 20), TS(2024, 6, 20, 2), 7, 1, "IMAGE", None, None),
        (2, "p2", "a", TS(2024, 6, 18), D(2024, 6, 20), TS(2024, 6, 20, 2), None, 3, "IMAGE", None, None),
        (3, "p3", "z", TS(2024, 6, 18), D(2024, 6, 20), TS(2024, 6, 20, 2), 9, 9, "IMAGE", None, None),
        (4, "p4", "b", TS(2024, 6, 18), D(2024, 6, 20), TS(2024, 6, 20, 2), None, None, "IMAGE", None, None),
    ], MEDIA_FETCHES)
    got = {r["name"]: (r["followers_count"], r["like_count"], r["comments_count"])
           for r in ingest.daily_rollup(acct, fetches).collect()}
    assert got == {"a": (110, 7, 4), "b": (50, 0, 0)}


def test_older_landed_fetch_does_not_replace_a_newer_stored_row(spark):
    stored = spark.createDataFrame([("p1", 1, "a", TS(2024, 6, 1), D(2024, 6, 30), 10, 1, "IMAGE", None, "new"),
                                    ("p2", 2, "a", TS(2024, 6, 1), D(2024, 6, 10), 3, 1, "IMAGE", None, "old")],
                                   LATEST_MEDIA)
    landed = spark.createDataFrame([
        (1, "p1", "a", TS(2024, 6, 1), D(2024, 6, 20), TS(2024, 6, 20, 1), 8, 1, "IMAGE", None, "x"),
        (2, "p2", "a", TS(2024, 6, 1), D(2024, 6, 10), TS(2024, 6, 10, 1), 4, 1, "IMAGE", None, "same day"),
        (3, "p3", "b", TS(2024, 7, 2), D(2024, 7, 3), TS(2024, 7, 3, 1), 1, 0, "VIDEO", None, "only landed"),
    ], MEDIA_FETCHES)
    got = {r["permalink"]: r["caption"] for r in ingest.merge_latest_posts(stored, landed).collect()}
    assert got == {"p1": "new", "p2": "same day", "p3": "only landed"}


def test_freshness_delay_does_not_depend_on_session_zone(spark):
    rows = spark.createDataFrame([(D(2024, 6, 20), 1, "p1")], "date date, media_id long, permalink string") \
        .withColumn("fetched_at", F.timestamp_micros(F.lit(1718928000000000)))   # 2024-06-21T00:00Z
    results = []
    for zone in ("UTC", "Asia/Seoul"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(tuple(freshness_by_day(rows).first()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == (D(2024, 6, 20), 1, 1, 1, 24.0)


def test_grand_total_counts_each_account_once(spark, tmp_path):
    from acctlens.plans import table_jobs
    from acctlens.schemas import ACCOUNT_GROUPS, DAILY_SUMMARY

    rows = [dict(id=i, name=n, date=D(2024, 6, 30), followers_count=f, follows_count=1, media_count=1, like_count=1,
                 comments_count=1, loaded_at=TS(2024, 6, 30)) for i, (n, f) in enumerate([("a", 10), ("b", 20), ("c", 40)])]
    spark.createDataFrame(rows, DAILY_SUMMARY).write.parquet(f"{tmp_path}/daily_summary.parquet")
    groups = [("g", "a", D(2024, 1, 1)), ("h", "a", D(2024, 1, 1)), ("g", "b", D(2024, 1, 1))]
    spark.createDataFrame(groups, "group_name string, name string, added_on date").select(
        *ACCOUNT_GROUPS.fieldNames()).write.parquet(f"{tmp_path}/account_groups.parquet")
    got = {(r["group_name"], r["level"]): r["followers_count_sum"]
           for r in table_jobs.grid_group(spark, str(tmp_path)).where("level > 0").collect()}
    assert got == {("g", 1): 30, ("h", 1): 10, (None, 3): 70}


def test_posts_of_unlisted_types_are_counted(spark, tmp_path):
    from acctlens.plans import table_jobs
    from acctlens.schemas import LATEST_MEDIA

    rows = [dict(permalink=str(i), media_id=i, name="a", timestamp=TS(2024, 6, 1), date=D(2024, 6, 30), like_count=1,
                 comments_count=1, media_type=t) for i, t in enumerate(["IMAGE", "REEL", "STORY"])]
    spark.createDataFrame(rows, LATEST_MEDIA).write.parquet(f"{tmp_path}/latest_media.parquet")
    assert tuple(table_jobs.grid_pivot(spark, str(tmp_path)).first()) == ("a", 1, 0, 0, 2)
