"""Small hand-made cases with known answers: ties, zero divisors, NULLs, gaps, week edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from acctlens.operators import metrics, posts, weekly
from acctlens.operators.snapshots import resolve_snapshots

D = dt.date
SNAP_SCHEMA = ("name string, date date, follows_count long, followers_count long, media_count long, "
               "like_count long, comments_count long")

# Made-up accounts a, b, c over four days (b misses the 5th, c the 6th).
CASE_A = [
    ("a", D(2022, 10, 3), 10, 100, 10, 40, 10),
    ("b", D(2022, 10, 3), 0, 100, 5, 20, 5),
    ("c", D(2022, 10, 3), 5, 50, 0, 0, 0),
    ("a", D(2022, 10, 4), 10, 110, 11, 55, 11),
    ("b", D(2022, 10, 4), 4, 120, 5, 24, 6),
    ("c", D(2022, 10, 4), 5, 50, 1, 4, 1),
    ("a", D(2022, 10, 5), 12, 132, 11, None, 11),
    ("c", D(2022, 10, 5), 5, 200, 2, 18, 2),
    ("a", D(2022, 10, 6), 12, 132, 12, 66, 33),
    ("b", D(2022, 10, 6), 4, 150, 6, 36, 9),
]

# name, day: rank, engagementrate, like_media_ratio, rank_diff, rank_pct, followers_diff,
# followers_pct, follows_pct, like_diff, like_pct
EXPECTED_A = {
    ("a", 3): (1, 50, 4, None, None, None, None, None, None, None),
    ("b", 3): (1, 25, 4, None, None, None, None, None, None, None),
    ("c", 3): (3, 0, None, None, None, None, None, None, None, None),
    ("a", 4): (2, 60, 5, -1, 100, 10, 10, 0, 15, 37.5),
    ("b", 4): (1, 25, 4.8, 0, 0, 20, 20, None, 4, 20),
    ("c", 4): (3, 10, 4, 0, 0, 0, 0, 0, 4, None),
    ("a", 5): (2, None, None, 0, 0, 22, 20, 20, None, 0),
    ("c", 5): (1, 10, 9, 2, -66.67, 150, 300, 0, 14, 350),
    ("a", 6): (2, 75, 5.5, 0, 0, 0, 0, 0, None, 20),
    ("b", 6): (1, 30, 6, 0, 0, 30, 25, 0, 12, 50),
}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 0.005


@pytest.fixture()
def case_a(spark):
    return spark.createDataFrame(CASE_A, SNAP_SCHEMA)


def test_rank_ratios_and_one_period_changes(case_a):
    rows = metrics.change_summary(case_a).collect()
    assert len(rows) == len(EXPECTED_A)
    cols = ("rank", "engagementrate", "like_media_ratio", "rank_diff", "rank_pct_change",
            "followers_diff", "followers_pct_change", "follows_pct_change", "like_diff", "like_pct_change")
    for r in rows:
        want = EXPECTED_A[(r["name"], r["date"].day)]
        got = tuple(r[c] for c in cols)
        assert all(_close(g, w) for g, w in zip(got, want)), (r["name"], r["date"], got, want)


def test_ties_share_lowest_rank_and_null_followers_get_null_rank(spark):
    rows = spark.createDataFrame(
        [("a", D(2024, 1, 1), 10), ("b", D(2024, 1, 1), 10), ("c", D(2024, 1, 1), 5),
         ("d", D(2024, 1, 1), None), ("e", D(2024, 1, 2), 1)],
        "name string, date date, followers_count long")
    got = {(r["name"], r["date"].day): r["rank"] for r in metrics.daily_rank(rows).collect()}
    assert got == {("a", 1): 1, ("b", 1): 1, ("c", 1): 3, ("d", 1): None, ("e", 2): 1}


def test_calendar_mode_nulls_changes_across_a_missing_day(case_a):
    rows = metrics.change_summary(case_a, calendar_days=True).where("name = 'b'").collect()
    on_6th = [r for r in rows if r["date"].day == 6][0]
    assert all(on_6th[c] is None for c in metrics.change_columns())
    on_4th = [r for r in rows if r["date"].day == 4][0]
    assert on_4th["followers_diff"] == 20


def test_fill_sets_missing_changes_to_zero_but_keeps_levels(case_a):
    rows = metrics.change_summary(case_a, fill=True).where("name = 'a' AND date = '2022-10-05'").collect()
    assert rows[0]["like_diff"] == 0 and rows[0]["like_count"] is None


def test_several_periods_get_suffixes_and_match_single_period(case_a):
    multi = metrics.change_summary(case_a, periods=(1, 2))
    assert "followers_diff_1" in multi.columns and "followers_diff_2" in multi.columns
    single = {(r["name"], r["date"]): r["followers_diff"]
              for r in metrics.change_summary(case_a, periods=(2,)).collect()}
    for r in multi.collect():
        assert r["followers_diff_2"] == single[(r["name"], r["date"])]


def test_bad_periods_and_functions_are_rejected(case_a):
    enriched = metrics.enrich_snapshots(case_a)
    with pytest.raises(ValueError):
        metrics.add_changes(enriched, periods=(0,))
    with pytest.raises(KeyError):
        metrics.add_changes(enriched, funcs=("ratio",))


def test_movers_best_and_worst_on_the_4th(case_a):
    summary = metrics.change_summary(case_a).where(F.col("date") == F.lit("2022-10-04").cast("date"))
    rows = {(r["metric"], r["kind"]): r["name"]
            for r in weekly.best_worst_movers(summary).collect()}
    assert rows[("followers", "best")] == "b" and rows[("followers", "worst")] == "c"


def test_resolution_keeps_latest_load_and_collapses_repeats(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 5, 1)
    raw = spark.createDataFrame(
        [(1, "a", D(2024, 1, 1), 10, t1), (1, "a", D(2024, 1, 1), 10, t1),
         (1, "a", D(2024, 1, 1), 12, t2), (2, "b", D(2024, 1, 1), 7, t1)],
        "id long, name string, date date, followers_count long, loaded_at timestamp")
    for single in (False, True):
        got = sorted((r["name"], r["followers_count"])
                     for r in resolve_snapshots(raw, single_shuffle=single).collect())
        assert got == [("a", 12), ("b", 7)]


# Made-up posts around the report Monday 2022-10-10 (followers: a 100, b 50, z none).
CASE_B = [
    ("p1", "a", dt.datetime(2022, 10, 2, 23, 59, 59), 90, 0),
    ("p2", "a", dt.datetime(2022, 10, 3, 0, 0, 0), 8, 2),
    ("p3", "b", dt.datetime(2022, 10, 5, 9, 0, 0), 4, 1),
    ("p4", "b", dt.datetime(2022, 10, 9, 23, 59, 59), 9, 1),
    ("p5", "a", dt.datetime(2022, 10, 10, 0, 0, 0), 50, 0),
    ("p6", "z", dt.datetime(2022, 10, 6, 12, 0, 0), 99, 1),
    ("p7", "a", dt.datetime(2022, 10, 7, 12, 0, 0), None, 3),
]


@pytest.fixture()
def case_b(spark):
    p = spark.createDataFrame(CASE_B, "permalink string, name string, timestamp timestamp_ntz, "
                                      "like_count long, comments_count long")
    s = spark.createDataFrame([("a", D(2022, 10, 10), 100), ("b", D(2022, 10, 10), 50)],
                              "name string, date date, followers_count long")
    return p, s


def test_week_is_half_open(case_b):
    p, _ = case_b
    week = {r["permalink"] for r in posts.posts_in_week(p, "2022-10-10").collect()}
    assert week == {"p2", "p3", "p4", "p6", "p7"}
    both = {r["permalink"] for r in posts.posts_in_week(p, "2022-10-10", inclusive="both").collect()}
    assert both == week | {"p5"}


def test_report_monday_of_edge_times(case_b):
    p, _ = case_b
    got = {r["permalink"]: r["report_date"] for r in posts.with_report_date(p).collect()}
    assert got["p1"] == D(2022, 10, 3) and got["p2"] == D(2022, 10, 10) and got["p5"] == D(2022, 10, 17)


def test_top_posts_order_ties_and_unrated(case_b):
    p, s = case_b
    rated = posts.posts_with_followers(posts.posts_in_week(p, "2022-10-10"), s, "2022-10-10")
    assert "p6" not in {r["permalink"] for r in rated.collect()}
    top = posts.top_posts(rated, k=3, target="a").orderBy("scope", "position").collect()
    assert [(r["scope"], r["permalink"]) for r in top] == [
        ("all", "p4"), ("all", "p2"), ("all", "p3"), ("target", "p2")]


def test_report_calendar_noon_cutoff(spark):
    cal = weekly.report_calendar(spark, "2022-10-17T11:59:00+09:00")
    assert [r["report_date"] for r in cal.collect()] == [D(2022, 10, 10), D(2022, 10, 3)]
    assert weekly.report_calendar(spark, "2022-10-01T00:00:00+09:00").count() == 0


def test_changes_since_a_day_equal_the_full_summary(spark, case_a, tmp_path):
    full = metrics.changes_since(case_a, None, None, periods=1)
    path = str(tmp_path / "state")
    full.select(*metrics.STATE_COLUMNS).write.parquet(path)
    state = spark.read.parquet(path)
    for since in ("2022-10-04", "2022-10-05", "2022-10-06"):
        part = {(r["name"], r["date"]): tuple(r) for r in
                metrics.changes_since(case_a, state, since, periods=1).select(*metrics.SUMMARY_COLUMNS).collect()}
        want = {(r["name"], r["date"]): tuple(r) for r in
                metrics.change_summary(case_a).where(F.col("date") >= F.lit(since).cast("date")).collect()}
        assert part == want, since
