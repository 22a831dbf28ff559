"""Physical plan shapes: few shuffles, no Python in the hot path, no one-task windows."""

import os
import re

import pytest

from acctlens.plans import account_views, post_views, weekly_report


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_summary_plan(spark, folder):
    text = plan(account_views.change_summary(spark, folder))
    # Copies are collapsed per task (partial aggregation) before the snapshot shuffle ...
    assert "partial_max_by" in text, text
    # ... all change windows share one shuffle by account ...
    by_name = re.findall(r"Exchange hashpartitioning\(name#\d+, \d+\)", text)
    assert len(by_name) == 1, text
    # ... and the rank is joined back from the follower histogram, not a window per date.
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert not re.search(r"Window \[rank\(", text), text


@pytest.mark.parametrize("job", [account_views.change_summary, account_views.account_card,
                                 post_views.top_posts, post_views.weekly_top_posts,
                                 weekly_report.best_worst_movers, account_views.trend_series])
def test_no_python_udfs(spark, folder, job):
    text = plan(job(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_text_columns_resolve_with_a_per_task_group_limit(spark, folder):
    text = plan(account_views.snapshot_dedup(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text, text


def test_latest_snapshot_filter_reaches_the_scan(spark, folder):
    df = account_views.latest_snapshot(spark, folder)
    text = df._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    # The latest-date predicate sits in the scan, below the resolution window.
    assert "DataFilters: [isnotnull(date" in scan and "scalar-subquery" in scan, text


def test_week_bounds_reach_the_scan(spark, folder):
    text = post_views.posts_in_week(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert any("PushedFilters" in s and "GreaterThanOrEqual(timestamp" in s for s in scans), text


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    text = plan(post_views.weekly_top_posts(spark, folder))
    assert "WindowGroupLimit" in text, text


def test_no_unpartitioned_window_over_snapshots(spark, folder):
    for job in (account_views.change_summary, account_views.daily_rank, weekly_report.weekday_sample):
        text = plan(job(spark, folder))
        assert "SinglePartition" not in text.split("Subquery")[0], text


def test_rank_without_broadcast_gives_the_same_result(spark, folder):
    from tests import compare

    broadcast = compare.normalise(tuple(r) for r in account_views.change_summary(spark, folder).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = account_views.change_summary(spark, folder)
        assert "SortMergeJoin" in plan(df)
        merged = compare.normalise(tuple(r) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert merged == broadcast


def test_positions_do_not_depend_on_shuffle_partitions(spark, folder):
    from tests import compare

    base = compare.normalise(tuple(r) for r in post_views.post_feed(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        other = compare.normalise(tuple(r) for r in post_views.post_feed(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert other == base
