"""Randomised tables full of odd rows: jobs still equal their reference SQL.

The rows are made up for the test: a few accounts whose names differ only in
case or spaces, tied and zero follower counts, NULL counters, exact copies,
restatements, missing days and posts at week boundaries.
"""

import datetime as dt
import os
import random

import pytest

from acctlens.plans import account_views, maintenance, post_views, reference_sql, table_jobs, weekly_report
from acctlens.schemas import DAILY_SUMMARY, LATEST_MEDIA
from tests import compare

NAMES = ["a", "b", "A", " a", "c", "d"]
JOBS = {
    "change_summary": account_views.change_summary,
    "multi_period_changes": account_views.multi_period_changes,
    "calendar_period_change": account_views.calendar_period_change,
    "fill_changes": account_views.fill_changes,
    "account_card": account_views.account_card,
    "leaderboard": account_views.leaderboard,
    "date_bounds": account_views.date_bounds,
    "account_roster": account_views.account_roster,
    "name_id_conflicts": account_views.name_id_conflicts,
    "snapshot_validation": maintenance.snapshot_validation,
    "weekday_sample": weekly_report.weekday_sample,
    "best_worst_movers": weekly_report.best_worst_movers,
    "post_feed": post_views.post_feed,
    "post_engagement_rate": post_views.post_engagement_rate,
    "weekly_post_activity": post_views.weekly_post_activity,
    "snapshot_gaps": account_views.snapshot_gaps,
    "grid_pivot": table_jobs.grid_pivot,
}


def _maybe(rnd, value, p=0.15):
    return None if rnd.random() < p else value


def _tables(rnd):
    start = dt.date(2024, 5, 27)
    snaps = []
    for i, name in enumerate(NAMES):
        uid = i if name.strip().lower() != "a" else 0
        for d in range(35):
            if rnd.random() < 0.2:
                continue
            day = start + dt.timedelta(days=d)
            loaded = dt.datetime.combine(day, dt.time(9)) + dt.timedelta(days=rnd.choice([1, 1, 1, 3]))
            row = [uid, name, day, _maybe(rnd, rnd.choice([0, 1, 4])), _maybe(rnd, rnd.choice([0, 5, 5, 10, 100])),
                   _maybe(rnd, rnd.choice([0, 1, 2, 8])), _maybe(rnd, rnd.choice([0, 3, 9])),
                   _maybe(rnd, rnd.choice([0, 1, 2])), None, rnd.choice([None, "", "bio"]), None, loaded]
            snaps.append(tuple(row))
            if rnd.random() < 0.15:
                snaps.append(tuple(row))
            if rnd.random() < 0.15:
                again = list(row)
                again[4] = rnd.choice([None, 0, 7, 100])
                again[11] = loaded + dt.timedelta(hours=rnd.choice([-5, 5]))
                snaps.append(tuple(again))
    rnd.shuffle(snaps)
    posts = []
    for k in range(160):
        name = rnd.choice(NAMES[:4] + ["zz"])
        day = start + dt.timedelta(days=rnd.randrange(35))
        ts = dt.datetime.combine(day, rnd.choice([dt.time(0), dt.time(23, 59, 59), dt.time(12, 30)]))
        fetched = dt.date(2024, 6, 30) - dt.timedelta(days=rnd.choice([0, 0, 3]))
        row = (f"p{k % 140}", k % 140, name, ts, fetched, _maybe(rnd, rnd.choice([0, 1, 5])),
               _maybe(rnd, rnd.choice([0, 2])), rnd.choice(["IMAGE", "VIDEO", "CAROUSEL_ALBUM"]),
               _maybe(rnd, "u"), rnd.choice([None, "", 'x, "y"\nz']))
        posts.append(row)
        if rnd.random() < 0.1:
            posts.append(row)
    return snaps, posts


@pytest.fixture(scope="module", params=[1, 2, 3])
def folder(request, spark, tmp_path_factory):
    rnd = random.Random(request.param)
    snaps, posts = _tables(rnd)
    path = str(tmp_path_factory.mktemp(f"random{request.param}"))
    spark.createDataFrame(snaps, DAILY_SUMMARY).coalesce(1).write.parquet(os.path.join(path, "daily_summary.parquet"))
    spark.createDataFrame(posts, LATEST_MEDIA).coalesce(1).write.parquet(os.path.join(path, "latest_media.parquet"))
    return path


@pytest.fixture(scope="module")
def con(folder):
    return compare.duck(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_random_tables_match_reference_sql(spark, folder, con, name):
    problem = compare.diff(JOBS[name](spark, folder), con, reference_sql.QUERIES[name])
    assert problem is None, f"{name}: {problem}"
