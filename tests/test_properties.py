"""Laws the jobs must obey: order and repeat independence, exact numbering, lossless CSV."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from acctlens.operators import metrics
from acctlens.operators.ordering import number_rows
from acctlens.operators.posts import post_page, resolve_posts
from acctlens.operators.snapshots import resolve_snapshots, validate_snapshots
from acctlens.schemas import LATEST_MEDIA, MissingColumnsError
from acctlens.sources.csv_io import read_csv, write_csv
from acctlens.sources.tables import scan_table
from tests import compare


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rows(df):
    return compare.normalise(tuple(r) for r in df.collect())


def test_change_summary_ignores_row_order_and_repeats(spark, sf001):
    raw = scan_table(spark, sf001, "daily_summary")
    base = _rows(metrics.change_summary(resolve_snapshots(raw)))
    shuffled = raw.unionByName(raw.sample(fraction=0.3, seed=7)).orderBy(F.rand(11)).repartition(5)
    assert _rows(metrics.change_summary(resolve_snapshots(shuffled))) == base


def test_post_resolution_ignores_order_and_repeats(spark, sf001):
    raw = scan_table(spark, sf001, "latest_media")
    base = _rows(resolve_posts(raw))
    again = raw.unionByName(raw.limit(500)).orderBy(F.rand(3)).repartition(7)
    assert _rows(resolve_posts(again)) == base


def test_number_rows_matches_brute_force_on_a_skewed_group(spark):
    rnd = random.Random(5)
    # Made-up rows: one group holds most of the rows, many ties on the score.
    data = [("hot" if rnd.random() < 0.7 else f"g{rnd.randrange(30)}", rnd.choice([None, 0, 1, 2, 3, 50]),
             f"k{i:06d}") for i in range(6000)]
    df = spark.createDataFrame(data, "grp string, score long, key string").repartition(9)
    got = {(r["grp"], r["key"]): r["position"]
           for r in number_rows(df, [F.col("score").desc_nulls_last(), F.col("key")], by=["grp"]).collect()}
    expect = {}
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g),
                         key=lambda d: (d[1] is None, -(d[1] or 0), d[2]))
        for i, d in enumerate(members, 1):
            expect[(g, d[2])] = i
    assert got == expect


def test_number_rows_without_groups_is_a_permutation(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("v")).repartition(6)
    got = sorted((r["v"], r["position"]) for r in number_rows(df, [F.col("v")]).collect())
    assert got == [(i, i + 1) for i in range(2000)]


def test_post_page_clamps_offset(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(f"p{i}", "acc", ts + dt.timedelta(hours=i), dt.date(2024, 6, 30), "IMAGE", i, 0, None)
            for i in range(5)]
    posts = spark.createDataFrame(rows, "permalink string, name string, timestamp timestamp_ntz, date date, "
                                        "media_type string, like_count long, comments_count long, caption string")
    page = post_page(posts, "acc", n_view=3, offset=10).orderBy("position").collect()
    assert [(r["position"], r["permalink"]) for r in page] == [(3, "p2"), (4, "p1"), (5, "p0")]
    assert post_page(posts, "nobody", n_view=3, offset=2).count() == 0


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up captions exercising separators, quotes, newlines, emoji, spaces, empty and NULL.
    captions = ['a, "quoted" caption\nwith a newline 🍷', "", None, "  padded  ", '""', "끝맛이 좋다, \"정말\"",
                "\r\nwindows line", "tab\tand,comma"]
    ts = dt.datetime(2024, 1, 1, 12, 30, 15, 123456)
    rows = [(f"p{i}", i, "acc", ts, dt.date(2024, 6, 30), i, None if i == 2 else i, "VIDEO",
             None if i % 3 == 0 else f"u{i}", c) for i, c in enumerate(captions)]
    df = spark.createDataFrame(rows, LATEST_MEDIA)
    path = str(tmp_path / "posts")
    write_csv(df, path)
    back = read_csv(spark, path, LATEST_MEDIA)
    assert _rows(back) == _rows(df)


def test_validation_requires_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(f"{path}/daily_summary.parquet")
    with pytest.raises(MissingColumnsError):
        scan_table(spark, path, "daily_summary")


def test_validation_quarantine_counts_every_input_row(spark, sf001):
    raw = scan_table(spark, sf001, "daily_summary")
    clean, quarantine = validate_snapshots(raw)
    total = quarantine.agg(F.sum("n_rows")).first()[0] or 0
    assert clean.count() + total == raw.count()


def test_deep_post_pages_follow_the_chosen_order(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(f"p{i:03d}", "acc", ts + dt.timedelta(hours=i % 7), dt.date(2024, 6, 30), "IMAGE", i, 0, None)
            for i in range(40)]
    posts = spark.createDataFrame(rows, "permalink string, name string, timestamp timestamp_ntz, date date, "
                                        "media_type string, like_count long, comments_count long, caption string")
    newest = sorted(rows, key=lambda r: (-r[2].hour, r[0]))
    for key, order in (("date", newest), ("like_count", rows[::-1])):
        page = post_page(posts, "acc", n_view=4, offset=20, sort_key=key).orderBy("position").collect()
        assert [(r["position"], r["permalink"]) for r in page] == [(i + 1, order[i][0]) for i in range(20, 24)]


def test_number_rows_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("g", 2)], "grp string, v long")
    got = sorted((r["grp"] or "", r["v"], r["position"])
                 for r in number_rows(df, [F.col("v")], by=["grp"]).collect())
    assert got == [("", 1, 1), ("", 3, 2), ("g", 2, 1)]
