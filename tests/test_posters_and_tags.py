"""Hashtag sets and retained posters against plain sets."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from acctlens.operators import hashtags, retention
from acctlens.plans import inputs, post_views


def closed(posts, least):
    """All sets of tags that are the whole overlap of some posts, with the posts that hold them."""
    sets = set()
    for tags in {frozenset(t) for _, t, _ in posts}:
        sets |= {tags & s for s in sets} | {tags}
    for s in sets:
        held = [p for p in posts if s <= set(p[1])]
        if len(s) > 1 and len(held) >= least:
            yield s, held


def test_sets_are_closed_and_complete(spark):
    r = random.Random(9)
    block = ["wine", "wein", "vino", "와인", "Ω", "vin"]
    posts = []
    for i in range(700):
        tags = r.sample("abcdefgh", r.randrange(5)) + r.choice([[], [], block, block[:2]])
        posts.append((r.choice(["hot"] * 5 + ["x", "y"]), tags, r.choice([None, 1.5, 4.0])))
    posts += [("z", ["only"], 1.0), ("z", [], None), ("z", ["rare", "pair"], None)]
    frame = spark.createDataFrame(posts, "name string, tags array<string>, post_rate double").repartition(3)
    for share in (0.005, 0.05):
        got = {row.hashtags: row[1:] for row in hashtags.hashtag_sets(frame, share).collect()}
        least = share * sum(bool(t) for _, t, _ in posts)
        wanted = {" ".join(sorted(s, key=str.encode)): (len(s), held) for s, held in closed(posts, least)}
        assert got.keys() == wanted.keys() and len(got) > 20
        for tags, (n, held) in wanted.items():
            rates = [x for _, _, x in held if x is not None]
            mean = sum(rates) / len(rates) if rates else None
            assert got[tags] == (n, len(held), len({name for name, _, _ in held}), len(rates), pytest.approx(mean))
    assert hashtags.hashtag_sets(frame.where("name = 'nobody'")).count() == 0


def test_posters_of_any_two_periods(spark):
    r = random.Random(3)
    day = lambda: dt.datetime(2024, r.choice([1, 2, 2, 4]), r.randint(1, 28), 23, 59)
    posts = [(f"n{int(r.triangular(0, 40_000, 0))}", day()) for _ in range(90_000)]
    table = retention.daily_posters(spark.createDataFrame(posts, "name string, timestamp timestamp_ntz")).cache()

    def check(got, first, second):
        a, b = ({n for n, t in posts if p(t.date())} for p in (first, second))
        assert abs(got.posters_a - len(a)) <= 0.05 * len(a) + 1 and abs(got.posters_b - len(b)) <= 0.05 * len(b) + 1
        assert abs(got.posters_both - len(a & b)) <= 0.05 * len(a | b) + 1
        assert got.posters_both <= min(got.posters_a, got.posters_b)

    months = retention.retained_by_month(table).collect()
    assert sorted((m.month_a.month, m.month_b.month) for m in months) == [(1, 2), (1, 4), (2, 4)]
    for m in months:
        check(m, lambda d: d.month == m.month_a.month, lambda d: d.month == m.month_b.month)
    dates = [dt.date(2024, 1, 5), dt.date(2024, 2, 20), dt.date(2024, 2, 10), dt.date(2024, 4, 2), dt.date(2025, 1, 1)]
    for a, b, c, d in ((0, 1, 2, 3), (0, 3, 0, 3), (0, 1, 4, 4)):
        got = retention.retained(table, F.col("day").between(dates[a], dates[b]), F.col("day").between(dates[c], dates[d])).first()
        check(got, lambda x: dates[a] <= x <= dates[b], lambda x: dates[c] <= x <= dates[d])


def test_small_tables_are_counted_exactly(spark, data_dir, tmp_path):
    folder, table = os.path.join(data_dir, "sf0.01"), str(tmp_path / "summaries")
    posts = inputs.posts(spark, folder).select("name", F.trunc(F.to_date("timestamp"), "month").alias("m")).distinct().collect()
    months = {m: {p.name for p in posts if p.m == m} for m in {p.m for p in posts}}
    got = {(r.month_a, r.month_b): r[2:] for r in post_views.retained_posters(spark, folder, table=table).collect()}
    assert got == {(a, b): (len(x), len(y), len(x & y)) for a, x in months.items() for b, y in months.items() if a < b}
    assert "day" in spark.read.parquet(table).columns
