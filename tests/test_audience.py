"""Engagement and audience analyses against plain computations."""

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctlens.functions.isotonic import isotonic
from acctlens.operators import breaks, outlook, similar
from acctlens.operators.asof import latest_before
from tests.test_plans import plan


def test_latest_fact_of_a_hot_key(spark):
    r = random.Random(4)
    start = dt.datetime(2023, 11, 20)
    when = lambda: start + dt.timedelta(minutes=r.randrange(200_000))
    key = lambda: r.choice(["hot"] * 8 + ["a", "b", "late", None])
    facts = list({(k, t): (k, t, i) for i, (k, t) in enumerate((key(), when()) for _ in range(300)) if k != "late"}.values())
    events = [(i, key(), r.choice([when(), r.choice(facts)[1]])) for i in range(2000)] + [(2000, "hot", None)]
    got = latest_before(
        spark.createDataFrame(events, "i int, name string, at timestamp_ntz"),
        spark.createDataFrame(facts, "name string, at timestamp_ntz, value int"),
        key="name", event_time=F.col("at"), fact_time=F.col("at"), out="fact", part="week")
    assert "hashpartitioning(_key" in plan(got) and "_part" in plan(got).split("Exchange hashpartitioning(")[1]
    for row in got.collect():
        before = [f for f in facts if row.at and f[0] == row.name and row.name is not None and f[1] <= row.at]
        best = max(before, key=lambda f: f[1], default=None)
        assert (row.fact and (row.fact["at"], row.fact["value"])) == (best and best[1:])
    assert got.count() == len(events)


def test_isotonic_values_are_the_closest_that_never_fall(spark):
    r = random.Random(1)
    rows = [[r.choice([0, 1, 2, 5, 9, 40]) for _ in range(n)] for n in [0, 1, 2, *range(3, 30)] * 4]
    frame = spark.createDataFrame([(x,) for x in rows], "x array<long>").select("x", isotonic(F.col("x")).alias("y"))
    for x, y in frame.collect():
        mean = lambda j, k: sum(x[j:k]) / (k - j)
        best = [max(min(mean(j, k) for k in range(i + 1, len(x) + 1)) for j in range(i + 1)) for i in range(len(x))]
        assert y == pytest.approx(best)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.1, 0.11, 0.5, 2.0, 2.1, -3.0]), min_size=1, max_size=9), st.sampled_from([0.3, 3.0]))
def test_runs_have_the_least_total(values, weight):
    x = np.array(values)
    penalty = weight * breaks.noise(x) * math.log(len(x))

    exact = [Fraction(v) for v in values]   # rounding must not make one of several equal cuts the best

    def total(starts):
        parts = [exact[a:b] for a, b in zip(starts, [*starts[1:], len(exact)])]
        squares = sum(sum(v * v for v in p) - sum(p) ** 2 / len(p) for p in parts)
        return float(squares) + penalty * (len(parts) - 1)

    cuts = [[0, *c] for n in range(len(x)) for c in itertools.combinations(range(1, len(x)), n)]
    least = min(map(total, cuts))
    fewest = min(len(c) for c in cuts if total(c) <= least + 1e-9 * abs(least))
    found = breaks.best_runs(x, penalty)
    assert total(found) == pytest.approx(least, rel=1e-9, abs=1e-12) and len(found) == fewest


def test_breaks_of_accounts(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    steady = [("steady", day(i), 1000 * 2 ** i) for i in range(20) if i != 7]
    jump = [("jump", day(i), round(1e6 * (1.01 ** min(i, 15) * 1.2 ** max(i - 15, 0)))) for i in range(25)]
    odd = [("one", day(1), 5), ("zero", day(1), 0), ("zero", day(2), 9), ("zero", day(4), None), ("zero", day(6), 18)]
    rows = steady + jump + odd
    for factor in (1, 3):
        frame = spark.createDataFrame([(n, d, f and f * factor) for n, d, f in rows],
                                      "name string, date date, followers_count long").repartition(4)
        got = {(r.name, r.run_no): (r.start_date, r.end_date, r.n_values) for r in breaks.follower_breaks(frame).collect()}
        assert got["jump", 1] == (day(1), day(15), 15) and got["jump", 2] == (day(16), day(24), 9)
        assert got["zero", 1] == (day(6), day(6), 1) and not any(name == "one" for name, _ in got)
        assert sum(n for (name, _), (_, _, n) in got.items() if name == "steady") == 18


def made_up_followers(names, days, seed):
    """Follower counts of accounts that grow, stall, jump or shrink, with noise and missing days."""
    g = np.random.default_rng(seed)
    start = dt.date(2024, 1, 3)
    for i in range(names):
        steps = g.normal(g.choice([-0.002, 0, 0.002, 0.01]), 0.002, days)
        steps[g.integers(days)] += g.choice([0, 0, 0.3, -0.2])
        counts = np.round(g.integers(500, 90_000) * np.exp(np.cumsum(steps)))
        first = int(g.choice([0, 0, 0, days // 2]))
        yield from ((f"n{i}", start + dt.timedelta(d), int(counts[d])) for d in range(first, days) if g.random() > 0.05)


def weekly(rows):
    """Plain series: for every Monday the latest value so far, or the first one."""
    first, last = min(r[1] for r in rows), max(r[1] for r in rows)
    mondays = [d for d in (first + dt.timedelta(i) for i in range((last - first).days + 1)) if d.weekday() == 0]
    series = {}
    for name in {r[0] for r in rows}:
        own = sorted((d, f) for n, d, f in rows if n == name and f is not None)
        series[name] = [next((f for d, f in reversed(own) if d <= m), own[0][1]) for m in mondays] if own else []
    return {n: np.array(s, float) for n, s in series.items() if len(set(s)) > 1}


@pytest.mark.parametrize("block", [2048, 100])
def test_similar_accounts(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rows = list(made_up_followers(600, 120, 3))
    rows += [("flat", dt.date(2024, 2, d), 70) for d in range(1, 20)]
    rows += [("late", dt.date(2024, 5, 1), 5), ("null", dt.date(2024, 3, 1), None)]
    rows += [(f"twin{i}", d, f * (i + 2)) for i in range(8) for n, d, f in rows if n == "n5"]
    series = weekly(rows)
    names = sorted(series)
    exact = np.corrcoef([series[n] for n in names])
    np.fill_diagonal(exact, -2)
    frame = spark.createDataFrame(rows, "name string, date date, followers_count long").repartition(3)
    got = {}
    for r in similar.similar_accounts(frame).collect():
        assert r.similarity == pytest.approx(exact[names.index(r.name), names.index(r.peer)], abs=1e-9)
        got.setdefault(r.name, {})[r.position] = r.similarity
    assert sorted(got) == names and all(sorted(p) == [1, 2, 3, 4, 5] for p in got.values())
    best = -np.sort(-exact, axis=1)[:, :5]
    near = [all(got[n][i + 1] >= best[j][i] - 0.01 for i in range(5)) for j, n in enumerate(names)]
    assert np.mean(near) >= (1 if block > len(names) else 0.95), np.mean(near)
    assert similar.similar_accounts(frame.where("name in ('flat', 'null')")).count() == 0
    assert similar.similar_accounts(frame.where("false")).count() == 0


def test_outlook_beats_repeating_the_last_count(spark):
    rows = list(made_up_followers(400, 150, 11)) + [("zero", dt.date(2024, 5, d), 0) for d in range(1, 28)]
    rows += [("once", dt.date(2024, 5, 20), 7), ("gone", dt.date(2024, 2, 1), 9), ("null", dt.date(2024, 5, 27), None)]
    frame = spark.createDataFrame(rows, "name string, date date, followers_count long").repartition(3)
    latest = max(r[1] for r in rows)
    got = outlook.follower_outlook(frame, latest).collect()
    newest = latest - dt.timedelta(latest.weekday())
    counts = {(n, d): f for n, d, f in rows if f is not None}
    days = lambda m: [m - dt.timedelta(i) for i in range(7, 14)]
    targets = [newest + dt.timedelta(7 * i) for i in range(-3, 2)]
    assert sorted((r.name, r.date) for r in got) == sorted(
        (n, m) for m in targets for n in {n for n, _ in counts} if any((n, d) in counts for d in days(m)))
    assert all(0 <= r.lower <= r.forecast <= r.upper and r.actual == counts.get((r.name, r.date)) for r in got)
    judged = [(r, next(counts[r.name, d] for d in days(r.date) if (r.name, d) in counts)) for r in got if r.actual]
    assert len(judged) > 1000
    missed = np.median([(abs(r.forecast / r.actual - 1), abs(last / r.actual - 1)) for r, last in judged], axis=0)
    assert missed[0] <= missed[1], missed
    assert 0.7 <= np.mean([r.lower <= r.actual <= r.upper for r, _ in judged]) <= 0.95

    known = frame.where(F.col("date") <= newest - dt.timedelta(7))      # later snapshots never alter a forecast
    before = {r.name: r[2:5] for r in outlook.follower_outlook(known, latest).collect() if r.date == newest}
    assert before == {r.name: r[2:5] for r in got if r.date == newest}
    assert outlook.follower_outlook(frame.where("false"), None).count() == 0
