"""Approximate jobs stay within their documented error of the exact answer."""

import math
import os

import pytest

from acctlens.plans import account_views, post_views, reference_sql
from tests import compare


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_engagement_rate_quantiles_within_rank_error(spark, folder):
    con = compare.duck(folder)
    values = {}
    for d, x in con.sql("""
        WITH """ + reference_sql._SNAPSHOTS + """
        SELECT date, engagementrate FROM enriched WHERE engagementrate IS NOT NULL""").fetchall():
        values.setdefault(d, []).append(x)
    got = account_views.engagement_rate_quantiles(spark, folder).collect()
    assert got
    for r in got:
        xs = sorted(values.get(r["date"], []))
        assert r["n"] == len(xs)
        if not xs:
            assert r["p50"] is None and r["p90"] is None
            continue
        slack = math.ceil(0.01 * len(xs))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            k = math.ceil(q * len(xs))
            allowed = {xs[i - 1] for i in range(max(1, k - slack), min(len(xs), k + slack) + 1)}
            assert v in allowed, (r["date"], q, v)


def test_weekly_posters_within_five_percent(spark, folder):
    con = compare.duck(folder)
    exact = {d: (a, b) for d, a, b in con.sql(reference_sql.APPROX_WEEKLY_POSTERS_EXACT).fetchall()}
    got = {r["report_date"]: (r["posters"], r["posts"])
           for r in post_views.approx_weekly_posters(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, (a, b) in exact.items():
        ga, gb = got[d]
        assert abs(ga - a) <= 0.05 * a and abs(gb - b) <= 0.05 * b, (d, got[d], exact[d])
