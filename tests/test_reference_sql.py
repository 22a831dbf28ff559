"""Every job with an exact definition equals its reference SQL run in DuckDB."""

import os

import pytest

from acctlens.plans import (account_views, audience_views, daily_run, group_views, maintenance, post_views,
                            reference_sql, stored_changes, table_jobs, weekly_report)
from acctlens.streaming import jobs as streaming_jobs
from acctlens.streaming import sessions, silence
from tests import compare

MODULES = (account_views, audience_views, daily_run, group_views, maintenance, post_views, stored_changes, table_jobs,
           weekly_report, streaming_jobs, sessions, silence)
# Jobs registered under a second name.
ALIASES = {"weekly_summary": weekly_report.weekly_summary_refresh,
           "weekly_media": weekly_report.weekly_media_refresh}


def job(name):
    if name in ALIASES:
        return ALIASES[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return compare.duck(folder)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, folder, con, name):
    result = job(name)(spark, folder)
    problem = compare.diff(result, con, reference_sql.QUERIES[name])
    assert problem is None, f"{name}: {problem}"
