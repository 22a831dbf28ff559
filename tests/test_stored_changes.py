"""Stored changes: any splitting of the fetches gives a full recomputation, and stopped runs are finished."""

import os

import pytest

from acctlens.operators import metrics
from acctlens.plans import stored_changes
from acctlens.streaming import jobs
from tests.test_streaming import PATTERN, _rows, _split_landing


def test_table_equals_recomputation_whatever_the_runs(spark, data_dir, tmp_path, monkeypatch):
    land, base = str(tmp_path / "land"), str(tmp_path / "base")
    _split_landing(spark, os.path.join(data_dir, "sf0.001"), land)

    def run(pattern=PATTERN):
        return stored_changes.stored_changes(spark, land, base=base, file_pattern=pattern)

    assert run("{table}-[2].parquet").count() > 0
    with monkeypatch.context() as stop:
        def lost(*_):
            raise RuntimeError("stopped before the stored table was changed")
        stop.setattr(stored_changes, "overwrite_partitions", lost)
        with pytest.raises(RuntimeError):
            run()
    late = run()        # finishes what was stopped
    assert late.count() > 0 and {r.action for r in late.collect()} == {"inserted", "updated"}
    daily = spark.read.schema(jobs.DAILY_SCHEMA).parquet(f"{base}/accounts/daily_summary")
    whole = metrics.change_summary(daily)
    assert _rows(stored_changes.look_up(spark, base)) == _rows(whole)
    assert run().count() == 0
    name, date = late.select("name", "date").first()
    one = stored_changes.look_up(spark, base, account=name, date=date)
    assert _rows(one) == _rows(whole.where(f"name = '{name}' and date = '{date}'"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "EqualTo(name" in plan and "Exchange" not in plan


def test_values_are_carried_over_gaps_only(spark, tmp_path):
    snaps = spark.sql("""select 'a' name, date'2024-01-01' + int(id) date, 1L follows_count,
        if(id in (1, 2), null, 100L + id) followers_count, 1L media_count, 1L like_count, 1L comments_count
        from range(5)""")
    whole = metrics.changes_since(snaps, None, None, periods=1)
    carried = [tuple(r) for r in whole.orderBy("date").select("carried_followers_count", "carried_media_count").collect()]
    assert carried == [(None, None), (100, None), (100, None), (None, None), (None, None)]
    whole.select(*metrics.STATE_COLUMNS).write.parquet(str(tmp_path / "state"))
    for day in range(2, 6):
        since = f"2024-01-0{day}"
        later = metrics.changes_since(snaps, spark.read.parquet(str(tmp_path / "state")), since, periods=1)
        assert _rows(later) == _rows(whole.where(f"date >= '{since}'"))
