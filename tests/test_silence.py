"""Silence alerts: any order and splitting of the stream gives the same result."""

import datetime as dt
import os
import random

from acctlens.streaming import silence
from tests.test_streaming import PATTERN, _rows, _split_landing


def test_stretches_do_not_depend_on_order():
    r = random.Random(2)
    seen = [(r.randrange(60), r.randrange(1000), f"n{i}") for i in range(70)]
    whole = silence.add_days([], seen)
    latest = {day: max(x for x in seen if x[0] == day) for day, _, _ in seen}
    assert {d for s in whole for d in range(s.first, s.last + 1)} == set(latest)
    assert all((s.fetched, s.name) == latest[s.last][1:] and s.last + 1 not in latest for s in whole)
    for _ in range(20):
        r.shuffle(seen)
        parts, cut = [], sorted(r.sample(range(70), 4))
        for a, b in zip([0, *cut], [*cut, 70]):
            parts = silence.add_days(parts, seen[a:b])
        assert parts == whole


def test_stream_in_batches_after_a_restart_and_again(spark, data_dir, tmp_path):
    folder, land, base = os.path.join(data_dir, "sf0.01"), str(tmp_path / "land"), str(tmp_path / "base")
    whole = _rows(silence.silent_accounts(spark, folder, base=str(tmp_path / "one")))
    _split_landing(spark, folder, land)
    for number in (3, 1):       # the latest fetches land first
        silence.silent_accounts(spark, land, base=base, file_pattern="{table}-" + f"[{number}].parquet")
    split = _rows(silence.silent_accounts(spark, land, base=base, files_per_batch=1, file_pattern=PATTERN))
    again = _rows(silence.silent_accounts(spark, land, base=base, files_per_batch=1, file_pattern=PATTERN))
    assert whole and split == whole and again == whole


def test_a_silence_is_reported_while_it_lasts_and_withdrawn(spark, tmp_path):
    from acctlens import schemas

    def land(number, rows):
        day = lambda d: dt.date(2024, 6, d)
        data = [{"id": i, "name": n, "date": day(d), "fetched_at": dt.datetime(2024, 6, d, 1)} for i, n, d in rows]
        frame = spark.createDataFrame([[x.get(c) for c in schemas.ACCOUNT_SNAPSHOTS.fieldNames()] for x in data],
                                      schemas.ACCOUNT_SNAPSHOTS)
        frame.coalesce(1).write.parquet(f"{tmp_path}/in/account_snapshots-{number}.parquet")
        alerts = silence.silent_accounts(spark, f"{tmp_path}/in", base=f"{tmp_path}/base", file_pattern=PATTERN)
        return {(r.id, r.last_date.day): (r.name, r.silent_days, r.resumed_on and r.resumed_on.day) for r in alerts.collect()}

    assert land(1, [(1, "a", 1), (2, "b", 1), (2, "b", 2)]) == {}
    assert land(2, [(2, "b", 4)]) == {(1, 1): ("a", 3, None)}
    assert land(3, [(2, "b", 9)]) == {(1, 1): ("a", 8, None), (2, 4): ("b", 4, 9)}
    assert land(4, [(1, "c", 8), (2, "b", 5)]) == {(1, 1): ("a", 6, 8), (2, 5): ("b", 3, 9)}
    assert land(5, [(1, "d", 4), (2, "b", 7)]) == {(1, 1): ("a", 2, 4), (1, 4): ("d", 3, 8)}
