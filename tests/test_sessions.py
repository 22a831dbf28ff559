"""Posting sessions: pauses, midnights and late posts; any splitting of the stream gives the same result."""

import datetime as dt
import os
import random

from acctlens import schemas
from acctlens.streaming import sessions
from tests.test_streaming import PATTERN, _rows, _split_landing


def plain(posts, pause):
    out = []
    for name, at, e in sorted(posts, key=lambda p: p[:2]):
        if out and out[-1][0] == name and at - out[-1][2] <= pause:
            out[-1][2:4] = at, out[-1][3] + 1
            out[-1][4] = out[-1][4] if e is None else e + (out[-1][4] or 0)
        else:
            out.append([name, at, at, 1, e])
    return sorted(map(tuple, out))


def test_sessions_over_midnights_and_late_posts(spark, tmp_path):
    r = random.Random(6)
    start, posts = dt.datetime(2024, 6, 1, 20), {}
    for batch in range(3):
        for i in range(150):        # made-up fetches; some change the name or time of a known post
            post = r.choice([*posts, 1000 * batch + i]) if r.random() < 0.3 else 1000 * batch + i
            at = start + dt.timedelta(minutes=r.randrange(6000)) if post not in posts or r.random() < 0.2 else posts[post][1]
            posts[post] = (r.choice(["hot", "hot", "hot", "b", "c"]), at, r.choice([None, 3, 5]), batch, i)
        rows = [{"media_id": p, "name": n, "timestamp": t, "date": dt.date(2024, 6, 10 + b), "like_count": e,
                 "fetched_at": dt.datetime(2024, 6, 10 + b, 1) + dt.timedelta(seconds=k), "comments_count": 0}
                for p, (n, t, e, b, k) in posts.items() if b == batch]
        frame = spark.createDataFrame([[x.get(c) for c in schemas.MEDIA_FETCHES.fieldNames()] for x in rows], schemas.MEDIA_FETCHES)
        frame.coalesce(1).write.parquet(f"{tmp_path}/in/media_fetches-{batch}.parquet")
        for pause in (30, 60, 3000):
            got = sessions.posting_sessions(spark, f"{tmp_path}/in", base=f"{tmp_path}/{pause}", pause_minutes=pause,
                                            file_pattern=PATTERN)
            assert sorted(map(tuple, got.collect()), key=lambda x: x[:2]) == plain(
                [p[:3] for p in posts.values()], dt.timedelta(minutes=pause))


def test_stream_in_batches_and_after_a_restart(spark, data_dir, tmp_path):
    folder, land, base = os.path.join(data_dir, "sf0.01"), str(tmp_path / "land"), str(tmp_path / "base")
    whole = _rows(sessions.posting_sessions(spark, folder, base=str(tmp_path / "one")))
    _split_landing(spark, folder, land)
    late_first = "{table}-[3].parquet"
    sessions.posting_sessions(spark, land, base=base, file_pattern=late_first)
    for _ in range(2):
        split = _rows(sessions.posting_sessions(spark, land, base=base, files_per_batch=1, file_pattern=PATTERN))
        assert whole and split == whole
    empty = sessions.posting_sessions(spark, str(tmp_path / "nothing"), base=str(tmp_path / "none"))
    assert empty.count() == 0
