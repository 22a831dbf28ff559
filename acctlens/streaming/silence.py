"""Alerts for accounts whose daily fetch has stopped, from the stream of landed account fetches.

The engine keeps a small state per account: the stretches of days it was seen on, so that a late
row can shorten, split or end a silence however long ago that was.  An account that isn't seen
gets no row that could raise an alert; a timer does.  It runs on the days of the data: the
watermark stands at the latest day seen for any account, and a timer set behind an account's last
day goes off once the others are far enough ahead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctlens import workspace
from acctlens.streaming.landing import landing_stream

DAY_MS = 86_400_000
#: Event times are moved this far ahead and the watermark as far back: it then stands at the latest
#: day itself, and no row comes too late for it.
SHIFT_DAYS = 36_500
STATE = "first array<int>, last array<int>, name array<string>, fetched array<long>, open_days int"
ALERT = "id long, last_day int, name string, silent_days int, resumed_day int"


class Stretch(NamedTuple):
    """Days in a row on which an account was seen, with the name in the latest fetch of the last one."""
    first: int
    last: int
    name: str
    fetched: int


def add_days(stretches: list[Stretch], seen: Iterable[tuple[int, int, str]]) -> list[Stretch]:
    """Fold fetches (day, fetch time, name) into an account's stretches; their order doesn't matter."""
    new = [Stretch(day, day, name, fetched) for day, fetched, name in seen]
    out: list[Stretch] = []
    for s in sorted([*stretches, *new], key=lambda s: (s.first, s.last)):
        if not out or s.first > out[-1].last + 1:
            out.append(s)
            continue
        last = max(out[-1], s, key=lambda x: (x.last, x.fetched))
        out[-1] = last._replace(first=out[-1].first)
    return out


def silences(stretches: list[Stretch], open_days: int, least: int) -> dict[int, tuple[str, int, int | None]]:
    """Silences by their last day before: name, length and the day of return, if it has come."""
    found = {a.last: (a.name, b.first - a.last - 1, b.first) for a, b in zip(stretches, stretches[1:])}
    if stretches:
        found[stretches[-1].last] = (stretches[-1].name, open_days, None)
    return {day: s for day, s in found.items() if s[1] >= least}


def watch(least: int):
    """The state function: alerts that are new or changed; a length of 0 withdraws one."""
    def update(key: tuple[int], rows: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        before, open_days = [], 0
        if state.exists:
            *columns, open_days = state.get
            before = [Stretch(*s) for s in zip(*columns)]
        after = before if state.hasTimedOut else add_days(before, (
            row for part in rows for row in zip(part["day"].tolist(), part["fetched"].tolist(), part["name"])))
        today, last = max(state.getCurrentWatermarkMs(), 0) // DAY_MS, after[-1].last
        silent = max(today - last, 0)
        state.update((*map(list, zip(*after)), silent))
        # Due when the account has been silent for long enough, then on every further day.
        state.setTimeoutTimestamp((last + max(silent + 1, least)) * DAY_MS - 1)
        old, new = silences(before, open_days, least), silences(after, silent, least)
        changed = [(key[0], day, *new.get(day, (None, 0, None))) for day in sorted(old.keys() | new.keys())
                   if old.get(day) != new.get(day)]
        if changed:
            frame = pd.DataFrame(changed, columns=["id", "last_day", "name", "silent_days", "resumed_day"])
            yield frame.astype({"resumed_day": "Int32"})
    return update


def silent_accounts(spark: SparkSession, folder: str, *, least_days: int = 2, base: str | None = None,
                    files_per_batch: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Every silence of at least ``least_days`` days in the landed account fetches, and when it ended.

    A silence is reported while it lasts and grows from day to day; ``resumed_on`` is NULL until
    the account is seen again.  Each micro-batch writes what changed in a folder of its own below
    ``base``, which also holds the stream's checkpoint: a replayed batch replaces its folder, and
    running again with the same ``base`` goes on where the last run stopped.
    """
    base = base or workspace.run_dir(spark, "silent-accounts")
    fetches = landing_stream(spark, folder, "account_snapshots", files_per_batch=files_per_batch,
                             file_pattern=file_pattern and file_pattern.replace("{table}", "account_snapshots"))
    # From a number of seconds, a day doesn't depend on the session's time zone.
    clock = F.timestamp_seconds((F.unix_date("date").cast("long") + SHIFT_DAYS) * (DAY_MS // 1000))
    seen = fetches.select("id", "name", F.unix_date("date").alias("day"), F.unix_micros("fetched_at").alias("fetched"),
                          clock.alias("clock")).withWatermark("clock", f"{SHIFT_DAYS} days")
    alerts = seen.groupBy("id").applyInPandasWithState(
        watch(least_days), T._parse_datatype_string(ALERT), T._parse_datatype_string(STATE), "update", "EventTimeTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/alerts/batch={batch_id}")

    (alerts.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return current_alerts(spark, base)


def current_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The latest state of every alert written below ``base``."""
    written = spark.read.schema(f"{ALERT}, batch long").parquet(f"{base}/alerts")
    latest = written.groupBy("id", "last_day").agg(
        F.max_by(F.struct("name", "silent_days", "resumed_day"), "batch").alias("now")).where("now.silent_days > 0")
    return latest.select("id", F.date_from_unix_date("last_day").alias("last_date"), "now.name",
                         F.col("now.silent_days").cast("long").alias("silent_days"),
                         F.date_from_unix_date("now.resumed_day").alias("resumed_on"))
