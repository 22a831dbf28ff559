"""Followers one week ahead, with an error band that past forecasts have earned.

An account's weekly growth is smoothed recursively, and so is how far each week strayed from it.
How much of the growth to carry on, and how wide the band must be in terms of an account's own
noise, is learnt from the forecasts for all earlier Mondays.  A forecast for a Monday rests on
snapshots of a week before or earlier only, and so does all that it learns from.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of the newest week in the smoothed growth and noise.
GROWTH_WEIGHT, NOISE_WEIGHT = 0.3, 0.3
#: Shares of the smoothed growth that a forecast may carry on.
CARRIED = (0.0, 0.5, 0.8, 1.0)
#: Share of actual values that the band is meant to hold.
BAND = 0.8
WEEK = datetime.timedelta(7)


def smooth(count: np.ndarray, day: np.ndarray, first_monday: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected growth up to the next Monday, in logarithms, and weekly noise after every week.

    ``count`` and ``day`` hold each account's last snapshot of every week, ``nan`` if there is none.
    """
    n = len(count)
    growth, noise, last, last_day = np.zeros(n), np.full(n, np.nan), np.full(n, np.nan), np.full(n, np.nan)
    drift, spread = np.zeros(count.shape), np.zeros(count.shape)
    for week, (f, d) in enumerate(zip(count.T, day.T)):
        with np.errstate(invalid="ignore", divide="ignore"):
            rate = (np.log(f) - np.log(last)) / (d - last_day) * 7
        known = np.isfinite(rate)
        off = np.abs(rate - growth)
        noise = np.where(known, np.where(np.isnan(noise), off, noise + NOISE_WEIGHT * (off - noise)), noise)
        growth = np.where(known, growth + GROWTH_WEIGHT * (rate - growth), growth)
        seen = ~np.isnan(f)
        last, last_day = np.where(seen, f, last), np.where(seen, d, last_day)
        drift[:, week] = growth * (first_monday + 7 * (week + 1) - last_day) / 7
        # Counts are whole numbers, so small accounts jump by more.
        spread[:, week] = np.where(np.isnan(noise), 0.01, noise) + 1e-4 + 0.5 / np.maximum(last, 1)
    return drift, spread


def weekly_forecasts(snaps: DataFrame) -> DataFrame:
    """``name, date, latest, drift, noise, actual`` for every Monday a week or less after a weekly snapshot."""
    known = snaps.where("followers_count is not null")
    schema = "name string, date date, latest long, drift double, noise double, actual long"
    first, last = known.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return snaps.sparkSession.createDataFrame([], schema)
    monday = first + datetime.timedelta(-first.weekday() % 7)
    start, weeks = (monday - datetime.date(1970, 1, 1)).days, max(-((monday - last).days // 7), 0) + 1

    # A snapshot belongs to the week that ends on the Monday on or after it.
    week = F.ceil(F.date_diff("date", F.lit(monday)) / 7)
    series = known.groupBy("name", week.alias("week")).agg(
        F.max(F.struct(F.unix_date("date").alias("day"), F.col("followers_count").alias("count"))).alias("last")).groupBy(
        "name").agg(F.collect_list(F.struct("week", "last.day", "last.count")).alias("series"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("series")
            week, day, count = (x.to_numpy() for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            counts, days = np.full((2, len(lists), weeks), np.nan)
            counts[row, week], days[row, week] = count, day
            drift, noise = smooth(counts, days, start)
            at, w = np.nonzero(~np.isnan(counts))
            after = np.minimum(w + 1, weeks - 1)
            # Only a snapshot of the Monday itself shows what came.
            came = (w + 1 < weeks) & (days[at, after] == start + 7 * (w + 1))
            target = (start + 7 * (w + 1)).astype(np.int32)
            columns = [batch.column("name").take(pa.array(at)), pa.array(target).cast(pa.date32()),
                       pa.array(counts[at, w].astype(np.int64)), pa.array(drift[at, w]), pa.array(noise[at, w]),
                       pa.array(np.where(came, np.nan_to_num(counts[at, after]), 0).astype(np.int64), mask=~came)]
            yield pa.RecordBatch.from_arrays(columns, ["name", "date", "latest", "drift", "noise", "actual"])

    return series.mapInArrow(run, schema)


def follower_outlook(snaps: DataFrame, latest: datetime.date | None, mondays: int = 4) -> DataFrame:
    """``name, date, forecast, lower, upper, actual`` for the last ``mondays`` Mondays up to ``latest`` and the next one.

    Accounts without a snapshot in the week that ends seven days before a Monday get no forecast
    for it.  ``actual`` is NULL where there is no snapshot of that day.
    """
    spark = snaps.sparkSession
    rows = weekly_forecasts(snaps).checkpoint()
    if latest is None:
        return rows.selectExpr("name", "date", "drift as forecast", "drift as lower", "drift as upper", "actual")
    newest = latest - datetime.timedelta(latest.weekday())
    targets = [newest + WEEK * i for i in range(1 - mondays, 2)]

    forecast = F.col("latest") * F.exp(F.col("drift") * F.col("carried"))
    tried = rows.where("actual > 0 and latest > 0").withColumn("carried", F.explode(F.array(*map(F.lit, CARRIED))))
    # Rounded values keep the exact percentiles small, whatever the number of accounts.
    missed = F.round(F.least(F.abs(forecast / F.col("actual") - 1), F.lit(1)), 5)
    strayed = F.round(F.greatest(F.lit(-50), F.least(F.lit(50), F.log(F.col("actual") / forecast) / F.col("noise"))), 2)
    learnt = []
    for target in targets:
        past = F.col("date") <= F.lit(target - WEEK)
        learnt += [F.percentile(F.when(past, missed), 0.5), F.percentile(F.when(past, strayed), (1 - BAND) / 2),
                   F.percentile(F.when(past, strayed), (1 + BAND) / 2)]
    found = tried.groupBy("carried").agg(*learnt).collect()
    chosen = []
    for i, target in enumerate(targets):
        options = [(r[3 * i + 1], r[0], r[3 * i + 2], r[3 * i + 3]) for r in found if r[3 * i + 1] is not None]
        _, carried, low, high = min(options, default=(0, 0.0, -1.3, 1.3))
        chosen.append((target, carried, min(low, 0.0), max(high, 0.0)))
    settings = spark.createDataFrame(chosen, "date date, carried double, low double, high double")
    return rows.join(F.broadcast(settings), "date").select(
        "name", "date", forecast.alias("forecast"), (forecast * F.exp(F.col("low") * F.col("noise"))).alias("lower"),
        (forecast * F.exp(F.col("high") * F.col("noise"))).alias("upper"), "actual")
