"""Days on which an account's follower growth changed level.

The growth values of an account are cut into runs of neighbours that lie close to their run's
mean.  A cut has to lower the sum of squared differences by more than a penalty that grows with
the account's own day-to-day noise, so a noisy account needs a clearer change than a calm one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weight of the noise in the penalty of a further run.
PENALTY = 3.0
#: Totals that agree to this share are equal; fewer runs then win.
SAME = 1e-10


def best_runs(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs with the least total of squared differences and penalties.

    The best cut up to each value extends the best cut up to some earlier one.  A start that is
    already worse than cutting here, without its penalty, can't win later and is dropped.
    """
    x = values - values.mean()
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, runs, start = np.full(len(x) + 1, -penalty), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1, int)
    open_starts = np.array([0])
    for end in range(1, len(x) + 1):
        spread = squares[end] - squares[open_starts] - (total[end] - total[open_starts]) ** 2 / (end - open_starts)
        without = cost[open_starts] + np.maximum(spread, 0)
        least = without.min() + penalty
        slack = SAME * max(least, 0)
        equal = np.flatnonzero(without + penalty <= least + slack)
        pick = equal[np.lexsort((without[equal], runs[open_starts[equal]]))[0]]
        start[end], runs[end] = open_starts[pick], runs[open_starts[pick]] + 1
        cost[end] = without[pick] + penalty
        open_starts = np.append(open_starts[without <= cost[end] + slack], end)
    found, end = [], len(x)
    while end:
        end = start[end]
        found.append(int(end))
    return found[::-1]


def noise(values: np.ndarray) -> float:
    """Half the mean squared difference between neighbours; 0 for a single value."""
    return float(np.mean(np.diff(values) ** 2) / 2) if len(values) > 1 else 0.0


def daily_growth(snaps: DataFrame) -> DataFrame:
    """Percent follower growth a day since the previous snapshot, per ``name, date``.

    There is none at an account's first snapshot and after a count of zero.
    """
    known = snaps.where("followers_count is not null")
    w = Window.partitionBy("name").orderBy("date")
    growth = (F.try_divide(F.col("followers_count"), F.lag("followers_count").over(w)) - 1) * 100
    return (known.select("name", "date", (growth / F.date_diff("date", F.lag("date").over(w))).alias("growth"))
            .where("growth is not null"))


def follower_breaks(snaps: DataFrame) -> DataFrame:
    """One row per account and run of days with one level of growth; a later run starts with a break."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, series in zip(batch.column("name"), batch.column("series")):
                date, growth = series.values.flatten()
                values = growth.to_numpy()
                starts = best_runs(values, PENALTY * noise(values) * np.log(len(values)))
                for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
                    found.append((name.as_py(), number, date[a].as_py(), date[b - 1].as_py(), b - a, values[a:b].mean()))
            columns = zip(*found) if found else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    schema = pa.schema([("name", pa.string()), ("run_no", pa.int64()), ("start_date", pa.date32()),
                        ("end_date", pa.date32()), ("n_values", pa.int64()), ("mean_growth", pa.float64())])
    series = daily_growth(snaps).groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("date", "growth"))).alias("series"))
    return series.mapInArrow(cut, "name string, run_no long, start_date date, end_date date, n_values long, "
                                  "mean_growth double")
