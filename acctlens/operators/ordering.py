"""Consecutive positions (1, 2, 3, ...) over a sort order, without one-task windows.

``row_number()`` over a window with no partition, or over a partition that
holds a large share of the rows (one account can own a tenth of all posts),
runs in a single task.  Here the rows are instead range-partitioned by Spark's
sort, which splits even one huge group across many tasks, and numbered in
three steps:

1. sort globally and tag each row with ``monotonically_increasing_id`` (its
   task index and its index within the task); the sorted, tagged rows are
   checkpointed to the shared folder so every later step sees the same tags;
2. count rows per ``(task, group)`` and, per group, sum the counts of earlier
   tasks (a table bounded by tasks x groups, far smaller than the input);
3. join those offsets back on ``(task, group)``, a key that spreads a hot
   group over all the tasks that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens import workspace

_TASK_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], *, by: Sequence[str] = (),
                out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``by`` in ``order``.

    ``order`` must be a total order within each group (end it with a unique
    column) for positions to be reproducible.
    """
    spark = df.sparkSession
    workspace.shared_dir(spark)
    group_cols = list(by)
    sort_cols = [F.col(c).asc() for c in group_cols] + list(order)
    tagged = (df.orderBy(*sort_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    task = F.shiftright(F.col("_mid"), _TASK_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _TASK_BITS) - 1))
    tagged = tagged.withColumns({"_task": task, "_local": local})
    per_task = (tagged.groupBy("_task", *group_cols)
                .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")))
    before = Window.partitionBy(*group_cols).orderBy("_task") if group_cols else Window.orderBy("_task")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        F.col("_task").alias("_o_task"), *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_prior"))
    # NULL-safe equality keeps rows whose group value is NULL (they form one group).
    cond = F.col("_task") == F.col("_o_task")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    numbered = tagged.join(offsets, cond, "inner")
    position = (F.col("_prior") + F.col("_local") - F.col("_first") + 1).cast("long")
    return (numbered.withColumn(out, position)
            .drop("_mid", "_task", "_local", "_first", "_prior", "_o_task", *[f"_o_{c}" for c in group_cols]))
