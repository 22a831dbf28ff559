"""Daily rank, engagement rate, per-post ratios and period-over-period changes.

Nine metrics get change columns: the five counters, ``rank``,
``engagementrate`` and the two per-post ratios.  A change column is named
after the metric's stem (the name up to ``_count``) plus ``_diff`` or
``_pct_change``, so ``followers_count`` gives ``followers_diff``.

Changes are computed per account over its whole history, before any account,
date or weekday filter: filtering first would change ranks and turn a
seven-row lag into a seven-week one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions.exprs import percent_of, safe_ratio
from acctlens.operators.snapshots import COUNTERS

DERIVED = ("rank", "engagementrate", "like_media_ratio", "comments_media_ratio")
METRICS = COUNTERS + DERIVED
FUNCS = ("diff", "pct_change")


def stem(metric: str) -> str:
    """Change-column stem of a metric: the name up to ``_count``."""
    return metric.split("_count")[0]


def change_columns(metrics: Sequence[str] = METRICS, funcs: Sequence[str] = FUNCS,
                   periods: Sequence[int] = (1,)) -> list[str]:
    """Output change-column names in the library's order.

    Periods are outermost, then functions, then metrics.  With several periods
    each name gets a ``_{p}`` suffix so the columns stay distinct.
    """
    suffix = len(periods) > 1
    return [f"{stem(m)}_{fn}" + (f"_{p}" if suffix else "")
            for p in periods for fn in funcs for m in metrics]


def metric_columns(df: DataFrame) -> list[str]:
    """Numeric columns that are metrics by name: ``rank`` or containing ``count``, ``ratio`` or ``rate``."""
    numeric = {"bigint", "int", "smallint", "tinyint", "double", "float"}
    out = []
    for name, typ in df.dtypes:
        if typ in numeric or typ.startswith("decimal"):
            if name == "rank" or any(s in name for s in ("count", "ratio", "rate")):
                out.append(name)
    return out


def numeric_features(df: DataFrame, exclude: Iterable[str] = ("id",)) -> list[str]:
    """All numeric columns except ``exclude``: the features a trend view can plot."""
    skip = set(exclude)
    numeric = {"bigint", "int", "smallint", "tinyint", "double", "float"}
    return [n for n, t in df.dtypes if n not in skip and (t in numeric or t.startswith("decimal"))]


def daily_rank(snaps: DataFrame, *, date_col: str = "date", value_col: str = "followers_count",
               out: str = "rank") -> DataFrame:
    """Rank every snapshot within its date by ``value_col``, descending.

    ``rank = 1 + number of snapshots that date with a strictly larger value``,
    so ties share the lowest rank (1, 1, 3).  A NULL value gets a NULL rank and
    does not push anyone down.

    The rank is computed from a histogram of ``(date, value)`` counts rather
    than a window over each date: a window partitioned by date runs one task
    per date, and one date of a large table does not fit one task.  The
    histogram is built with partial aggregation, its cumulative counts come
    from a window over distinct values only, and it is joined back on
    ``(date, value)``.  Spark broadcasts the histogram when its size is under
    the broadcast threshold and otherwise shuffles both sides, with adaptive
    execution splitting tie-heavy keys.
    """
    hist = (snaps.where(F.col(value_col).isNotNull())
            .groupBy(date_col, value_col).agg(F.count(F.lit(1)).alias("_n")))
    above = (Window.partitionBy(date_col).orderBy(F.col(value_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(
        date_col, value_col,
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("long").alias(out))
    cols = snaps.columns
    joined = snaps.join(ranks, [date_col, value_col], "left")
    return joined.select(*cols, out)


def engagement_rate(df: DataFrame, out: str = "engagementrate") -> DataFrame:
    """``100 * (like_count + comments_count) / followers_count``; NULL on a NULL or zero divisor."""
    return df.withColumn(out, percent_of(F.col("like_count") + F.col("comments_count"),
                                         "followers_count").cast("double"))


def count_ratio(df: DataFrame, a: str, b: str) -> DataFrame:
    """``{a}_{b}_ratio = {a}_count / {b}_count`` as a double; NULL on a NULL or zero divisor."""
    return df.withColumn(f"{a}_{b}_ratio",
                         safe_ratio(f"{a}_count", f"{b}_count").cast("double"))


def enrich_snapshots(snaps: DataFrame) -> DataFrame:
    """Add ``rank``, ``engagementrate``, ``like_media_ratio`` and ``comments_media_ratio``."""
    ranked = daily_rank(snaps)
    return ranked.withColumns({
        "engagementrate": percent_of(F.col("like_count") + F.col("comments_count"),
                                     "followers_count").cast("double"),
        "like_media_ratio": safe_ratio("like_count", "media_count").cast("double"),
        "comments_media_ratio": safe_ratio("comments_count", "media_count").cast("double"),
    })


def _check_periods(periods: Sequence[int]) -> None:
    if not periods or any(int(p) < 1 for p in periods):
        raise ValueError("periods must be integers >= 1")


def add_changes(enriched: DataFrame, *, periods: Sequence[int] = (1,),
                funcs: Sequence[str] = FUNCS, metrics: Sequence[str] | None = None,
                key: str = "name", order: str = "date", pad_nulls: bool = True,
                fill: bool = False, calendar_days: bool = False,
                carried_prefix: str | None = None) -> DataFrame:
    """Append change columns for every metric, function and period.

    ``diff``: the value minus the value ``p`` rows earlier in the account's
    date order (rows, not days; a missed day is skipped over).  ``rank_diff``
    is negated, so climbing is positive.

    ``pct_change``: ``100 * (x / x' - 1)`` where, with ``pad_nulls`` (the
    default), NULLs are first replaced by the account's latest earlier
    non-NULL value (leading NULLs stay NULL).  ``rank_pct_change`` is not
    negated.

    ``calendar_days=True`` compares with the account's snapshot exactly ``p``
    calendar days earlier instead, NULL when that day has no snapshot.

    NULL operands, a missing earlier row and zero divisors give NULL; with
    ``fill=True`` every NULL change becomes 0.  All windows share one
    partitioning and ordering, so the whole summary costs a single shuffle
    (none when the input is already clustered by ``key``).

    ``carried_prefix`` names columns (``{prefix}{metric}``) that already hold
    the carried-forward values, for inputs that start mid-history.
    """
    _check_periods(periods)
    bad = [f for f in funcs if f not in FUNCS]
    if bad:
        raise KeyError(f"unknown change function: {bad[0]}")
    metrics = list(metrics) if metrics is not None else [m for m in METRICS if m in enriched.columns]
    # As SQL text, an expression reaches the JVM in one call instead of one for each of its parts.
    window = f"PARTITION BY `{key}` ORDER BY `{order}`"
    df = enriched
    if "pct_change" in funcs and pad_nulls and carried_prefix is None:
        df = df.withColumns({f"_ff_{m}": F.expr(
            f"last(`{m}`, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)") for m in metrics})

    def basis(m: str) -> str:
        if carried_prefix is not None:
            return f"{carried_prefix}{m}"
        return f"_ff_{m}" if pad_nulls else m

    def earlier(c: str, p: int) -> str:
        if calendar_days:
            return (f"first(`{c}`) OVER (PARTITION BY `{key}` ORDER BY unix_date(`{order}`)"
                    f" RANGE BETWEEN {p} PRECEDING AND {p} PRECEDING)")
        return f"lag(`{c}`, {p}) OVER ({window})"

    suffix = len(periods) > 1
    new: dict[str, Column] = {}
    for p in periods:
        tag = f"_{p}" if suffix else ""
        for fn in funcs:
            for m in metrics:
                if fn == "pct_change":
                    change = f"CAST((try_divide(`{basis(m)}`, {earlier(basis(m), p)}) - 1) * 100 AS DOUBLE)"
                elif m == "rank":
                    change = f"{earlier(m, p)} - `{m}`"
                else:
                    change = f"`{m}` - {earlier(m, p)}"
                new[f"{stem(m)}_{fn}{tag}"] = F.expr(change)
    out = df.withColumns(new)
    if fill:
        out = out.fillna(0, subset=list(new))
    return out.drop(*[c for c in out.columns if c.startswith("_ff_")])


def change_summary(snaps: DataFrame, *, periods: Sequence[int] = (1,), funcs: Sequence[str] = FUNCS,
                   fill: bool = False, calendar_days: bool = False, pad_nulls: bool = True,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Resolved snapshots -> enriched snapshots with change columns, in the library's column order.

    ``keep`` names extra input columns (profile fields, id) carried through
    to the end, so callers never join the result back to the snapshots.
    """
    enriched = enrich_snapshots(snaps)
    changed = add_changes(enriched, periods=periods, funcs=funcs, fill=fill,
                          calendar_days=calendar_days, pad_nulls=pad_nulls)
    return changed.select("name", "date", *COUNTERS, *DERIVED,
                          *change_columns(METRICS, funcs, periods), *keep)


SUMMARY_COLUMNS = ("name", "date") + COUNTERS + DERIVED + tuple(change_columns())
WEEKLY_COLUMNS = (("rank", "name", "date") + COUNTERS
                  + ("engagementrate", "like_media_ratio", "comments_media_ratio")
                  + tuple(change_columns()))


CARRIED_COLUMNS = tuple(f"carried_{m}" for m in METRICS)
STATE_COLUMNS = ("name", "date") + COUNTERS + DERIVED + CARRIED_COLUMNS


def changes_since(snaps: DataFrame, state: DataFrame | None, since, *, periods: int = 7) -> DataFrame:
    """Change summary rows dated on or after ``since``, plus their carried-forward state.

    ``state`` holds earlier output of this function (``STATE_COLUMNS``: the
    enriched metrics and, where a metric is NULL, its last earlier non-NULL
    value).  Rows before ``since`` are not recomputed: each account contributes
    only its last ``periods`` state rows before ``since`` (a per-task top-k
    before the shuffle), which is all a ``periods``-row lag and the NULL
    carry-forward need.  Ranks are recomputed for dates on or after
    ``since`` only, as a rank depends on its own date alone.  With ``state``
    or ``since`` None the whole history is computed.  The result has the
    change-summary columns followed by the carried columns, one row per
    snapshot dated on or after ``since``.
    """
    from acctlens.functions.exprs import date_lit

    if state is None:
        since = None
    recent = snaps if since is None else snaps.where(F.col("date") >= date_lit(since))
    recent = (enrich_snapshots(recent).select("name", "date", *COUNTERS, *DERIVED)
              .withColumn("_context", F.lit(False)))
    if state is not None and since is not None:
        latest_first = Window.partitionBy("name").orderBy(F.col("date").desc())
        context = (state.where(F.col("date") < date_lit(since)).select(*STATE_COLUMNS)
                   .withColumn("_k", F.row_number().over(latest_first))
                   .where(F.col("_k") <= periods).drop("_k")
                   .withColumn("_context", F.lit(True)))
        both = context.unionByName(recent, allowMissingColumns=True)
    else:
        both = recent
    carry = (Window.partitionBy("name").orderBy("date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = {}
    for m in METRICS:
        source = F.coalesce(m, f"carried_{m}") if f"carried_{m}" in both.columns else F.col(m)
        carried[f"carried_{m}"] = F.last(source, ignorenulls=True).over(carry)
    both = both.withColumns(carried)
    changed = add_changes(both, periods=(periods,), carried_prefix="carried_")
    # Where a metric has a value, the carried one is the same and is not stored again.
    gaps = [F.when(F.col(m).isNull(), F.col(f"carried_{m}")).alias(f"carried_{m}") for m in METRICS]
    return changed.where(~F.col("_context")).select(*SUMMARY_COLUMNS, *gaps)
