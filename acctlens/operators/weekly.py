"""Weekly report: calendar, Monday sample, movers, spotlight and write bookkeeping.

Report Mondays come every seven days from an anchor; a week becomes due at
noon of its Monday in the report's zone.  The weekly sample is the enriched
snapshot table with seven-row changes, kept on Mondays only (a sample of the
daily table, not a weekly aggregate).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions import labels
from acctlens.functions.exprs import as_date, date_lit, is_monday
from acctlens.operators.metrics import WEEKLY_COLUMNS, change_summary
from acctlens.operators.ordering import number_rows

ANCHOR = "2022-10-03T12:00:00+09:00"
REPORT_ZONE = datetime.timezone(datetime.timedelta(hours=9))


def _instant(value) -> datetime.datetime:
    if isinstance(value, datetime.datetime):
        dt = value
    else:
        dt = datetime.datetime.fromisoformat(str(value))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=REPORT_ZONE)
    return dt


def report_calendar(spark: SparkSession, as_of, *, anchor=ANCHOR) -> DataFrame:
    """Report Mondays every 7 days from ``anchor`` up to ``as_of``, both included.

    Both are instants (naive values are read in UTC+9).  Returns
    ``report_date`` with the week's ``start = report_date - 7 days``, newest
    first.  ``as_of`` before ``anchor`` gives an empty calendar.
    """
    a, b = _instant(anchor), _instant(as_of)
    n = -1 if b < a else int((b - a) // datetime.timedelta(days=7))
    first = a.astimezone(REPORT_ZONE).date()
    return (spark.range(n + 1)
            .select(F.date_add(date_lit(first), (F.col("id") * 7).cast("int")).alias("report_date"))
            .withColumn("start", F.date_sub("report_date", 7))
            .orderBy(F.col("report_date").desc()))


def weekly_rows(snaps: DataFrame, *, periods: int = 7) -> DataFrame:
    """Monday snapshots with changes over ``periods`` rows, in the 29 weekly columns."""
    summary = change_summary(snaps, periods=(periods,))
    return summary.where(is_monday("date")).select(*WEEKLY_COLUMNS)


def report_date_slice(weekly: DataFrame, report_date) -> DataFrame:
    """Weekly rows of one report Monday."""
    return weekly.where(F.col("date") == date_lit(report_date))


MOVER_METRICS = (("followers", "followers_count"), ("engagementrate", "engagementrate"),
                 ("media", "media_count"))


def mover_long(weekly: DataFrame) -> DataFrame:
    """``(date, metric, name, value, diff, pct_change)`` for the three mover metrics, in one pass."""
    entries = []
    for metric, level in MOVER_METRICS:
        s = level.split("_count")[0]
        entries.append(F.struct(
            F.lit(metric).alias("metric"), F.col(level).cast("double").alias("value"),
            F.col(f"{s}_diff").cast("double").alias("diff"),
            F.col(f"{s}_pct_change").cast("double").alias("pct_change")))
    return (weekly.select("date", "name", F.explode(F.array(*entries)).alias("_m"))
            .select("date", F.col("_m.metric").alias("metric"), "name", "_m.value", "_m.diff",
                    "_m.pct_change"))


def _pick_movers(long: DataFrame, target: str | None = None) -> DataFrame:
    """Best, worst (and target) row per ``(date, metric)`` as aggregates.

    ``min_by`` with an ordering that is NULL for rows without a percent change
    picks the highest and the lowest change (ties by name) while aggregating
    partially in every task, so one Monday's accounts are never sorted in a
    single task.  A single qualifier is both best and worst.
    """
    row = F.struct("name", "value", "diff", "pct_change")
    has = F.col("pct_change").isNotNull()
    aggs = [F.min_by(row, F.when(has, F.struct((-F.col("pct_change")).alias("k"), F.col("name"))))
             .alias("best"),
            F.min_by(row, F.when(has, F.struct(F.col("pct_change").alias("k"), F.col("name"))))
             .alias("worst")]
    kinds = [F.struct(F.lit("best").alias("kind"), F.col("best").alias("r")),
             F.struct(F.lit("worst").alias("kind"), F.col("worst").alias("r"))]
    if target is not None:
        aggs.append(F.max(F.when(F.col("name") == F.lit(target), row)).alias("target"))
        kinds.insert(0, F.struct(F.lit("target").alias("kind"), F.col("target").alias("r")))
    picked = long.groupBy("date", "metric").agg(*aggs)
    return (picked.select("date", "metric", F.explode(F.array(*kinds)).alias("_k"))
            .where(F.col("_k.r").isNotNull())
            .select("date", "metric", F.col("_k.kind").alias("kind"), "_k.r.name", "_k.r.value",
                    "_k.r.diff", "_k.r.pct_change"))


def best_worst_movers(weekly: DataFrame) -> DataFrame:
    """Per Monday and metric, the highest (best) and lowest (worst) percent change.

    Rows with a NULL percent change do not qualify; ties go by name.
    """
    return (_pick_movers(mover_long(weekly))
            .select("date", "metric", "kind", "name", "value", "diff", "pct_change"))


def weekly_spotlight(weekly: DataFrame, report_date, target: str) -> DataFrame:
    """Target, best and worst account per metric on one report Monday (up to nine rows).

    The target's row is shown even when its changes are NULL; it is absent
    when the target has no snapshot that Monday.
    """
    day = report_date_slice(weekly, report_date)
    return (_pick_movers(mover_long(day), target)
            .select("metric", F.col("kind").alias("role"), "name", "value", "diff", "pct_change"))


#: Headers of the printed cards.
CARD_HEADERS = {"target": "본 계정", "best": "Weekly Best", "worst": "Weekly Worst"}


def report_cards(weekly: DataFrame, target: str) -> DataFrame:
    """The spotlight of every report Monday as printed: value and change texts of each card.

    The target has a card for every Monday with a snapshot, also without changes.
    """
    picked = _pick_movers(mover_long(weekly), target)
    value = delta = F.lit(None).cast("string")
    for metric, _ in MOVER_METRICS:
        texts = labels.figure_texts(metric, "value", "diff", "pct_change")
        value, delta = (F.when(F.col("metric") == metric, text).otherwise(other)
                        for text, other in zip(texts, (value, delta)))
    header = F.element_at(F.create_map(*[F.lit(x) for pair in CARD_HEADERS.items() for x in pair]), F.col("kind"))
    return picked.select("date", "metric", F.col("kind").alias("role"), labels.week_label("date").alias("week_label"),
                         header.alias("header"), "name", value.alias("value_text"), delta.alias("delta_text"))


CHART_FEATURES = ("followers_count", "followers_diff", "engagementrate", "engagementrate_pct_change",
                  "media_count", "media_diff")


def comparison_charts(weekly: DataFrame, report_date) -> DataFrame:
    """Chart data of report Monday ``R`` and ``R - 7 days``: each feature's accounts, smallest first.

    Positions count from 1 within a feature and date; NULL values come last and ties go by name.
    """
    r = as_date(report_date)
    days = weekly.where(F.col("date").isin(date_lit(r), date_lit(r - datetime.timedelta(days=7))))
    values = days.select("date", "name", *[F.col(c).cast("double").alias(c) for c in CHART_FEATURES])
    long = values.unpivot(["date", "name"], list(CHART_FEATURES), "feature", "value")
    numbered = number_rows(long, [F.col("value").asc_nulls_last(), F.col("name").asc()], by=["feature", "date"])
    return numbered.select("feature", "date", "name", "position", "value")


def week_over_week(enriched: DataFrame, report_date, accounts: list[str]) -> DataFrame:
    """Chosen accounts on report Monday ``R`` and on ``R - 7 days``, side by side."""
    r = as_date(report_date)
    days = [date_lit(r), date_lit(r - datetime.timedelta(days=7))]
    return (enriched.where(F.col("date").isin(*days) & F.col("name").isin(*accounts))
            .select("name", "date", "rank", "followers_count", "media_count", "engagementrate"))


def written_weeks(report_log: DataFrame, table_name: str) -> DataFrame:
    """Report dates with at least one successful write of ``table_name``."""
    return (report_log.where((F.col("table_name") == F.lit(table_name)) & (F.col("status") == "ok"))
            .select("report_date").distinct())


def missing_report_weeks(calendar: DataFrame, report_log: DataFrame,
                         tables=("weekly_summary", "weekly_media")) -> DataFrame:
    """Calendar Mondays with no successful write, per weekly table (anti join)."""
    wanted = calendar.select("report_date",
                             F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    ok = (report_log.where(F.col("status") == "ok").select("report_date", "table_name").distinct())
    return wanted.join(ok, ["report_date", "table_name"], "left_anti")


def late_row_impact(raw_snaps: DataFrame, report_log: DataFrame) -> DataFrame:
    """Stored weekly reports written before snapshot rows they depend on were loaded.

    For each report Monday ``R`` with a successful weekly-summary write,
    ``T`` is its latest such write.  A row dated on or before ``R`` and loaded
    after ``T`` makes the report stale.

    The ledger has one ``T`` per report Monday, a bounded list, so its
    distinct times go into a sorted array literal.  Each snapshot row is then
    tagged, in one pass, with how many of those times precede its load, and
    rows are counted per ``(date, tag)``: a table of at most days x reports
    rows.  A row is late for ``R`` exactly when its tag exceeds the position
    of ``T`` in the array, so only that small table is matched to the
    reports and no (row, report) pairs are ever formed.
    """
    writes = (report_log.where((F.col("table_name") == "weekly_summary") & (F.col("status") == "ok"))
              .groupBy("report_date").agg(F.max("written_at").alias("written_at"))
              .withColumn("_t", F.unix_micros("written_at")))
    times = sorted({r[0] for r in writes.select("_t").distinct().collect()})
    spark = report_log.sparkSession
    if not times:
        return spark.createDataFrame([], "report_date date, written_at timestamp, n_late_rows long, "
                                         "first_late_date date")
    bounds = F.array(*[F.lit(t) for t in times])
    loaded = F.unix_micros(F.col("loaded_at"))
    counted = (raw_snaps.select("date", F.size(F.filter(bounds, lambda t: t < loaded)).alias("_b"))
               .groupBy("date", "_b").agg(F.count(F.lit(1)).alias("_n")))
    position = F.array_position(bounds, F.col("_t")) - 1
    reports = writes.select("report_date", "written_at", position.alias("_i"))
    cond = (counted["date"] <= reports["report_date"]) & (counted["_b"] > reports["_i"])
    hit = counted.join(F.broadcast(reports), cond, "inner")
    return (hit.groupBy("report_date", "written_at")
            .agg(F.sum("_n").cast("long").alias("n_late_rows"), F.min("date").alias("first_late_date")))
