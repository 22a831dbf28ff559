"""Resolving stored account snapshots to one row per account and day.

Stored snapshots carry exact repeats and restatements (the same account and
day loaded again later with other counters).  The latest load of each
``(name, date)`` is the snapshot every metric is computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTERS = ("follows_count", "followers_count", "media_count", "like_count", "comments_count")
PROFILE = ("profile_picture_url", "biography", "website")
SNAPSHOT_COLUMNS = ("id", "name", "date") + COUNTERS + PROFILE + ("loaded_at",)


_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def resolve_snapshots(raw: DataFrame, *, key: str = "name", version_col: str = "loaded_at",
                      single_shuffle: bool = False) -> DataFrame:
    """Keep, for every ``(key, date)``, the row with the latest ``version_col``.

    Exact repeats collapse to one row.  The result does not depend on row
    order.

    When every other column is fixed-width (numbers, dates, times), the
    snapshot is rebuilt by a hash aggregation: ``max_by(column,
    version_col)`` per column, aggregated partially in every task before the
    shuffle.  Rows sharing ``(key, date, version_col)`` are copies, so this
    equals taking the latest row.  With text columns it is a top-1 window per
    ``(key, date)``, which Spark also limits within every map task before the
    shuffle.  Either way a group of copies holding a large share of the
    table never reaches one task whole, and a later date filter is pushed
    below into the Parquet scan.  Change windows then cluster the
    duplicate-free rows by account with one more, evenly spread shuffle.

    ``single_shuffle=True`` clusters by account only and leaves the rows
    sorted by date, which the change windows reuse without another shuffle.
    It is cheaper for tables known to hold few copies, but all rows of one
    account, copies included, meet in one task.
    """
    if single_shuffle:
        w = Window.partitionBy(key).orderBy(F.col("date"), F.col(version_col).desc())
        prev_date = F.lag("date").over(w)
        return (raw.withColumn("_first", prev_date.isNull() | (prev_date != F.col("date")))
                .where("_first").drop("_first"))
    values = [f for f in raw.schema.fields if f.name not in (key, "date", version_col)]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in values):
        latest = [F.max_by(f.name, version_col).alias(f.name) for f in values]
        return (raw.groupBy(key, "date").agg(*latest, F.max(version_col).alias(version_col))
                .select(*raw.columns))
    w = Window.partitionBy(key, "date").orderBy(F.col(version_col).desc())
    return (raw.withColumn("_v", F.row_number().over(w))
            .where(F.col("_v") == 1).drop("_v"))


def validate_snapshots(raw: DataFrame, *, key: str = "name") -> tuple[DataFrame, DataFrame]:
    """Split stored snapshots into clean rows and quarantined rows.

    A row is invalid when a counter is negative or the name is blank after
    trimming.  Among valid rows the latest ``loaded_at`` of each
    ``(name, date)`` is kept once.  Quarantined rows are reported per
    ``(name, date, loaded_at, reason)`` with the number of input rows they
    stand for:

    * ``invalid``: every copy of an invalid row;
    * ``superseded``: every copy of a valid row with a later load of its day;
    * ``repeat``: the extra copies of a kept row.
    """
    bad = F.lit(False)
    for c in COUNTERS:
        bad = bad | F.coalesce(F.col(c) < 0, F.lit(False))
    bad = bad | F.coalesce(F.length(F.trim(F.col(key))) == 0, F.lit(True))
    flagged = raw.withColumn("_invalid", bad)

    # Counting copies per (name, date, loaded_at) collapses repeats map-side.
    versions = (flagged.groupBy(key, "date", "loaded_at", "_invalid")
                .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(key, "date").orderBy(F.col("loaded_at").desc())
    versions = versions.withColumn(
        "_latest_valid",
        F.max(F.when(~F.col("_invalid"), F.col("loaded_at"))).over(
            Window.partitionBy(key, "date")))
    reasons = versions.select(
        key, "date", "loaded_at",
        F.when(F.col("_invalid"), F.lit("invalid"))
         .when(F.col("loaded_at") < F.col("_latest_valid"), F.lit("superseded"))
         .otherwise(F.lit("repeat")).alias("reason"),
        F.when(F.col("_invalid") | (F.col("loaded_at") < F.col("_latest_valid")), F.col("_n"))
         .otherwise(F.col("_n") - 1).alias("n_rows"))
    del w
    quarantine = (reasons.where(F.col("n_rows") > 0)
                  .groupBy(key, "date", "loaded_at", "reason")
                  .agg(F.sum("n_rows").cast("long").alias("n_rows")))
    clean = resolve_snapshots(flagged.where(~F.col("_invalid")).drop("_invalid"), key=key)
    return clean, quarantine


def distinct_counts(snaps: DataFrame, *, key: str = "name") -> DataFrame:
    """Exact number of accounts and of dates, and the largest valid change period.

    Resolution keeps every name and date, so the raw table can be passed and
    no row has to be resolved first.
    """
    return snaps.agg(F.count_distinct(key).alias("n_accounts"),
                     F.count_distinct("date").alias("n_dates")).select(
        "n_accounts", "n_dates", (F.col("n_dates") - 1).alias("max_period"))


def date_bounds(snaps: DataFrame, *, key: str = "name") -> DataFrame:
    """First and last date and snapshot count per account, plus an all-accounts row.

    A resolved snapshot is one distinct ``(key, date)``, so the count is the
    number of distinct pairs and the raw table can be passed unresolved.
    ``rollup`` adds the grand total (``key`` NULL) in the same aggregation.
    """
    return (snaps.rollup(key)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct(key, "date").alias("n_snapshots"))
            .select(key, "first_date", "last_date", "n_snapshots"))


def account_roster(raw: DataFrame, *, key: str = "name") -> DataFrame:
    """Distinct accounts in binary name order, with the id of each name's latest row.

    ``max_by`` over ``(date, loaded_at)`` picks the id in the aggregation
    itself, with partial aggregation before the shuffle.
    """
    from acctlens.operators.ordering import number_rows

    latest = raw.groupBy(key).agg(
        F.max_by("id", F.struct("date", "loaded_at")).alias("id"))
    return number_rows(latest, [F.col(key).asc()]).select("position", key, "id")


def name_id_conflicts(raw: DataFrame) -> DataFrame:
    """(id, name) pairs where an id carries several names or a name several ids.

    Rows that agree on name, date and load time are copies of one row, so the
    distinct rows of a pair are its distinct ``(date, loaded_at)`` values;
    counting those avoids shuffling whole rows (with their long profile text)
    to remove copies.  Pairs are aggregated first (one row per pair), so the
    two conflict checks run over the small pair table.
    """
    pairs = (raw.groupBy("id", "name")
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                  F.count_distinct("date", "loaded_at").alias("n_rows")))
    names_per_id = F.count(F.lit(1)).over(Window.partitionBy("id"))
    ids_per_name = F.count(F.lit(1)).over(Window.partitionBy("name"))
    return (pairs.withColumn("_ni", names_per_id).withColumn("_in", ids_per_name)
            .where((F.col("_ni") > 1) | (F.col("_in") > 1))
            .select("id", "name", "first_date", "last_date", "n_rows"))


def reconcile(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare two snapshot tables, one row per account and day each, on the days both have.

    Per date and counter: accounts on one side only and on both, how many of the latter are
    equal, NULL on one side or different, and the sums and largest difference of known values.
    """
    s, l = (df.select("name", "date", F.struct(*COUNTERS).alias(side))
            for df, side in ((stored, "_stored"), (landed, "_landed")))
    has_s, has_l = F.col("_stored").isNotNull(), F.col("_landed").isNotNull()
    totals, rows = [], []
    for c in COUNTERS:
        a, b = F.col(f"_stored.{c}"), F.col(f"_landed.{c}")
        known = a.isNotNull() & b.isNotNull()
        parts = {"n_equal": F.count_if(has_s & has_l & a.eqNullSafe(b)),
                 "n_one_null": F.count_if(has_s & has_l & (a.isNull() != b.isNull())),
                 "n_differ": F.count_if(known & (a != b)),
                 "stored_sum": F.sum(F.when(known, a)), "landed_sum": F.sum(F.when(known, b)),
                 "max_abs_diff": F.max(F.when(known, F.abs(a - b)))}
        totals.append(F.struct(*[v.alias(k) for k, v in parts.items()]).alias(c))
        rows.append(F.struct(F.lit(c).alias("counter"), "n_only_stored", "n_only_landed", "n_both",
                             *[F.col(f"{c}.{k}").alias(k) for k in parts]))
    return (s.join(l, ["name", "date"], "full").groupBy("date")
            .agg(F.count_if(has_s & ~has_l).alias("n_only_stored"), F.count_if(has_l & ~has_s).alias("n_only_landed"),
                 F.count_if(has_s & has_l).alias("n_both"), *totals)
            .where("n_both + n_only_stored > 0 and n_both + n_only_landed > 0")
            .select("date", F.inline(F.array(*rows))))


def snapshot_gaps(snaps: DataFrame, *, periods: int = 7, key: str = "name") -> DataFrame:
    """Per account: how complete its daily series is and how far row lags reach.

    ``n_snapshots`` resolved days between ``first_date`` and ``last_date``,
    ``missing_days`` inside that span, ``max_gap_days`` between consecutive
    snapshots, and ``long_lags``: snapshots whose ``periods``-row lag reaches
    back more than ``periods`` calendar days (row changes there cover more
    than the nominal period).  One window over each account's rows, then a
    per-account aggregate.
    """
    w = Window.partitionBy(key).orderBy("date")
    days = F.unix_date(F.col("date"))
    gaps = snaps.select(key, "date",
                        (days - F.unix_date(F.lag("date").over(w))).alias("_gap"),
                        (days - F.unix_date(F.lag("date", periods).over(w))).alias("_span"))
    return gaps.groupBy(key).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_snapshots"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("long").alias("missing_days"),
        F.max("_gap").cast("long").alias("max_gap_days"),
        F.count(F.when(F.col("_span") > periods, 1)).alias("long_lags"))
