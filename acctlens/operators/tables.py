"""Generic table helpers: time normalisation, projections, distinct values, grouping and pivots.

These back the dashboard-style grid views (group by chosen columns with
subtotals, pivot a value across a column) as distributed jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AGGREGATES = {
    "sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "avg": F.avg,
}


def normalize_times(df: DataFrame, *, date_cols: Sequence[str] = ("date",),
                    local_cols: Sequence[str] = ("timestamp",), zone: str = "+09:00") -> DataFrame:
    """Cast day columns to ``date`` and upload times to zoneless local wall-clock time.

    Strings are parsed; zoned timestamps (instants) are converted to the wall
    clock of ``zone`` explicitly, so the result never depends on the session
    time zone.
    """
    out = df
    types = dict(df.dtypes)
    for c in date_cols:
        if c in types:
            out = out.withColumn(c, F.to_date(F.col(c)))
    for c in local_cols:
        if c not in types:
            continue
        if types[c] == "timestamp":
            # Epoch microseconds are zone-free; rebuild the UTC wall clock from
            # them and shift it to ``zone``.
            secs = (F.unix_micros(F.col(c)) / F.lit(1_000_000)).cast("decimal(18,6)")
            utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=secs)
            out = out.withColumn(c, F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))
        elif types[c] != "timestamp_ntz":
            out = out.withColumn(c, F.to_timestamp_ntz(F.col(c).cast("string")))
    return out


def project_columns(df: DataFrame, columns: Sequence[str], *, strict: bool = True,
                    types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Select ``columns`` in order.

    Strict: a missing column raises.  Lenient: a missing column becomes a
    NULL of the type given in ``types`` (string by default).
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if strict and missing:
        raise KeyError(f"missing columns: {', '.join(missing)}")
    types = types or {}
    return df.select(*[F.col(c) if c in present else F.lit(None).cast(types.get(c, T.StringType())).alias(c)
                       for c in columns])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (aggregated per task before the shuffle)."""
    return df.select(column).distinct()


def grid_group(df: DataFrame, by: Sequence[str], values: Sequence[str],
               funcs: Sequence[str] = ("sum", "avg", "min", "max", "count"),
               *, subtotals: bool = True) -> DataFrame:
    """Group rows by ``by`` and aggregate ``values`` with ``funcs``.

    With ``subtotals`` the grouping is a rollup: one row per group, per
    prefix of ``by`` (``NULL`` in the rolled-up columns) and a grand total;
    ``level`` tells them apart (0 = full group).  ``n_rows`` counts the rows
    of each group.
    """
    unknown = [f for f in funcs if f not in AGGREGATES]
    if unknown:
        raise KeyError(f"unknown aggregate: {unknown[0]}")
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [AGGREGATES[f](v).alias(f"{v}_{f}") for v in values for f in funcs]
    grouped = df.rollup(*by) if subtotals else df.groupBy(*by)
    out = grouped.agg(*aggs, F.grouping_id().alias("level")) if subtotals else grouped.agg(*aggs)
    return out


def grid_pivot(df: DataFrame, rows: Sequence[str], column: str, value: str, pivot_values: Sequence,
               func: str = "sum") -> DataFrame:
    """Pivot ``value`` across the given values of ``column``, one output column per value.

    The values are passed in, so Spark plans a fixed set of columns without a
    separate pass to discover them.
    """
    return df.groupBy(*rows).pivot(column, list(pivot_values)).agg(AGGREGATES[func](value))


def ordered_comparison(df: DataFrame, metric: str, *, key: str = "name") -> DataFrame:
    """Rows ordered by date, then ascending metric (NULLs last), then account: chart order."""
    return df.orderBy(F.col("date"), F.col(metric).asc_nulls_last(), F.col(key))
