"""Arithmetic and calendar expressions with the library's NULL rules.

Division never yields infinity or NaN: a zero or NULL divisor gives NULL, so
growth from zero cannot top a ranking and a later forward fill never carries an
infinite value.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(col(num), col(den))


def percent_of(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``100 * num / den``; NULL on a NULL operand or a zero divisor."""
    return F.try_divide(F.lit(100) * col(num), col(den))


def pct_change(current: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Percent change ``100 * (current / earlier - 1)``; NULL if ``earlier`` is 0 or NULL."""
    return (F.try_divide(col(current), col(earlier)) - F.lit(1)) * F.lit(100)


def row_hash(columns: Sequence[str]) -> Column:
    """A hash of some columns of a row; nulls count, so a value that trades places with one changes it."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name), F.col(name).isNull())])


def report_monday(ts: ColumnOrName) -> Column:
    """Report Monday ``R`` of an upload time: the week is ``[R - 7 days, R)``.

    The upload time is wall-clock time of the report's zone, so its calendar
    day is taken without any zone conversion; a post at Monday 00:00 belongs
    to the following Monday's report.
    """
    return F.next_day(F.to_date(col(ts)), "Mon")


def is_monday(d: ColumnOrName) -> Column:
    return F.weekday(col(d)) == 0


def as_date(value) -> datetime.date:
    """A ``datetime.date`` from a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    return datetime.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def week_bounds(report_date) -> tuple[Column, Column]:
    """Half-open upload-time bounds ``[R - 7 days 00:00, R 00:00)`` of report Monday ``R``.

    The bounds are zoneless literals, so the comparison is constant-folded and
    can be pushed into the Parquet scan.
    """
    r = as_date(report_date)
    start = r - datetime.timedelta(days=7)
    return (F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"),
            F.lit(f"{r.isoformat()} 00:00:00").cast("timestamp_ntz"))


def in_week(ts: ColumnOrName, report_date, inclusive: str = "left") -> Column:
    """Whether an upload time falls in report week ``R``.

    ``inclusive='left'`` (default) is the half-open week, so each post lands in
    exactly one week; ``'both'`` also admits a post at ``R`` 00:00.
    """
    start, end = week_bounds(report_date)
    t = col(ts)
    upper = t <= end if inclusive == "both" else t < end
    return (t >= start) & upper
