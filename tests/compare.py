"""Helpers to compare a Spark DataFrame with a reference query run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("daily_summary", "latest_media", "account_snapshots", "media_fetches",
          "account_groups", "report_log", "events")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """``None`` when the DataFrame equals the SQL result as a multiset, else a description."""
    cols, expected = sql_rows(con, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: {got_cols} vs {cols}"
    got = normalise(tuple(r) for r in spark_df.collect())
    exp = normalise(expected)
    if got == exp:
        return None
    from collections import Counter

    g, e = Counter(got), Counter(exp)
    only_got = list((g - e).elements())[:limit]
    only_exp = list((e - g).elements())[:limit]
    return (f"rows differ: spark {len(got)} vs sql {len(exp)}\n"
            f"  only in spark: {only_got}\n  only in sql:   {only_exp}")
