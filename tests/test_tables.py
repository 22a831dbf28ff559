"""Generic table helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acctlens.operators import tables


def test_normalize_times_uses_the_report_zone_not_the_session(spark):
    df = spark.createDataFrame([("2024-01-01", dt.datetime(2024, 1, 1, 0, 0, 0, 123456))],
                               "date string, timestamp timestamp")
    for session_zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            row = tables.normalize_times(
                df.withColumn("timestamp", F.timestamp_micros(F.lit(1704067200123456)))
            ).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert row["date"] == dt.date(2024, 1, 1)
        assert row["timestamp"] == dt.datetime(2024, 1, 1, 9, 0, 0, 123456), session_zone


def test_project_columns_strict_and_lenient(spark):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    with pytest.raises(KeyError):
        tables.project_columns(df, ["name", "rank"])
    out = tables.project_columns(df, ["name", "rank"], strict=False)
    assert out.columns == ["name", "rank"] and out.first()["rank"] is None


def test_grid_group_rollup_levels(spark):
    df = spark.createDataFrame([("g1", "x", 1), ("g1", "y", 2), ("g2", "x", 5)], "g string, t string, v long")
    rows = {(r["g"], r["t"]): (r["v_sum"], r["level"])
            for r in tables.grid_group(df, ["g", "t"], ["v"], ("sum",)).collect()}
    assert rows[("g1", None)] == (3, 1) and rows[(None, None)] == (8, 3) and rows[("g2", "x")] == (5, 0)


def test_grid_pivot_fixed_columns(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 2, 5)], "name string, d int, v long")
    out = tables.grid_pivot(df, ["name"], "d", "v", [1, 2, 3])
    assert out.columns == ["name", "1", "2", "3"]
    assert {r["name"]: (r["1"], r["2"], r["3"]) for r in out.collect()} == {"a": (10, 20, None),
                                                                          "b": (None, 5, None)}
