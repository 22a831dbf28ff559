"""Scans of the stored and landed tables (Parquet, catalog or SQL)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from acctlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables.

    Known tables are conformed to their declared schema so that a file with a
    missing optional column still yields the full set of columns; a missing
    required one raises ``MissingColumnsError``.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return schemas.conform(df, schema, schemas.REQUIRED.get(name, ()))


def scan_tables(spark: SparkSession, folder: str, names: str | Iterable[str]) -> DataFrame | list[DataFrame]:
    """Read one table by name, or several in the given order."""
    if isinstance(names, str):
        return scan_table(spark, folder, names)
    return [scan_table(spark, folder, n) for n in names]


def scan_query(spark: SparkSession, query: str, views: dict[str, DataFrame] | None = None,
               args: dict | None = None) -> DataFrame:
    """Run a parameterised SQL query over named DataFrames.

    ``views`` maps names used in the query to DataFrames; ``args`` binds named
    parameters (``:name``) so values are never pasted into the SQL text.
    """
    return spark.sql(query, args=args or None, **(views or {}))
