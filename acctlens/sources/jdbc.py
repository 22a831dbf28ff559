"""JDBC access to a relational store of the same tables.

Reads are split into parallel range scans over a numeric or date column so
that one large table is not pulled through one connection.  Appends go
through Spark's JDBC writer in batches, one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read a table, split into ``num_partitions`` range scans when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, *, properties: dict | None = None) -> DataFrame:
    """Run a query in the database and return its rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, *, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to a table, creating it if needed; no index column is written."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
