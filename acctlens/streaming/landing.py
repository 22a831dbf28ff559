"""File-stream sources for the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctlens import schemas


def landing_stream(spark: SparkSession, folder: str, table: str, *, files_per_batch: int | None = None,
                   file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` from a landing folder.

    The table may be one file or a folder of files, as Spark writes it.
    ``file_pattern`` names other files or folders to pick up, such as
    ``media_fetches-*.parquet``; with ``files_per_batch`` each micro-batch
    takes at most that many new files.  Nothing landed gives an empty stream.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # As a pattern, the path may also name nothing yet.
    name = file_pattern or f"{table}.parque[t]"
    return reader.parquet(f"{folder.rstrip('/')}/{name}")
