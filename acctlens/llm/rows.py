"""Tables that operators write on their way, in the shared folder.

A written table is read again, not computed again, after an executor is lost.  It also has no
partitioning of its own, so adaptive execution can split a frequent key of what is joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens import workspace


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written once and read from there."""
    spark = table.sparkSession
    path = workspace.run_dir(spark, name)
    table.write.parquet(path, compression="zstd")
    return spark.read.schema(table.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Ids and texts of the documents, each row with a number of its own: ``row, doc_id, text``."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
