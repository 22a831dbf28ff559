"""Stored Parquet tables that jobs maintain: partition overwrite and upsert.

Plain Parquet has no transactions, so every write here is built to be
repeatable: a job rewrites whole partitions with dynamic partition overwrite,
computes the new content of those partitions from a staged, fully written
copy, and gives the same table when it runs again.  A rerun of the same input
therefore neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table's first write finished; a folder alone may be left from one cut short."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its success marker exists).

    Sessions without access to the cluster file system (Spark Connect) report
    False, so a staged merge is simply recomputed, which gives the same rows.
    """
    try:
        return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
    except Exception:
        return False


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame | None:
    """Read a stored table with a declared schema, or ``None`` if it does not exist yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


#: Stored texts take a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def write_whole(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a partitioned table as a whole, after which it counts as complete.

    Replacing partitions leaves no success marker, so a table's first write goes through here.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("compression", COMPRESSION)
     .partitionBy(partition_col).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: str | Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    # Rebalancing by the partition columns lets adaptive execution gather each
    # partition value into few files while splitting a large one over several
    # tasks, instead of one file per task and value or one task per value.
    (df.hint("rebalance", *cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
       .partitionBy(*cols).parquet(path))


def append_table(df: DataFrame, path: str, *, partition_cols: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, creating it if needed (no index column is written)."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def keep_first(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``prefer`` order (ties resolved by all columns)."""
    order = list(prefer) + [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def upsert(spark: SparkSession, updates: DataFrame, path: str, *, keys: Sequence[str],
           partition_col: str, prefer: Sequence[Column], stage: str,
           schema: T.StructType | None = None, keys_may_move: bool = False) -> list:
    """Merge ``updates`` into the partitioned table at ``path``; return the touched partition values.

    For every key the surviving row is the first in ``prefer`` order among the
    stored row and the updates; ``prefer`` may use a ``_landed`` column, which
    is 1 for update rows and 0 for stored rows.  Only partitions that receive
    updates are read (static partition pruning on their values, which are few
    per batch: days or weeks) and rewritten.  The merged partitions are
    first written in full to ``stage`` (a folder unique to this merge), so the
    overwrite never reads the files it replaces, and a retry with the same
    ``stage`` finishes from the staged copy.

    When the partition column is not part of the key (``keys_may_move``), a
    key's stored row may sit in another partition than its update; those
    partitions are found with a semi join on the key and the partition column
    only, and are rewritten too, so a key never ends up in two partitions.
    """
    schema = schema or updates.schema
    touched = None
    if not is_committed(spark, stage):
        landed = updates.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        landed = landed.withColumn("_landed", F.lit(1))
        touched = [r[0] for r in landed.select(partition_col).distinct().collect()]
        stored = read_stored(spark, path, schema)
        if stored is not None and keys_may_move:
            elsewhere = (stored.select(*keys, partition_col)
                         .join(landed.select(*keys), list(keys), "left_semi")
                         .select(partition_col).distinct().collect())
            touched = sorted(set(touched) | {r[0] for r in elsewhere}, key=str)
        if stored is not None and touched:
            stored = (stored.where(F.col(partition_col).isin(*touched))
                      .withColumn("_landed", F.lit(0)))
            both = stored.unionByName(landed)
        else:
            both = landed
        if keys_may_move:
            # Written before the staged rows: a retry trusts the staged copy only
            # once it is committed, and then needs this list as well.
            spark.createDataFrame([(str(t),) for t in touched], "value string") \
                .write.mode("overwrite").parquet(f"{stage}_partitions")
        merged = keep_first(both, keys, prefer).drop("_landed")
        merged.write.mode("overwrite").option("compression", COMPRESSION).parquet(stage)
    staged = spark.read.schema(schema).parquet(stage)
    overwrite_partitions(staged, path, partition_col)
    if keys_may_move:
        # A partition whose every row moved elsewhere is absent from the staged
        # rows, so dynamic overwrite would leave it as it was: replace it with
        # an empty write.
        written = {str(r[0]) for r in staged.select(partition_col).distinct().collect()}
        moved_from = {r[0] for r in spark.read.parquet(f"{stage}_partitions").collect()}
        rest = T.StructType([f for f in schema.fields if f.name != partition_col])
        for value in sorted(moved_from - written):
            spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    if touched is None:
        touched = [r[0] for r in staged.select(partition_col).distinct().collect()]
    return touched
