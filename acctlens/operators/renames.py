"""Accounts that changed their name: one history under the current name.

An id stays with an account through every rename, so histories are joined by id.  Posts
carry names only; a name leads to an account if just one id ever had it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_names(raw: DataFrame) -> DataFrame:
    """``id, current_name``: the name in the id's row of the latest date, then load, then the greatest."""
    newest = F.max(F.struct("date", "loaded_at", "name"))
    return raw.groupBy("id").agg(newest.alias("_newest")).select("id", F.col("_newest.name").alias("current_name"))


def join_histories(raw: DataFrame) -> DataFrame:
    """One row per ``(id, date)`` under the id's current name; ``stored_name`` is the row's own.

    Of an id's rows of one date, whatever their names, the latest load stays.
    """
    w = Window.partitionBy("id", "date").orderBy(F.col("loaded_at").desc(), F.col("name").desc())
    rows = raw.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    return (rows.withColumnRenamed("name", "stored_name").join(current_names(raw), "id")
            .withColumnRenamed("current_name", "name"))


def rename_posts(posts: DataFrame, raw: DataFrame) -> DataFrame:
    """Posts under their account's current name; names of no account, or of several, stay."""
    owners = (raw.groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("id"), F.max("id").alias("_other"))
              .where("id = _other").join(current_names(raw), "id").select("_name", "current_name"))
    return (posts.join(owners, posts["name"] == owners["_name"], "left")
            .withColumn("name", F.coalesce("current_name", "name")).select(*posts.columns))
