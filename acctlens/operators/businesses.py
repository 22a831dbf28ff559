"""Which account ids belong to one business, by the names, websites and pictures they share.

Ids and shared values form a graph.  A value that many ids hold, such as a link page or a default
picture, says nothing and is left out, which also bounds every join below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens import workspace

BLANKS = " \t\n\x0b\x0c\r"


def site(address: Column) -> Column:
    """A website without blanks, case, scheme, parameters and slashes at its end."""
    bare = F.regexp_replace(F.lower(F.btrim(address, F.lit(BLANKS))), r"^https?://", "")
    return F.regexp_replace(F.regexp_replace(bare, r"(?s)\?.*", ""), r"/+$", "")


def evidence(profiles: DataFrame, most: int) -> DataFrame:
    """``id, value`` for every value that 2 to ``most`` ids hold; values are hashed with their kind."""
    kinds = {"name": F.col("name"), "website": site(F.col("website")), "picture": F.col("profile_picture_url")}
    held = profiles.select("id", F.explode(F.array_compact(F.array(*[
        F.when(value != "", F.sha2(F.concat(F.lit(f"{kind}:"), value), 256)) for kind, value in kinds.items()])))
        .alias("value")).distinct()
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(2, most))
    return held.join(shared.select("value"), "value")


def same_business(profiles: DataFrame, most: int = 20) -> DataFrame:
    """``id, business_id, n_ids`` for every id; ``business_id`` is the smallest id of the business.

    Two ids are linked if they ever shared a name, website or picture that at most ``most`` ids
    hold, and a business is all that links reach.  Each id takes the smallest label among the ids
    it shares a value with, then the label of that label; chains thus shorten by half or more in
    every step until nothing changes.
    """
    workspace.shared_dir(profiles.sparkSession)
    links = evidence(profiles, most).checkpoint()
    labels = links.select("id", F.col("id").alias("label")).distinct()
    while True:
        by_value = links.join(labels, "id").groupBy("value").agg(F.min("label").alias("label"))
        nearest = links.join(by_value, "value").groupBy("id").agg(F.min("label").alias("near"))
        further = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        step = nearest.join(further, "near").join(labels, "id").select(
            "id", F.least("near", "far", "label").alias("label"), "label").toDF("id", "label", "old").checkpoint()
        labels = step.select("id", "label")
        if step.where("label <> old").isEmpty():
            break
    known = profiles.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").alias("business_id"))
    sizes = known.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return known.join(sizes, "business_id").select("id", "business_id", "n_ids")
