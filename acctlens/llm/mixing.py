"""Mix sources to target weights by repeating documents a random number of times.

The number of copies of a document is drawn from a Poisson distribution whose mean is its
source's repetition rate: the share wanted of the output over the share held in the input.
The draw inverts the distribution at a hash of the document, so reruns and replayed tasks
give the same copies.  Every copy then goes to a random place of the output.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens import workspace

#: Larger means are the sum of several draws with a mean of at most this.
MOST_MEAN = 16


def uniform(*columns: Column, seed: int) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson(mean: Column, key: Column, seed: int) -> Column:
    """Copies drawn with ``mean``, the same for the same key and seed."""
    parts = F.greatest(F.ceil(mean / MOST_MEAN), F.lit(1)).cast("int")

    def one(i: Column) -> Column:
        # Invert the distribution: count the values of its cumulative function up to u.
        u, part = uniform(key, i, seed=seed), mean / parts
        most = F.lit(MOST_MEAN + 8 * int(math.sqrt(MOST_MEAN)) + 24)
        walk = F.aggregate(
            F.sequence(F.lit(1), most),
            F.struct(F.exp(-part).alias("p"), F.exp(-part).alias("total"), F.lit(0).alias("n")),
            lambda acc, k: F.when(acc.total > u, acc).otherwise(F.struct(
                (acc.p * part / k).alias("p"), (acc.total + acc.p * part / k).alias("total"),
                k.alias("n"))),
            lambda acc: acc.n)
        return F.when(u < F.exp(-part), 0).otherwise(walk)

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, i: total + one(i))


def rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
          size: float = 1.0) -> DataFrame:
    """Per source the mean number of copies: ``source, rate``.

    ``weights`` gives the sources' shares of the output's documents; sources that it does not
    name are left out.  Without it, shares follow the sources' sizes to the power
    ``temperature``.  The output has ``size`` times as many documents as the input.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        wanted = counts.withColumn("w", F.pow("n", F.lit(float(temperature))))
    else:
        named = F.create_map(*[F.lit(x) for s, w in weights.items() for x in (s, float(w))])
        wanted = counts.withColumn("w", F.coalesce(F.element_at(named, F.col("source")), F.lit(0.0)))
    totals = wanted.agg(F.sum("n").alias("all_n"), F.sum("w").alias("all_w"))
    return wanted.join(totals).select(
        "source", F.coalesce(F.try_divide(F.col("w") * F.col("all_n") * size, F.col("all_w") * F.col("n")),
                             F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, *, temperature: float = 0.5,
        size: float = 1.0, seed: int = 20240101) -> DataFrame:
    """The documents, each repeated by its draw and dealt to a random place; columns stay.

    A null source is a source like others.  Rows that repeat an id and a text draw the same
    number of copies.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    # Written once, so that Spark knows the table's true size when it picks the join.
    folder = f"{workspace.shared_dir(spark)}/source-rates-{uuid.uuid4().hex}"
    rates(docs, weights, temperature, size).write.parquet(folder)
    rate = spark.read.parquet(folder).select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    packed = docs.select(F.struct("*").alias("_doc"))   # columns of any name stay apart
    key = F.xxhash64("_doc.doc_id", "_doc.text")
    copies = (packed.join(rate, F.col("_doc.source").eqNullSafe(F.col("_source")), "left")
              .withColumn("_copies", poisson(F.coalesce("_rate", F.lit(0.0)), key, seed))
              .where("_copies > 0")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    place = F.xxhash64(F.lit(seed + 1), key, "_copy")
    return (copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
            .select("_doc.*"))
