"""Drop lines that many documents share, such as menus, notices and licence lines.

A line counts once for each document that holds it, whatever its case or the white space
round it.  The counts live in sorted runs of line hashes, kept in levels.  A new batch of
documents is counted by itself, loses the lines already known to be common in an anti-join
with the runs, and becomes a run of the first level.  ``FAN`` runs of one level are merged
into one run of the next, so every count is rewritten only a few times however many batches
come.  Lines known to be common are thus neither stored nor merged again.

Hashes have 128 bits.  A batch is grouped by line before it meets the runs, so a line that
stands in a third of all documents arrives as a few partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.sources.stored import drop_folder

#: Runs that a level holds before they are merged into the next one.
FAN = 4
#: Batches in which the documents of one table are counted.
BATCHES = 6
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fingerprint(value: Column) -> Column:
    """A 128-bit hash, as a struct of two numbers."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case; other letters stay."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)     # translate() is far slower than lower()
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineRuns:
    """Document counts of lines, in levelled sorted runs below ``folder``.

    ``levels`` lists the runs' paths by level.  Give it to a new object to go on later.
    """

    def __init__(self, spark: SparkSession, folder: str, enough: int = 10,
                 levels: Sequence[Sequence[str]] = ()):
        self.spark, self.folder, self.enough = spark, folder.rstrip("/"), enough
        self.levels = [list(level) for level in levels]
        self._written = sum(map(len, self.levels))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema("line struct<a: long, b: long>, n long").parquet(*paths)

    def _store(self, counts: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self._written += 1
        path = f"{self.folder}/level-{level}-run-{self._written}"
        counts.select("line", "n").sortWithinPartitions("line").write.mode("overwrite").parquet(path)
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Count a new batch: a row ``line`` for each document and different line in it."""
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        runs = [path for level in self.levels for path in level]
        if runs:
            known = self._read(runs).where(F.col("n") >= self.enough).select("line")
            counts = counts.join(known, "line", "left_anti")
        self._store(counts, 0)
        level = 0
        while len(self.levels[level]) >= FAN:
            merged, self.levels[level] = self.levels[level], []
            self._store(self._read(merged).groupBy("line").agg(F.sum("n").alias("n")), level + 1)
            for path in merged:
                drop_folder(self.spark, path)
            level += 1

    def common(self) -> DataFrame:
        """The lines found in enough documents."""
        runs = [path for level in self.levels for path in level]
        return (self._read(runs).groupBy("line").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= self.enough).select("line"))


def drop_common_lines(docs: DataFrame, enough: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept``: every document without lines found in ``enough`` documents.

    Lines end at a newline.  A null or empty text is one empty line.  Blank lines always stay.
    Each row is a document, so repeated rows and null ids count and come back one by one; other
    columns of ``docs`` are not used.  A document that holds a line twice counts once for it.
    """
    spark = docs.sparkSession
    base = workspace.run_dir(spark, "common-lines")
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.split(text, "\n", -1).alias("lines"), fingerprint(text).alias("same"))

    # The hashes of every document's lines are stored once, by batch; documents of one text share a batch.
    hashed = F.transform("lines", lambda x: F.when(line_key(x) != "", fingerprint(line_key(x))))
    (split.select("same", hashed.alias("lines"), F.pmod("same.b", F.lit(BATCHES)).cast("int").alias("batch"))
     .where(F.exists("lines", lambda x: x.isNotNull()))
     .write.partitionBy("batch").parquet(f"{base}/lines"))
    stored = spark.read.schema("same struct<a: long, b: long>, lines array<struct<a: long, b: long>>, batch int") \
        .parquet(f"{base}/lines")
    runs = LineRuns(spark, f"{base}/runs", enough)
    for batch in range(BATCHES):
        runs.add(stored.where(F.col("batch") == batch)
                 .select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null"))

    places = (stored.select("same", F.posexplode("lines").alias("place", "line")).where("line is not null")
              .join(runs.common(), "line", "left_semi")
              .groupBy("same").agg(F.sort_array(F.collect_set(F.col("place") + 1)).alias("places")))
    # What stays are the stretches between dropped lines.
    found = split.join(places.withColumnRenamed("same", "_same"), F.col("same") == F.col("_same"), "left")
    cuts = F.concat(F.array(F.lit(0)), F.coalesce("places", F.array().cast("array<int>")), F.array(F.size("lines") + 1))
    found = found.select("doc_id", "lines", cuts.alias("cuts"))
    stretches = F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), lambda i: F.slice(
        "lines", F.get("cuts", i - 1) + 1, F.get("cuts", i) - F.get("cuts", i - 1) - 1))
    return found.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), (F.size("cuts") - 2).cast("long").alias("n_dropped"),
        F.array_join(F.flatten(stretches), "\n").alias("kept"))
