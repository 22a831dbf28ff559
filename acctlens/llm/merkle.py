"""A dataset manifest: one digest for a whole corpus, and for each document a proof that it belongs.

Every document is a leaf.  The leaves of a source stand in order of their ids; every ``FANOUT``
neighbours form a run, whose digest is that of their digests, and so on up to one digest for
the source.  The sources' digests, in order of their names, give the root in the same way.

A run is one row: conditional aggregates spread its members over ``FANOUT`` slot columns.  All
slots together give the run's digest, and all but a member's own are that member's siblings.
A document's proof is its siblings on every level.  Proofs are handed down from the root run by
run, so only runs are joined, a sixteenth of the documents, and never whole proofs of documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.operators.ordering import number_rows

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot_{k}" for k in range(FANOUT)]
#: Siblings on each level, from the leaf to the root: digests before and after the member.
PATH = "array<struct<left: string, right: string>>"


def leaf(fields: Sequence[str] = FIELDS) -> Column:
    """Digest of a row: each field as its byte count, a colon and its value, or ``-`` if null."""
    parts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(p.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(p).cast("string"), F.lit(":"), p)) for p in parts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s.left, below, s.right), 256))


def _runs(nodes: DataFrame) -> DataFrame:
    """One row per run of ``tree, place, member``, where ``place`` counts from 0."""
    slot = F.col("place") % FANOUT
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("run")).agg(
        F.count(F.lit(1)).alias("members"),
        *[F.max(F.when(slot == k, F.col("member"))).alias(name) for k, name in enumerate(SLOTS)])


def _digests(slots: Sequence[str]) -> Column:
    return F.concat_ws("", *[F.col(s).digest for s in slots])


def _above(runs: DataFrame) -> DataFrame:
    """The digest of each run, as a node of the next level; a tree's lone node stays as it is."""
    digest = F.when(F.col("size") == 1, F.col(SLOTS[0]).digest).otherwise(F.sha2(_digests(SLOTS), 256))
    return runs.select("tree", F.col("run").alias("place"), F.struct(digest.alias("digest")).alias("member"),
                       F.ceil(F.col("size") / FANOUT).alias("size"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level of each tree, lowest first, and the digest on top of each tree."""
    lowest = _runs(nodes).checkpoint()
    sizes = lowest.groupBy("tree").agg(F.sum("members").alias("size"))
    levels = [lowest.join(sizes, "tree")]
    left = math.ceil((sizes.agg(F.max("size")).first()[0] or 1) / FANOUT)
    while left > 1:
        above = _above(levels[-1])
        sizes = above.select("tree", "size").distinct()
        levels.append(_runs(above).join(sizes, "tree").checkpoint())
        left = math.ceil(left / FANOUT)
    return levels, _above(levels[-1])


def _hand_down(levels: list[DataFrame], tops: DataFrame, shared: Sequence[str]) -> DataFrame:
    """``member``, its ``path`` and the ``shared`` columns of its tree, for the lowest nodes of every tree."""
    members = [F.when(F.col(own).isNotNull(), F.struct(
        F.lit(k).alias("slot"), F.col(own).alias("member"), _digests(SLOTS[:k]).alias("left"),
        _digests(SLOTS[k + 1:]).alias("right"))) for k, own in enumerate(SLOTS)]
    for runs in reversed(levels):
        known = tops.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "path", *shared)
        rows = runs.join(known, (F.col("tree") == F.col("_tree")) & (F.col("run") == F.col("_place"))).select(
            "tree", "run", "size", "path", *shared, F.explode(F.array_compact(F.array(*members))).alias("m"))
        here = F.when(F.col("size") > 1, F.array(F.struct("m.left", "m.right"))).otherwise(F.array().cast(PATH))
        tops = rows.select("tree", (F.col("run") * FANOUT + F.col("m.slot")).alias("place"), "m.member",
                           F.concat(here, "path").alias("path"), *shared)
    return tops


def prove(leaves: DataFrame) -> DataFrame:
    """``doc_id, leaf, given, subroot, root, path`` of rows ``doc_id, source, leaf, given``.

    ``subroot`` is the digest of the document's source.  ``given`` passes through unchanged.
    """
    workspace.shared_dir(leaves.sparkSession)
    # Null stands before every name, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    placed = number_rows(leaves.select(tree.alias("tree"), "doc_id", "leaf", "given"),
                         [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("given")], by=["tree"])
    member = F.struct(F.col("leaf").alias("digest"), "doc_id", "given").alias("member")
    levels, tops = _grow(placed.select("tree", (F.col("position") - 1).alias("place"), member))

    sources = number_rows(tops.select(F.col("tree").alias("source"), "member.digest"), [F.col("source")])
    upper, root = _grow(sources.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"),
                                       F.struct("digest", "source").alias("member")))
    root = root.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("member.digest").alias("root"))
    tops = _hand_down(upper, root, ["root"]).select(
        F.col("member.source").alias("tree"), F.lit(0).alias("place"), "path", "root",
        F.col("member.digest").alias("subroot"))
    return _hand_down(levels, tops, ["root", "subroot"]).select(
        "member.doc_id", F.col("member.digest").alias("leaf"), "member.given", "subroot", "root", "path")


def verify(docs: DataFrame, delivered: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check delivered documents against the manifest of ``docs``, one row per row of ``docs``.

    Returns ``doc_id``; ``leaf``, ``subroot`` and ``root`` of the manifest; ``proof_sha256``, a
    digest of the document's siblings; ``folded_root``, the root that the delivered document and
    these siblings give; and ``verified``, whether it is the manifest's.

    A document is delivered intact if a delivered row of its id has its digest.  Otherwise the
    least digest delivered under its id is folded; without any, ``folded_root`` is null and the
    document is not verified.  Rows without an id are matched in the same way, as one id.  Columns
    besides ``fields`` count for nothing.
    """
    sent = delivered.select(F.col("doc_id").alias("_id"), leaf(fields).alias("_leaf")).distinct()
    least = sent.groupBy("_id").agg(F.min("_leaf").alias("_least"))
    own = docs.select("doc_id", "source", leaf(fields).alias("leaf"))
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    intact = own.join(sent, same_id & (F.col("leaf") == F.col("_leaf")), "left").drop("_id")
    given = intact.join(least, same_id, "left").select(
        "doc_id", "source", "leaf", F.coalesce("_leaf", "_least").alias("given"))
    proofs = prove(given)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s.left, s.right)), "")
    folded = fold(F.col("given"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
