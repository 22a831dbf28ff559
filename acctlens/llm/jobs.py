"""Ready-made jobs over a folder of tables: ``job(spark, folder)`` with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.llm import (common_lines, mixing, near_copies, near_vectors, pieces, quality_model, quality_rules,
                          repeated_passages, secrets, sharding, suffix_repeats)

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    workspace.shared_dir(spark)     # operators cut their lineage there
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with counts and a digest per document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encode_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.digests(pieces.encode_and_decode(_table(spark, folder, "documents"), model_file))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of nearly the same direction."""
    return near_vectors.link_vectors(_table(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of nearly equal bytes and a place in it for every document."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages met elsewhere, and a digest of the others."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned out, in random order."""
    return mixing.mix(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.group_near_copies(_table(spark, folder, "documents"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share long passages, and where these stand."""
    return suffix_repeats.repeated_passages(_table(spark, folder, "documents"))


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document stand in ten documents or more, and a digest of the others."""
    return common_lines.drop_common_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
