"""Prepare a corpus of documents for training: judge, deduplicate, mask, mix, encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder`` holds the tables.
Stages keep the columns of ``docs``, except the last, which returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from acctlens import workspace
from acctlens.llm import mixing, near_copies, pieces, quality_rules, secrets
from acctlens.llm.jobs import PIECE_MODEL


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mask."""
    return secrets.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that their sources reach the target weights, in random order."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [("quality rules", good_documents), ("near copies", one_of_each), ("secrets", masked),
          ("mixing", mixed), ("token ids", encoded)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    base = workspace.run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/stage-{number}")
        docs = spark.read.parquet(f"{base}/stage-{number}")
    return docs
