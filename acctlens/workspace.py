"""Where jobs keep the tables and checkpoints they write.

Jobs that materialise intermediate tables, maintain stored tables or run
streams write under the shared folder named by ``spark.checkpoint.dir``.  That
folder must be visible to every executor (HDFS, S3, a shared mount); a local
temporary folder would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when no shared checkpoint folder is configured."""


def _context(spark: SparkSession):
    """The session's SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not folder and sc is not None:
        folder = sc.getCheckpointDir()
    if not folder:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise WorkspaceNotConfigured(
                "set spark.checkpoint.dir to a folder shared by all executors")
        # In local mode the driver's disk is the only disk, so a private
        # temporary folder is shared by every task of the session.
        folder = tempfile.mkdtemp(prefix="acctlens-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
