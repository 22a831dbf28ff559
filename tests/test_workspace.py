"""Shared work folder rules and retry behaviour of stored-table merges."""

import pytest
from pyspark.sql import functions as F

from acctlens import workspace
from acctlens.sources.stored import upsert


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(workspace.WorkspaceNotConfigured):
        workspace.shared_dir(_Session({"spark.master": "yarn"}))


def test_configured_folder_is_used_and_run_folders_are_fresh():
    session = _Session({"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/x/"})
    assert workspace.shared_dir(session) == "hdfs:///shared/x"
    a, b = workspace.run_dir(session, "job"), workspace.run_dir(session, "job")
    assert a != b and a.startswith("hdfs:///shared/x/job-")


def test_retried_merge_finishes_from_the_staged_copy(spark, tmp_path):
    schema = "k string, v long, part string"
    path, stage = str(tmp_path / "t"), str(tmp_path / "stage")
    spark.createDataFrame([("a", 1, "p1")], schema).write.partitionBy("part").parquet(path)
    first = spark.createDataFrame([("a", 2, "p1"), ("b", 2, "p1")], schema)
    upsert(spark, first, path, keys=["k"], partition_col="part", prefer=[F.col("_landed").desc()], stage=stage)
    # A replay of the same batch id reuses the committed stage, whatever the input now says.
    other = spark.createDataFrame([("a", 9, "p1")], schema)
    upsert(spark, other, path, keys=["k"], partition_col="part", prefer=[F.col("_landed").desc()], stage=stage)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "part").collect())
    assert got == [("a", 2, "p1"), ("b", 2, "p1")]
