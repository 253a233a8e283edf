"""Session settings and the shared storage folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with skew-join splitting and partition
# coalescing, and small batches for Python tasks, whose rows can hold long texts. Shuffled partitions are put together up
# to 16 MB, a quarter of Spark's default: a series' rows take some fifty times as much memory where windows sort them.
# Stored tables are compressed by zstd: the rows of training samples repeat each other, which it finds better than Spark's default.
# `configure` always sets the clock, and the others only where the cluster has no value of its own.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in DEFAULT_CONF.items():
        if key == "spark.sql.session.timeZone" or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster's `spark.checkpoint.dir` (or set with `setCheckpointDir`).

    Written tables and checkpoints go there so that any executor, and a restarted job, can read them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of a job, under the shared storage root: a fresh one, or that of the run named `run`, which a
    later start of the same run finds again."""
    return f"{storage_root(spark)}/pluvio/{job}/{run or uuid.uuid4().hex}"
