"""Stored tables: write a DataFrame as Parquet and continue from the stored copy.

Reading back from storage cuts the lineage between stages, so a lost executor recomputes from the stored stage
instead of from the raw files, and later stages do not re-plan the earlier ones.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(df_or_spark, path: str) -> DataFrame:
    spark = df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to `path` (which must not exist yet) and return the stored table."""
    write_table(df, path, partition_by)
    stored = df.sparkSession.read.parquet(path)
    # Partition columns come back last; keep the original column order.
    return stored.select(*df.columns)


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching `pattern` whose writing was completed, by the mark that Spark leaves at the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def stage(spark: SparkSession, folder: str, make: Callable[[], DataFrame], **options) -> DataFrame:
    """The table that an earlier start completed in `folder`, or else what `make` gives, stored there.

    Every attempt writes a folder of its own, so one that was stopped is neither read nor in the way.
    """
    if not finished(spark, f"{folder}/*"):
        make().write.options(**options).parquet(f"{folder}/{uuid.uuid4().hex}")
    return spark.read.parquet(finished(spark, f"{folder}/*")[0])


def fingerprint(spark: SparkSession, path: str) -> str:
    """A name for the present state of a table's files, from their names, sizes and times."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    state = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
    return hashlib.sha256(repr((path, state)).encode()).hexdigest()[:32]
