"""Session settings, by what they do to a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from pluvio.operators import sequences
from pluvio.session import run_folder


def test_shuffled_rows_are_not_put_into_one_large_partition(spark):
    at_least = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    spark.conf.set(at_least, "1")
    try:
        rows = spark.range(4_000_000).select(F.xxhash64("id").alias("k")).repartition("k")  # about 40 MB
        assert rows.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    finally:
        spark.conf.unset(at_least)


def test_overlapping_samples_take_little_room(spark):
    # Made-up measurements; each sample repeats 13 of the 14 rows of the one before.
    rows = spark.range(3000).select(F.lit(1).alias("station_id"), F.date_add(F.lit("2001-01-01"), F.col("id").cast("int")).alias("date"),
                                    *[F.rand(i).alias(c) for i, c in enumerate(("prcp", "T", "U", "P", "ff10"))])
    samples = sequences.training_sequences(rows, ["prcp", "T", "U", "P", "ff10"])
    out = run_folder(spark, "samples_test")
    samples.write.parquet(f"{out}/stored")
    samples.write.option("compression", "snappy").parquet(f"{out}/snappy")
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    size = lambda name: path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(
        spark._jvm.org.apache.hadoop.fs.Path(f"{out}/{name}")).getLength()
    assert size("stored") < 0.9 * size("snappy")
