"""Readers for the raw input tables (one Parquet dataset per table in a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`. Column pruning and filters reach the Parquet scan.

    Reading also applies the session settings the jobs rely on (UTC clock, adaptive execution).
    """
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")


def station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_reports")


def daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_records")


def point_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_requests")
