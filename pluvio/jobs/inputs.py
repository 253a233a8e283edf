"""Shared inputs of the jobs: the raw tables and the station-day series derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import series as series_ops
from pluvio.sources import stored, tables


def raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(station_reports, daily_records, weather_stations)."""
    return (tables.station_reports(spark, data_dir), tables.daily_records(spark, data_dir),
            tables.stations(spark, data_dir))


def station_day_series(spark: SparkSession, data_dir: str, partitioned: bool = True) -> DataFrame:
    """The station-day series, hash-partitioned by station for the per-station stages that follow."""
    reports, daily, stations = raw(spark, data_dir)
    s = series_ops.station_day_series(reports, daily, stations)
    return series_ops.by_station(s) if partitioned else s


def state(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A name for the present state of some raw tables, for what is stored once and found again."""
    return "-".join(stored.fingerprint(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in names)
