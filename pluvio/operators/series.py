"""The station-day series and the raw timestamp merge of the two files.

The series pairs each station's 00:00 report with its daily record. It is the input of profiling, outlier
treatment, imputation and feature engineering, keyed by station_id and ordered by date.

Plan: the 00:00 filter runs before deduplication (a report key at 00:00 is exactly a station-day), so the
automatic station's minute-by-minute reports are cut to one per day before any shuffle. Both sides are then
deduplicated by (station_id, date); the inner join reuses that partitioning and adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.dates import is_midnight_text, parse_daily_day, parse_report_time
from pluvio.operators import ingest

SERIES_COLUMNS = ["station_id", "date"] + config.SERIES_MEASURES


def midnight_reports(usable_reports: DataFrame) -> DataFrame:
    """Latest version of each station's 00:00 report, keyed by (station_id, date)."""
    at_midnight = usable_reports.filter(is_midnight_text(F.col("raw_time"))).withColumn(
        "date", F.to_date(F.col("obs_time")))
    return ingest.latest_reports(at_midnight, keys=["station_id", "date"], count_col=None)


def station_day_series(raw_reports: DataFrame, raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per (station_id, date) present in both cleaned files, with report and daily measurements."""
    reports = midnight_reports(ingest.usable_reports(raw_reports, stations))
    daily = ingest.latest_daily(ingest.usable_daily(raw_daily, stations), count_col=None)
    joined = reports.select("station_id", "date", *config.REPORT_MEASURES).join(
        daily.select("station_id", "date", *config.DAILY_MEASURES), ["station_id", "date"], "inner")
    return joined.select(*SERIES_COLUMNS)


def by_station(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hash-partition by the series key once, so that every later per-station window, per-station-month
    statistic and per-station join reuses the same partitioning instead of shuffling again.

    A station holds at most one row per day, so one station's rows are bounded by the calendar span.
    """
    keys = keys or config.KEYS
    return series.repartition(*keys) if keys else series


MERGED_COLUMNS = ["station_id", "date"] + config.REPORT_COLUMNS + config.DAILY_COLUMNS


def merge_sources(raw_reports: DataFrame, raw_daily: DataFrame) -> DataFrame:
    """Inner join of all parseable rows of both files on station_id and the exact timestamp, no deduplication.

    Only 00:00 reports can meet a daily row (a day means 00:00). A key present m times in the reports and n times
    in the daily file gives m * n rows, as a plain equi-join does. The daily `time` text is dropped.
    """
    # A daily timestamp is always 00:00, so other reports can never match: drop them before the shuffle.
    reports = (raw_reports.filter(is_midnight_text(F.col("date")))
               .withColumn("_ts", parse_report_time(F.col("date")))
               .filter(F.col("_ts").isNotNull()).drop("date"))
    daily = (raw_daily.withColumn("_ts", parse_daily_day(F.col("time")).cast("timestamp_ntz"))
             .filter(F.col("_ts").isNotNull()).drop("time"))
    joined = reports.join(daily, ["station_id", "_ts"], "inner")
    return joined.select("station_id", F.col("_ts").alias("date"), *MERGED_COLUMNS[2:])
