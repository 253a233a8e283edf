"""Profiling jobs: missing values, summaries, overview, quality counts and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio import config
from pluvio.jobs import inputs
from pluvio.jobs.ingest import _merged
from pluvio.operators import comparison, ingest, profile, quartiles
from pluvio.plans import stages
from pluvio.session import run_folder
from pluvio.sources import stored

MEASURES = config.SERIES_MEASURES


def load_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profile of the series; the loaded table, without columns over 40 % missing, is written."""
    s = inputs.station_day_series(spark, data_dir, partitioned=False)
    out = run_folder(spark, "load_and_profile")
    series = stored.materialize(s, f"{out}/series")
    loaded, _ = stages.load(series)
    stored.write_table(loaded, f"{out}/loaded")
    return profile.missing_profile(series, MEASURES)


def sparse_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the merged table whose missing share exceeds 30 percent."""
    merged = _merged(spark, data_dir)
    cols = [c for c in merged.columns if c not in ("station_id", "date")]
    return profile.sparse_column_check(merged, cols)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and measurement: count, mean, sample std, min, exact quartiles and max."""
    return profile.describe_numeric(inputs.station_day_series(spark, data_dir), MEASURES)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-station summary for very long series: quartiles by rank, within bounded memory."""
    return profile.describe_long_series(inputs.station_day_series(spark, data_dir, partitioned=False), MEASURES)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: rows, first and last day, complete rows."""
    return profile.table_overview(inputs.station_day_series(spark, data_dir, partitioned=False), MEASURES)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: negative rain, monthly extremes, outlier cells, missing cells and incomplete rows."""
    return profile.quality_counts(inputs.station_day_series(spark, data_dir), MEASURES)


def numeric_columns(spark: SparkSession, data_dir: str, without_target: bool = False) -> DataFrame:
    """The numeric measurement columns of the series in schema order."""
    return profile.numeric_column_table(inputs.station_day_series(spark, data_dir, partitioned=False),
                                        without_target)


def split_by_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: complete, and the number of missing measurements."""
    return profile.completeness(inputs.station_day_series(spark, data_dir, partitioned=False), MEASURES)


def split_outputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The complete rows and the incomplete rows of the series, as two tables with the series' columns."""
    return profile.split_by_completeness(inputs.station_day_series(spark, data_dir, partitioned=False), MEASURES)


def report_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profile of the cleaned station file (empty text is not missing)."""
    reports, _, stations = inputs.raw(spark, data_dir)
    clean = ingest.clean_station_reports(reports, stations)
    cols = ["T", "Po", "P", "U", "ff10", "Td", "Ff", "DD", "N", "VV", "RRR", "tR"]
    return profile.missing_profile(clean, cols)


def month_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quantile summaries of every station and month, stored once for each state of the raw files."""
    state = inputs.state(spark, data_dir, "station_reports", "daily_records", "weather_stations")
    return stored.stage(spark, run_folder(spark, "month_summaries", state), lambda: quartiles.month_summaries(
        inputs.station_day_series(spark, data_dir, partitioned=False), config.SERIES_MEASURES))


def period_quartiles(spark: SparkSession, data_dir: str, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Quartiles of every measurement by station and calendar month over some years, from the stored summaries."""
    return quartiles.period_quartiles(month_summaries(spark, data_dir), first_year, last_year)


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, year and month: rain total, wet and extreme days, missing rain, mean temperature."""
    return profile.monthly_station_summary(inputs.station_day_series(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: present, expected and missing days, and the longest gap."""
    return profile.series_coverage(inputs.station_day_series(spark, data_dir))


def station_reports_daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, minimum, maximum, mean and count of every measurement over all reports."""
    reports, _, stations = inputs.raw(spark, data_dir)
    return comparison.daily_summaries(ingest.clean_station_reports(reports, stations))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, how well both sources agree on temperature and pressure."""
    _, daily, stations = inputs.raw(spark, data_dir)
    return comparison.source_agreement(station_reports_daily_aggregate(spark, data_dir),
                                       ingest.clean_daily_records(daily, stations))
