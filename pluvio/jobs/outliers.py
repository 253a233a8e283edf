"""Outlier jobs over the station-day series: rain clamp, monthly extremes, buckets, IQR repair, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio import config
from pluvio.jobs import inputs
from pluvio.operators import outliers
from pluvio.plans import stages
from pluvio.session import run_folder
from pluvio.sources import stored

OTHER_MEASURES = [c for c in config.SERIES_MEASURES if c != config.TARGET]


def clamp_negative_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative rain set to zero, missing rain kept missing; the input value kept as prcp_raw."""
    s = inputs.station_day_series(spark, data_dir, partitioned=False)
    return outliers.clamp_negative_rain(s, raw_col="prcp_raw").select("station_id", "date", "prcp_raw", "prcp")


def _monthly_flag(spark: SparkSession, data_dir: str, by_rank: bool) -> DataFrame:
    s = outliers.clamp_negative_rain(inputs.station_day_series(spark, data_dir))
    return outliers.monthly_extreme_flag(s.select("station_id", "date", "prcp"), by_rank=by_rank).select(
        "station_id", "date", "prcp", "fence", "is_extreme_rainfall")


def monthly_extreme_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme rain days against each station's calendar-month quartiles of clamped rain (fence Q75 + 3 IQR)."""
    return _monthly_flag(spark, data_dir, by_rank=False)


def approx_monthly_extreme_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly extreme flag for very large station-months: quartiles by rank, within bounded memory."""
    return _monthly_flag(spark, data_dir, by_rank=True)


def top_extreme_events(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each station's k wettest days among those flagged extreme (ties by earlier date)."""
    flagged = monthly_extreme_flag(spark, data_dir).filter(F.col("is_extreme_rainfall"))
    w = Window.partitionBy("station_id").orderBy(F.col("prcp").desc(), F.col("date").asc())
    return (flagged.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("station_id", F.col("rank").cast("int").alias("rank"), "date", "prcp"))


def monthly_quantile_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rain bucketed among its station-month's 101 quantile edges, duplicate edges dropped."""
    s = inputs.station_day_series(spark, data_dir).select("station_id", "date", "prcp")
    return outliers.monthly_quantile_bucket(s).select("station_id", "date", "prcp", "rainfall_percentile")


def iqr_outlier_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-rain measurement cell outside its station's 1.5 IQR fences."""
    s = inputs.station_day_series(spark, data_dir)
    return outliers.iqr_outlier_flag(s, OTHER_MEASURES)


def median_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged outliers replaced by the centred five-row median of the original column."""
    s = inputs.station_day_series(spark, data_dir)
    return outliers.median_repair(s, OTHER_MEASURES)


def monthly_rain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month over all years: mean, sample std and wet-day count of clamped rain."""
    s = outliers.clamp_negative_rain(inputs.station_day_series(spark, data_dir))
    return outliers.monthly_rain_stats(s)


def attach_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day with its station-month's rain statistics."""
    s = outliers.clamp_negative_rain(inputs.station_day_series(spark, data_dir)).select("station_id", "date", "prcp")
    return outliers.attach_monthly_stats(s, with_month_col=True).select(
        "station_id", "date", "month", "monthly_rain_mean", "monthly_rain_std", "monthly_rain_days")


def rain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet and dry streak counters per station over rows in date order (raw rain)."""
    s = inputs.station_day_series(spark, data_dir).select("station_id", "date", "prcp")
    return outliers.rain_streaks(s)


def treat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlier stage over the whole series, written as the cleaned stage table."""
    s = inputs.station_day_series(spark, data_dir)
    return stored.materialize(stages.treat_outliers(s), f"{run_folder(spark, 'treat_outliers')}/cleaned")
