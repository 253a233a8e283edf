"""Daily summaries of all reports, and how well they agree with the daily file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio import config
from pluvio.operators.features import pearson

# What is compared: (name, column of the summary, column of the daily file).
COMPARED = [("temperature", "T_mean", "tavg"), ("pressure", "P_mean", "pres")]


def _value(c: str) -> Column:
    """The column with NaN as null."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def daily_summaries(clean_reports: DataFrame, measures: list[str] = config.REPORT_MEASURES) -> DataFrame:
    """One row per station and local calendar day: its number of reports, and minimum, maximum, mean and number of the
    values of each measure. Reports are combined before the shuffle, so a station that reports every minute is cheap."""
    stats = [f(_value(m)).alias(f"{m}_{name}") for m in measures
             for name, f in (("min", F.min), ("max", F.max), ("mean", F.avg), ("count", F.count))]
    return clean_reports.groupBy("station_id", F.to_date("obs_time").alias("date")).agg(
        F.count(F.lit(1)).alias("reports"), *stats)


def source_agreement(summaries: DataFrame, daily: DataFrame) -> DataFrame:
    """Per station, year and measure, over days on which both sources have a value: their number, the mean and mean
    absolute difference (report less daily value) and Pearson's correlation, null where a side never changes."""
    pairs = summaries.join(daily, ["station_id", "date"]).select(
        "station_id", F.year("date").alias("year"), F.inline(F.array(*[
            F.struct(F.lit(name).alias("measure"), _value(a).alias("a"), _value(b).alias("b"))
            for name, a, b in COMPARED]))).filter("a IS NOT NULL AND b IS NOT NULL")
    gap = F.col("a") - F.col("b")
    r = pearson(F.col("a"), F.col("b"))
    return pairs.groupBy("station_id", "year", "measure").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(gap).alias("bias"), F.avg(F.abs(gap)).alias("mean_abs_diff"),
        F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
