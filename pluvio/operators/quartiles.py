"""Quartiles over any period, from stored summaries of every station and month.

A summary holds a quantile sketch of each measurement. Sketches of different months can be merged, so that the quartiles
of any years come from the summaries alone, however long the series is. With the size used here, a quartile's rank is
off by about half a percent of the number of values at most; up to about a thousand values it is exact.

Summaries are stored by batch, as upserted rows are. When days arrive late or are revised, only the months that hold them
are summed up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.weather import clamp_negative
from pluvio.operators import upsert

MONTH = ["station_id", "year", "month"]
SIZE = 1024


def month_summaries(series: DataFrame, cols: list[str]) -> DataFrame:
    """station_id, year, month and column_name with `n` values and their `sketch`, also where a month has no value.

    Negative rain counts as 0, and NaN as missing.
    """
    value = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    values = [clamp_negative(value(c)).alias(c) if c == config.TARGET else value(c) for c in cols]
    cells = series.select("station_id", F.year("date").alias("year"), F.month("date").alias("month"), *values).unpivot(
        MONTH, cols, "column_name", "value")
    return cells.groupBy(*MONTH, "column_name").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SIZE)).alias("sketch"))


def renew_summaries(series: DataFrame, changed: DataFrame, cols: list[str], target: str, batch_id: int) -> None:
    """Sum up again the months of `series` that hold a day of `changed` (station_id, date), as one batch of `target`."""
    months = changed.select("station_id", F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    days = series.withColumns({"year": F.year("date"), "month": F.month("date")}).join(months, MONTH, "left_semi")
    upsert.store_batch(month_summaries(days, cols), target, batch_id)


def current_summaries(spark: SparkSession, target: str) -> DataFrame:
    return upsert.read_derived(spark, target, [*MONTH, "column_name"], ["n", "sketch"])


def period_quartiles(summaries: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """station_id, month, column_name, n, q25, q50 and q75 over the values of some years, both ends included.

    Month 1 to 12 pools that calendar month over the years, month 0 all months. Without a value there is no row.
    """
    chosen = summaries.filter(F.col("year").between(first_year, last_year) & (F.col("n") > 0))
    months = chosen.groupBy("station_id", "month", "column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    whole = months.groupBy("station_id", F.lit(0).alias("month"), "column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return months.unionByName(whole).withColumn("q", quartiles).select(
        "station_id", "month", "column_name", "n", *[F.col("q")[i].alias(f"q{p}") for i, p in enumerate((25, 50, 75))])
