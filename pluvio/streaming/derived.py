"""Tables kept current while the raw files stream in: rain streaks, the station-day series with its quantile summaries, and
monthly rain statistics.

Each handler merges its batch into the ingested tables, asks these which keys now have another latest version, and
writes only the rows that follow from them. A day that arrives years late, or a revision, is a change like any other.
Written rows are stored by batch, as ingested ones are, so a batch that is run again after a stop gives the same table.
Every `merge_every` batches, the stored batches are merged into one copy.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.weather import clamp_negative
from pluvio.operators import ingest, quartiles, upsert
from pluvio.sources.stored import finished
from pluvio.streaming.ingest import DAILY_KEYS, REPORT_KEYS, REPORT_PAYLOAD, merge_daily_batch, merge_report_batch

Handler = Callable[[DataFrame, int], None]
STREAKS = ["prcp", "continuous_rain_days", "continuous_dry_days"]


def compact_latest(spark: SparkSession, target: str, batch_id: int, keys: list[str], order: list[str],
                   payload: list[str]) -> None:
    upsert.compact(spark, target, batch_id, keys, lambda rows: upsert.latest(rows, keys, order, payload))


def compact_derived(spark: SparkSession, target: str, batch_id: int, keys: list[str], columns: list[str]) -> None:
    upsert.compact(spark, target, batch_id, keys, lambda rows: ingest.latest_versions(
        rows, keys, ["batch_id"], ["batch_id", *columns], count_col=None))


def together(*steps: Callable[[], None]) -> None:
    """Run steps that don't need each other at the same time, as each alone leaves most of the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(step) for step in steps]:
            step.result()


def is_due(batch_id: int, merge_every: int) -> bool:
    return batch_id % merge_every == merge_every - 1


def changed_rain(spark: SparkSession, daily_target: str, batch_id: int) -> DataFrame:
    """The days whose rain comes from another version since batch `batch_id`.

    Versions are ordered by fetching time and rain, so the other measurements can't decide which rain is the latest."""
    return upsert.changes(spark, daily_target, batch_id, DAILY_KEYS, ingest.DAILY_ORDER, ingest.DAILY_ORDER)


# ------------------------------------------------------------------------------------------------------ rain streaks

def continued_streaks(days: DataFrame) -> DataFrame:
    """The streaks of the days that a change can have reached.

    `days` holds each station's days (station_id, date, prcp) from its first changed one on, `changed`, and the streaks
    `wet_before` and `dry_before` of the day before. A wet day ends the reach of earlier changes on the dry streak, a dry
    day that on the wet one, so a change reaches no further than to the next day by which both have come.
    """
    run = Window.partitionBy("station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wet, dry = F.coalesce(F.col("prcp") > 0, F.lit(False)), F.coalesce(F.col("prcp") == 0, F.lit(False))
    counted = days.withColumn("wets", F.count_if(wet).over(run)).withColumn("dries", F.count_if(dry).over(run))
    last = lambda condition, value: F.last(F.when(condition, F.col(value)), ignorenulls=True).over(run)
    reached = (last(F.col("changed"), "wets") == F.col("wets")) | (last(F.col("changed"), "dries") == F.col("dries"))
    return counted.select(
        "station_id", "date", "prcp",
        (F.col("wets") - F.coalesce(last(dry, "wets"), -F.col("wet_before"))).cast("int").alias("continuous_rain_days"),
        (F.col("dries") - F.coalesce(last(wet, "dries"), -F.col("dry_before"))).cast("int").alias("continuous_dry_days"),
        reached.alias("reached")).filter("reached").drop("reached")


def streaks_handler(stations: DataFrame, daily_target: str, streaks_target: str, quarantine: str,
                    merge_every: int = 16) -> Handler:
    """Merge the batch, then recompute the wet and dry streaks of the days that its changes reach."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_daily_batch(batch, stations, daily_target, quarantine, batch_id)
        changed = changed_rain(spark, daily_target, batch_id).select(*DAILY_KEYS, F.lit(True).alias("changed"))
        first = changed.groupBy("station_id").agg(F.min("date").alias("first"))
        rain = upsert.read_latest(spark, daily_target, DAILY_KEYS, ingest.DAILY_ORDER, ingest.DAILY_ORDER,
                                  first.select("station_id"))
        days = rain.join(first, "station_id").filter(F.col("date") >= F.col("first")).select(*DAILY_KEYS, "prcp").join(changed, DAILY_KEYS, "left")
        before = F.lit(0).alias("wet_before"), F.lit(0).alias("dry_before")
        if finished(spark, f"{streaks_target}/batch_id=*"):
            known = upsert.stored_rows(spark, streaks_target, batch_id).filter(F.col("batch_id") < batch_id)
            state = known.join(first, "station_id").filter(F.col("date") < F.col("first")).groupBy("station_id").agg(
                F.max(F.struct("date", "batch_id", *STREAKS[1:])).alias("last"))
            days = days.join(state, "station_id", "left")
            before = [F.coalesce(F.col(f"last.{c}"), F.lit(0)).alias(name)
                      for c, name in zip(STREAKS[1:], ("wet_before", "dry_before"))]
        upsert.store_batch(continued_streaks(days.select(*DAILY_KEYS, "prcp", "changed", *before)), streaks_target, batch_id)
        if is_due(batch_id, merge_every):
            compact_latest(spark, daily_target, batch_id, DAILY_KEYS, ingest.DAILY_ORDER, config.DAILY_COLUMNS)
            compact_derived(spark, streaks_target, batch_id, DAILY_KEYS, STREAKS)
    return handle


def current_streaks(spark: SparkSession, streaks_target: str) -> DataFrame:
    return upsert.read_derived(spark, streaks_target, DAILY_KEYS, STREAKS)


# ------------------------------------------------------------------------------------------------ station-day series

def station_day_handler(stations: DataFrame, reports_target: str, daily_target: str, joined_target: str, quarantine: str,
                        merge_every: int = 16, summaries_target: str | None = None) -> Handler:
    """One handler for the union of both streams: merge each side, then join anew the station-days that changed.

    With `summaries_target`, the quantile summaries of the months that hold these days are renewed too.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reports = batch.filter(F.col("_stream") == "reports").drop("_stream", "time", *config.DAILY_COLUMNS)
        daily = batch.filter(F.col("_stream") == "daily").select("station_id", "time", *config.DAILY_COLUMNS)
        together(lambda: merge_report_batch(reports, stations, reports_target, f"{quarantine}/reports", batch_id,
                                            midnight_only=True),
                 lambda: merge_daily_batch(daily, stations, daily_target, f"{quarantine}/daily", batch_id))
        # Reports are those of 00:00, so their days are keys too.
        by_day = lambda rows: rows.withColumnRenamed("date", "text").withColumn("date", F.to_date("obs_time"))
        came = by_day(upsert.batch_rows(spark, reports_target, batch_id)).select(*DAILY_KEYS).union(
            upsert.batch_rows(spark, daily_target, batch_id).select(*DAILY_KEYS))
        newest = lambda rows, order, payload, measures, source: upsert.latest(
            rows.join(came, DAILY_KEYS, "left_semi"), DAILY_KEYS, order, payload).select(
            *DAILY_KEYS, *measures, (F.col("batch_id") == batch_id).alias(source))
        r = newest(by_day(upsert.stored_rows(spark, reports_target, batch_id)), ingest.REPORT_ORDER,
                   [*REPORT_PAYLOAD, "text"], config.REPORT_MEASURES, "new_report")
        d = newest(upsert.stored_rows(spark, daily_target, batch_id), ingest.DAILY_ORDER, config.DAILY_COLUMNS,
                   config.DAILY_MEASURES, "new_day")
        joined = r.join(d, DAILY_KEYS).filter("new_report or new_day")
        upsert.store_batch(joined.select(*DAILY_KEYS, *config.SERIES_MEASURES), joined_target, batch_id)
        if summaries_target:
            quartiles.renew_summaries(current_series(spark, joined_target), upsert.stored_rows(spark, joined_target, batch_id)
                                      .filter(F.col("batch_id") == batch_id), config.SERIES_MEASURES, summaries_target, batch_id)
        if is_due(batch_id, merge_every):
            together(lambda: compact_latest(spark, reports_target, batch_id, REPORT_KEYS, ingest.REPORT_ORDER,
                                            [*REPORT_PAYLOAD, "date"]),
                     lambda: compact_latest(spark, daily_target, batch_id, DAILY_KEYS, ingest.DAILY_ORDER, config.DAILY_COLUMNS),
                     lambda: compact_derived(spark, joined_target, batch_id, DAILY_KEYS, config.SERIES_MEASURES))
    return handle


def current_series(spark: SparkSession, joined_target: str) -> DataFrame:
    return upsert.read_derived(spark, joined_target, DAILY_KEYS, config.SERIES_MEASURES)


# ------------------------------------------------------------------------------------------- monthly rain statistics

MONTH = ["station_id", "month"]
SUMS = ["days", "amounts", "wet_days", "total", "squares"]


def _contribution(rain: Column, sign: int) -> Column:
    """What one day adds to its month's sums, or takes from them. Rain counts in whole millionths of a millimetre, so that
    taking a value out leaves the sums exactly as they were without it."""
    rain = clamp_negative(F.when(~F.isnan(rain), rain))
    parts = F.round(rain * 1e6).cast("decimal(18,0)")
    known = F.when(rain.isNotNull(), sign).otherwise(0)
    return F.struct(F.lit(sign).alias("days"), known.alias("amounts"), F.when(rain > 0, sign).otherwise(0).alias("wet_days"),
                    (parts * sign).cast("decimal(19,0)").alias("total"), (parts * parts * sign).cast("decimal(38,0)")
                    .alias("squares"))


def _summed(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy(*MONTH).agg(*[F.sum(c).alias(c) for c in SUMS], *more)


def monthly_stats_handler(stations: DataFrame, daily_target: str, sums_target: str, quarantine: str,
                          merge_every: int = 16) -> Handler:
    """Merge the batch, then store what its changes add to the sums of their station-months, replaced values taken out."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_daily_batch(batch, stations, daily_target, quarantine, batch_id)
        new, old = _contribution(F.col("new.prcp"), 1), _contribution(F.col("old.prcp"), -1)
        parts = F.filter(F.array(new, F.when(F.col("old").isNotNull(), old)), F.isnotnull)
        changed = changed_rain(spark, daily_target, batch_id).select("station_id", F.month("date").alias("month"), F.inline(parts))
        upsert.store_batch(_summed(changed), sums_target, batch_id)
        if is_due(batch_id, merge_every):
            compact_latest(spark, daily_target, batch_id, DAILY_KEYS, ingest.DAILY_ORDER, config.DAILY_COLUMNS)
            upsert.compact(spark, sums_target, batch_id, MONTH, lambda rows: _summed(rows, F.max("batch_id").alias("batch_id")))
    return handle


def current_monthly_stats(spark: SparkSession, sums_target: str) -> DataFrame:
    """station_id, month, monthly_rain_mean, monthly_rain_std and monthly_rain_days from the stored sums."""
    n, total = F.col("amounts").cast("decimal(10,0)"), F.col("total").cast("decimal(19,0)")
    spread = (n * F.col("squares") - total * total).cast("double")
    return _summed(upsert.stored_rows(spark, sums_target)).filter("days > 0").select(
        *MONTH, F.when(n > 0, total.cast("double") / n.cast("double") / 1e6).alias("monthly_rain_mean"),
        F.when(n > 1, F.sqrt(spread / (n * (n - 1)).cast("double")) / 1e6).alias("monthly_rain_std"),
        F.col("wet_days").alias("monthly_rain_days"))
