"""Row windows and streaks over series far longer than one task can hold.

A series is cut into blocks of equal numbers of rows, and each block is one window partition. The last rows of a block
are copied into the next one, so that every trailing frame finds its rows. Streaks run on across blocks: each block
tells how long its last streak is and whether an earlier one can go on through it, and the next blocks start from there.
So a value depends only on the rows of its series, never on where a block begins.

Rows are numbered without sorting a series as a whole: within each month, from the number of rows in the months before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio import config
from pluvio.operators import features, outliers

REACH = 2 * max(config.ROLLING_WINDOWS) - 1  # earlier rows that the longest frame needs


def with_row_numbers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add `_i`, the 0-based place of each row in its series by date."""
    rows = rows.withColumn("_month", F.year(config.ORDER) * 12 + F.month(config.ORDER))
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_month").agg(F.count("*").alias("_n")).select(
        *keys, "_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_month").orderBy(config.ORDER)) - 1
    return (rows.withColumn("_place", place).join(starts, [*keys, "_month"])
            .withColumn("_i", F.col("_start") + F.col("_place")).drop("_month", "_place", "_start"))


def streaks_before(rows: DataFrame, rain: str, keys: list[str]) -> DataFrame:
    """The wet and dry streaks (`_wet_before`, `_dry_before`) with which each `_block` of each series begins."""
    ends = outliers.rain_streaks(rows, rain, [*keys, "_block"]).groupBy(*keys, "_block").agg(
        F.max_by("continuous_rain_days", config.ORDER).alias("wet"),
        F.max_by("continuous_dry_days", config.ORDER).alias("dry"),
        F.coalesce(F.bool_or(F.col(rain) > 0), F.lit(False)).alias("any_wet"),
        F.coalesce(F.bool_or(F.col(rain) == 0), F.lit(False)).alias("any_dry"))
    order = Window.partitionBy(*keys).orderBy("_block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # The sum over the earlier blocks, less what lies before the last one that ended the streak.
    sums = {f"{kind}_sum": F.coalesce(F.sum(kind).over(earlier), F.lit(0)) for kind in ("wet", "dry")}
    since = lambda kind, other: F.col(f"{kind}_sum") - F.coalesce(F.last(F.when(
        F.col(f"any_{other}"), F.col(f"{kind}_sum")), ignorenulls=True).over(earlier), F.lit(0))
    return ends.withColumns(sums).select(*keys, "_block", since("wet", "dry").alias("_wet_before"),
                                         since("dry", "wet").alias("_dry_before"))


def windows_and_streaks(rows: DataFrame, measures: list[str], rain: str, keys: list[str] | None = None,
                        block_rows: int = 100_000) -> DataFrame:
    """Keys, date, rain, the rolling columns of `measures`, and `wet_streak` and `dry_streak` of `rain`.

    One row for each of `rows`, which hold a date (or time) at most once per series. They are read several times, so
    pass a stored table.
    """
    if block_rows <= REACH:
        raise ValueError(f"block_rows must be above {REACH}")
    keys = list(config.KEYS if keys is None else keys)
    own = F.floor(F.col("_i") / block_rows)
    numbered = with_row_numbers(rows, keys).withColumn("_own", own)
    before = streaks_before(numbered.select(*keys, config.ORDER, rain, F.col("_own").alias("_block")), rain, keys)
    needed_next = F.col("_i") % block_rows >= block_rows - REACH
    blocks = (numbered.withColumn("_block", F.explode(F.when(needed_next, F.array("_own", F.col("_own") + 1))
                                                      .otherwise(F.array("_own"))))
              .withColumn("_rain", F.when(F.col("_block") == F.col("_own"), F.col(rain))))
    within = [*keys, "_block"]
    so_far = Window.partitionBy(*within).orderBy(config.ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = lambda ended: F.coalesce(F.max(ended).over(so_far), F.lit(False))
    out = features.with_rolling(outliers.rain_streaks(blocks, "_rain", within), measures, keys=within).select(
        "*", seen(F.col("_rain") == 0).alias("_dry_seen"), seen(F.col("_rain") > 0).alias("_wet_seen"))
    streak = lambda days, ended, earlier: F.col(days) + F.when(F.col(ended), F.lit(0)).otherwise(F.col(earlier))
    return out.filter("_block = _own").join(before, within).select(
        *keys, config.ORDER, rain, *features.rolling_columns(measures, keys=within),
        streak("continuous_rain_days", "_dry_seen", "_wet_before").alias("wet_streak"),
        streak("continuous_dry_days", "_wet_seen", "_dry_before").alias("dry_streak"))
