"""Profiles of a table: missing values, summary statistics, per-station overview, quality counts and coverage.

Whole-table profiles are one aggregation pass that returns a single row (one count per column), unpivoted into
one row per column; only that bounded row is ever collected, to decide which sparse columns to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.weather import any_null, null_count
from pluvio.operators import outliers

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def numeric_columns(df: DataFrame, exclude: list[str] | None = None, without_target: bool = False,
                    target: str = config.TARGET) -> list[str]:
    """Numeric columns in schema order (integer, long, float, double, decimal), booleans and text excluded."""
    skip = set(exclude if exclude is not None else config.KEYS + [config.ORDER])
    if without_target:
        skip.add(target)
    return [c for c, t in df.dtypes if c not in skip and (t in NUMERIC_TYPES or t.startswith("decimal"))]


def numeric_column_table(df: DataFrame, without_target: bool = False) -> DataFrame:
    """The numeric measurement columns as a table: position (1-based) and column_name."""
    cols = numeric_columns(df, without_target=without_target)
    rows = [(i + 1, c) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string")


def missing_profile(df: DataFrame, cols: list[str], threshold: float = config.LOADER_MISSING_THRESHOLD) -> DataFrame:
    """Per column: missing_count, missing_share = missing_count / rows, dropped when the share is above threshold.

    One pass; `count_if` of an empty table is 0 and its share null.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in cols]
    one = df.agg(*aggs)
    long = one.unpivot(["_rows"], [f"m_{c}" for c in cols], "_col", "missing_count")
    out = long.select(
        F.substring(F.col("_col"), 3, 1 << 20).alias("column_name"),
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.try_divide(F.col("missing_count").cast("double"), F.col("_rows").cast("double")).alias("missing_share"))
    return out.withColumn("dropped", F.coalesce(F.col("missing_share") > F.lit(threshold), F.lit(False)))


def sparse_column_check(df: DataFrame, cols: list[str], percent: float = config.CLEANING_MISSING_PERCENT) -> DataFrame:
    """Per column: missing_percent = 100 * nulls / rows, over_threshold when strictly above `percent`."""
    prof = missing_profile(df, cols)
    return prof.select(
        "column_name",
        (F.col("missing_share") * F.lit(100.0)).alias("missing_percent"),
        F.coalesce(F.col("missing_share") * F.lit(100.0) > F.lit(percent), F.lit(False)).alias("over_threshold"))


def columns_to_drop(df: DataFrame, cols: list[str], threshold: float = config.LOADER_MISSING_THRESHOLD) -> list[str]:
    """Columns whose missing share is strictly above threshold. Collects one bounded row of counts."""
    prof = missing_profile(df, cols, threshold).filter("dropped").select("column_name").collect()
    dropped = {r["column_name"] for r in prof}
    return [c for c in cols if c in dropped]


def describe_numeric(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per station and column: n, mean, sample std, min, q25, q50, q75, max over non-null values.

    One `groupBy` computes every column's statistics at once; the result is unpivoted to one row per column.
    """
    keys = list(config.KEYS if keys is None else keys)
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        q = outliers.quantiles(x, [0.25, 0.5, 0.75])
        stats.append(F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                              F.min(x).alias("min"), q.getItem(0).alias("q25"), q.getItem(1).alias("q50"),
                              q.getItem(2).alias("q75"), F.max(x).alias("max")).alias(f"s_{c}"))
    wide = df.groupBy(*keys).agg(*stats)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s_{c}").alias("s")) for c in cols])
    long = wide.select(*keys, F.explode(cells).alias("cell"))
    return long.select(*keys, "cell.column_name", *[F.col(f"cell.s.{f}").alias(f) for f in
                                                    ["n", "mean", "std", "min", "q25", "q50", "q75", "max"]])


def describe_long_series(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """The rows of `describe_numeric` for series of any length: the quartiles are taken by rank from values sorted per
    station and column, so no task holds a series' distinct values in memory."""
    keys = list(config.KEYS if keys is None else keys)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_x")) for c in cols])
    ranked = outliers.with_ranks(df.select(*keys, F.inline(cells)), "_x", [*keys, "column_name"])
    x = F.col("_x")
    return ranked.groupBy(*keys, "column_name").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        *[outliers.quantile_by_rank("_x", p).alias(f"q{p * 100:.0f}") for p in (0.25, 0.5, 0.75)], F.max(x).alias("max"))


def table_overview(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per station: rows, first_date, last_date and complete_rows (no null among `cols`)."""
    keys = list(config.KEYS if keys is None else keys)
    d = F.col(config.ORDER)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.min(d).alias("first_date"),
                                 F.max(d).alias("last_date"), F.count_if(~any_null(cols)).alias("complete_rows"))


def split_by_completeness(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(complete rows, incomplete rows) with the table's own columns."""
    return df.filter(~any_null(cols)), df.filter(any_null(cols))


def completeness(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per row: complete, and missing_columns, the number of null cells among `cols`."""
    keys = list(config.KEYS if keys is None else keys)
    return df.select(*keys, config.ORDER, (~any_null(cols)).alias("complete"),
                     null_count(cols).cast("int").alias("missing_columns"))


def quality_counts(series: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per station: negative_prcp, extreme_rain, outlier_cells, missing_cells and incomplete_rows.

    Extremes use the monthly fence on clamped rain and outliers the per-station 1.5 IQR fences; every statistic
    is a window over the station-partitioned series, folded into a single per-station aggregate.
    """
    keys = list(config.KEYS if keys is None else keys)
    other = [c for c in cols if c != config.TARGET]
    with_rain = series.withColumn("_rain_raw", F.col(config.TARGET))
    flagged = outliers.monthly_extreme_flag(outliers.clamp_negative_rain(with_rain), keep_fence=False)
    fenced = outliers.with_iqr_fences(flagged, other, keys)
    outlier_cells = sum((outliers._is_outlier(c).cast("int") for c in other), F.lit(0))
    return fenced.groupBy(*keys).agg(
        F.count_if(F.coalesce(F.col("_rain_raw") < 0, F.lit(False))).alias("negative_prcp"),
        F.count_if(F.col("is_extreme_rainfall")).alias("extreme_rain"),
        F.sum(outlier_cells).cast("bigint").alias("outlier_cells"),
        F.sum(null_count(cols)).cast("bigint").alias("missing_cells"),
        F.count_if(any_null(cols)).alias("incomplete_rows"))


def monthly_station_summary(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per station, year and month: days, rain_total, wet_days, extreme_days, missing_prcp and tavg_mean.

    Rain is clamped; extreme days use the monthly fence (pooled over all years) of `monthly_extreme_flag`.
    """
    keys = list(config.KEYS if keys is None else keys)
    flagged = outliers.monthly_extreme_flag(outliers.clamp_negative_rain(series), keep_fence=False)
    x, d = F.col(config.TARGET), F.col(config.ORDER)
    return flagged.groupBy(*keys, F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum(x).alias("rain_total"),
        F.count_if(F.coalesce(x > 0, F.lit(False))).alias("wet_days"),
        F.count_if(F.col("is_extreme_rainfall")).alias("extreme_days"),
        F.count_if(x.isNull()).alias("missing_prcp"), F.avg("tavg").alias("tavg_mean"))


def series_coverage(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per station and calendar year touched by its record (first to last date): present, expected and missing
    days, and the longest run of absent days inside the record in that year.

    Gaps come from the previous present date (a `lag` window); a gap spanning years is cut at year boundaries by
    intersecting it with each year it touches, so no calendar of every day is ever generated.
    """
    keys = list(config.KEYS if keys is None else keys)
    d = F.col(config.ORDER)
    w = Window.partitionBy(*keys).orderBy(d)
    span = series.groupBy(*keys).agg(F.min(d).alias("_first"), F.max(d).alias("_last"))
    years = span.select(*keys, "_first", "_last",
                        F.explode(F.sequence(F.year("_first"), F.year("_last"))).alias("year"))
    year_start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    expected = years.select(
        *keys, "year",
        (F.datediff(F.least(year_end, F.col("_last")), F.greatest(year_start, F.col("_first"))) + 1)
        .cast("bigint").alias("expected_days"))
    present = series.groupBy(*keys, F.year(d).alias("year")).agg(F.count(F.lit(1)).alias("present_days"))
    # Absent runs: between consecutive present dates p < q the days p+1 .. q-1 are absent.
    gaps = (series.select(*keys, d.alias("_q"), F.lag(d).over(w).alias("_p"))
            .filter(F.datediff(F.col("_q"), F.col("_p")) > 1)
            .select(*keys, F.date_add(F.col("_p"), 1).alias("_gs"), F.date_sub(F.col("_q"), 1).alias("_ge")))
    gap_years = gaps.select(*keys, "_gs", "_ge", F.explode(F.sequence(F.year("_gs"), F.year("_ge"))).alias("year"))
    gap_len = (F.datediff(F.least(F.col("_ge"), F.make_date(F.col("year"), F.lit(12), F.lit(31))),
                          F.greatest(F.col("_gs"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))) + 1)
    longest = gap_years.groupBy(*keys, "year").agg(F.max(gap_len).cast("int").alias("longest_gap"))
    out = (expected.join(present, keys + ["year"], "left").join(longest, keys + ["year"], "left")
           .select(*keys, F.col("year").cast("int").alias("year"),
                   F.coalesce(F.col("present_days"), F.lit(0)).cast("bigint").alias("present_days"),
                   "expected_days",
                   (F.col("expected_days") - F.coalesce(F.col("present_days"), F.lit(0))).cast("bigint")
                   .alias("missing_days"),
                   F.coalesce(F.col("longest_gap"), F.lit(0)).cast("int").alias("longest_gap")))
    return out
