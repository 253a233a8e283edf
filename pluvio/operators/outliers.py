"""Outlier treatment of the station-day series.

Statistics that every row needs (monthly rain quartiles and quantile edges, per-station IQR fences, monthly rain
statistics) are window aggregates over a partition, not a `groupBy` joined back: after the series is partitioned by
station once (`series.by_station`), a window on (station, month) or (station) reuses that partitioning, so the
whole stage runs without another shuffle. Unbounded frames evaluate the aggregate once per partition group.

Quantiles are exact: linear interpolation at p * (n - 1) of the sorted non-null values. Groups too large to hold their
distinct values in memory take them by rank (`by_rank=True`): a sorted window numbers the values and spills to disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.weather import clamp_negative


def quantiles(x: Column, ps: list[float]) -> Column:
    """Array of quantiles of the non-null values of x (an aggregate; use with groupBy or over a window)."""
    return F.percentile(x, [float(p) for p in ps])


def with_ranks(df: DataFrame, col: str, groups: list[Column | str]) -> DataFrame:
    """Add `_rank`, the 0-based place of `col` among its group's sorted values (nulls last), and `_n`, their number."""
    group = Window.partitionBy(*groups)
    return df.withColumns({"_rank": F.row_number().over(group.orderBy(F.col(col).asc_nulls_last())) - 1,
                           "_n": F.count(F.col(col)).over(group)})


def quantile_by_rank(col: str, p: float, over: Window | None = None) -> Column:
    """The quantile at p from the columns of `with_ranks`, as an aggregate or over a window of the same groups."""
    place = F.lit(float(p)) * (F.col("_n") - 1)

    def at(rank: Column) -> Column:
        value = F.max(F.when(F.col("_rank") == rank, F.col(col)))
        return value.over(over) if over is not None else value

    share = F.max(place - F.floor(place))
    share = share.over(over) if over is not None else share
    low, high = at(F.floor(place)), at(F.ceil(place))
    return F.when(low == high, low).otherwise((1 - share) * low + share * high)


def round_decimals(x: Column, digits: int) -> Column:
    """x rounded to `digits` decimals, half away from zero, in double arithmetic (cheap and code-generated)."""
    scale = F.lit(10.0 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale


def _keys(keys: list[str] | None) -> list[str]:
    return list(config.KEYS if keys is None else keys)


def _part(keys: list[str], *extra: Column | str) -> Window:
    cols = [F.col(k) for k in keys] + [F.col(e) if isinstance(e, str) else e for e in extra]
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def _ordered(keys: list[str], order: str) -> Window:
    return _part(keys).orderBy(F.col(order))


# ---------------------------------------------------------------------------------------------- rain: clamp, flags

def clamp_negative_rain(df: DataFrame, col: str = config.TARGET, raw_col: str | None = None) -> DataFrame:
    """Negative rain becomes 0 and missing rain stays missing. Optionally keep the input as `raw_col`."""
    if raw_col:
        df = df.withColumn(raw_col, F.col(col))
    return df.withColumn(col, clamp_negative(F.col(col)))


MONTH = "_month"


def with_month(df: DataFrame) -> DataFrame:
    """Add the calendar month as a column that the monthly windows share, so that they need one sort together."""
    return df.withColumn(MONTH, F.month(F.col(config.ORDER)))


def _month(df: DataFrame) -> Column:
    return F.col(MONTH) if MONTH in df.columns else F.month(F.col(config.ORDER))


def monthly_extreme_flag(df: DataFrame, col: str = config.TARGET, keys: list[str] | None = None,
                         by_rank: bool = False, keep_fence: bool = True) -> DataFrame:
    """`is_extreme_rainfall`: rain strictly above Q75 + 3 IQR of its (station, calendar month) over all years.

    Expects rain already clamped. `fence` is null for a month without rain values; a null value is never extreme.
    """
    keys = _keys(keys)
    month = _month(df)
    w = _part(keys, month)
    if by_rank:
        ranked = with_ranks(df, col, [*keys, month])
        q25, q75 = quantile_by_rank(col, 0.25, w), quantile_by_rank(col, 0.75, w)
    else:
        q = quantiles(F.col(col), [0.25, 0.75]).over(w)
        ranked, q25, q75 = df, q.getItem(0), q.getItem(1)
    out = ranked.withColumn("fence", q75 + F.lit(config.EXTREME_RAIN_IQR) * (q75 - q25)).select(*df.columns, "fence")
    out = out.withColumn("is_extreme_rainfall", F.coalesce(F.col(col) > F.col("fence"), F.lit(False)))
    return out if keep_fence else out.drop("fence")


def monthly_quantile_bucket(df: DataFrame, col: str = config.TARGET, keys: list[str] | None = None,
                            out_col: str = "rainfall_percentile") -> DataFrame:
    """Bucket of each value among its (station, month)'s 101 quantile edges, duplicates dropped.

    Edges and the value are rounded to 9 decimals; bucket = (edges strictly below the value) - 1, at least 0.
    Null for a null value or when fewer than 2 distinct edges exist. A bucket number, not a percentile.
    """
    keys = _keys(keys)
    digits = config.BUCKET_ROUND_DIGITS
    # The quantiles are a window aggregate: computed once per group and reusing the station partitioning.
    month = _month(df)
    rows = df.withColumn("_q", quantiles(F.col(col), config.BUCKET_QUANTILES).over(_part(keys, month)))
    rows = rows.withColumn("_edges", F.array_distinct(F.transform("_q", lambda e: round_decimals(e, digits))))
    x = round_decimals(F.col(col), digits)
    # Distinct edges strictly below x: x's 1-based place in the sorted union of the edges and x, minus one.
    below = F.array_position(F.sort_array(F.array_union(F.col("_edges"), F.array(x))), x).cast("int") - 1
    bucket = F.when(F.col(col).isNull() | (F.size(F.col("_edges")) < 2), F.lit(None).cast("int")).otherwise(
        F.greatest(below - 1, F.lit(0)).cast("int"))
    return rows.withColumn(out_col, bucket).select(*df.columns, out_col)


def p95_extreme_flag(df: DataFrame, col: str = config.TARGET, keys: list[str] | None = None,
                     out_col: str = "is_extreme_rain") -> DataFrame:
    """1 when the value is above its station's 95th percentile, else 0 (null included)."""
    keys = _keys(keys)
    p = quantiles(F.col(col), [config.P95]).over(_part(keys)).getItem(0)
    return df.withColumn(out_col, F.when(F.col(col) > p, F.lit(1)).otherwise(F.lit(0)))


# ------------------------------------------------------------------------------------ other measurements: IQR

def _fence_cols(c: str) -> tuple[str, str]:
    return f"_lo_{c}", f"_hi_{c}"


def with_iqr_fences(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Add per-station lower and upper 1.5 IQR fences of each column (hidden `_lo_c`, `_hi_c` columns)."""
    keys = _keys(keys)
    w = _part(keys)
    k = F.lit(config.OUTLIER_IQR)
    # All quartile pairs in one projection, so one window pass computes them together.
    out = df.select("*", *[quantiles(F.col(c), [0.25, 0.75]).over(w).alias(f"_q_{c}") for c in cols])
    fences = {}
    for c in cols:
        lo, hi = _fence_cols(c)
        q25, q75 = F.col(f"_q_{c}").getItem(0), F.col(f"_q_{c}").getItem(1)
        fences[lo], fences[hi] = q25 - k * (q75 - q25), q75 + k * (q75 - q25)
    return out.withColumns(fences).drop(*[f"_q_{c}" for c in cols])


def _is_outlier(c: str) -> Column:
    lo, hi = _fence_cols(c)
    return F.coalesce((F.col(c) < F.col(lo)) | (F.col(c) > F.col(hi)), F.lit(False))


def outlier_columns(df: DataFrame, keys: list[str] | None = None) -> list[str]:
    """Numeric measurement columns checked for IQR outliers: every numeric column except rain, keys and order."""
    keys = _keys(keys)
    skip = set(keys) | {config.ORDER, config.TARGET}
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [c for c, t in df.dtypes if c not in skip and (t in numeric or t.startswith("decimal"))]


def iqr_outlier_flag(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per cell strictly outside its station's 1.5 IQR fences: keys, date, column_name, value, lower, upper."""
    keys = _keys(keys)
    fenced = with_iqr_fences(df, cols, keys)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                 F.col(_fence_cols(c)[0]).alias("lower"), F.col(_fence_cols(c)[1]).alias("upper"),
                 _is_outlier(c).alias("flag"))
        for c in cols])
    flagged = fenced.select(*keys, config.ORDER, F.explode(cells).alias("cell")).filter(F.col("cell.flag"))
    return flagged.select(*keys, config.ORDER, "cell.column_name", "cell.value", "cell.lower", "cell.upper")


def with_centred_medians(df: DataFrame, cols: list[str], keys: list[str], order: str,
                         half_width: int = 2) -> DataFrame:
    """Add `_med_c`: the median of the non-null values of c in the centred window of 2*half_width+1 rows (fewer
    at the ends), for every column c; the mean of the middle two when their count is even.

    The median is the exact 0.5 percentile over a row frame of the date-ordered station window: one window pass
    for all columns, each frame holding at most 2*half_width+1 values.
    """
    frame = _ordered(keys, order).rowsBetween(-half_width, half_width)
    return df.select("*", *[F.percentile(F.col(c), 0.5).over(frame).alias(f"_med_{c}") for c in cols])


def median_repair(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Replace each IQR outlier with the centred 5-row median of the original column, the outlier included.

    Fences come from the input itself. Repairs never see each other, nulls stay null, other columns are unchanged.
    """
    keys = _keys(keys)
    fenced = with_centred_medians(with_iqr_fences(df, cols, keys), cols, keys, config.ORDER)
    return fenced.select(
        *[(F.when(_is_outlier(c), F.col(f"_med_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c))
          for c in df.columns])


# -------------------------------------------------------------------------------------- monthly rain statistics

def monthly_rain_stats(df: DataFrame, col: str = config.TARGET, keys: list[str] | None = None) -> DataFrame:
    """Per (station, calendar month) over all years: mean, sample std (null under 2 values) and wet-day count."""
    keys = _keys(keys)
    x = F.col(col)
    return (df.groupBy(*keys, F.month(F.col(config.ORDER)).alias("month"))
            .agg(F.avg(x).alias("monthly_rain_mean"), F.stddev_samp(x).alias("monthly_rain_std"),
                 F.count_if(F.coalesce(x > 0, F.lit(False))).alias("monthly_rain_days")))


def attach_monthly_stats(df: DataFrame, col: str = config.TARGET, keys: list[str] | None = None,
                         with_month_col: bool = False) -> DataFrame:
    """Add the (station, month) rain statistics to every row, as window aggregates (no join-key column)."""
    keys = _keys(keys)
    w = _part(keys, _month(df))
    x = F.col(col)
    out = df
    if with_month_col:
        out = out.withColumn("month", F.month(F.col(config.ORDER)))
    return (out.withColumn("monthly_rain_mean", F.avg(x).over(w))
            .withColumn("monthly_rain_std", F.stddev_samp(x).over(w))
            .withColumn("monthly_rain_days", F.count_if(F.coalesce(x > 0, F.lit(False))).over(w)))


# ------------------------------------------------------------------------------------------------------ streaks

def rain_streaks(df: DataFrame, col: str = config.TARGET, keys: list[str] | None = None) -> DataFrame:
    """`continuous_rain_days` and `continuous_dry_days`, counted over rows in date order.

    A wet row (> 0) extends the wet count and resets the dry count; a dry row (= 0) does the opposite; a null or
    negative value repeats both previous counts. Computed from running counts: the wet streak is the number of wet
    rows since the last dry row, i.e. the running wet count minus its value at the last dry row.
    """
    keys = _keys(keys)
    run = _ordered(keys, config.ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(col)
    wet, dry = F.coalesce(x > 0, F.lit(False)), F.coalesce(x == 0, F.lit(False))
    out = (df.withColumn("_wet_n", F.count_if(wet).over(run))
           .withColumn("_dry_n", F.count_if(dry).over(run)))
    out = (out.withColumn("_wet_at_dry", F.last(F.when(dry, F.col("_wet_n")), ignorenulls=True).over(run))
           .withColumn("_dry_at_wet", F.last(F.when(wet, F.col("_dry_n")), ignorenulls=True).over(run)))
    return (out.withColumn("continuous_rain_days",
                           (F.col("_wet_n") - F.coalesce(F.col("_wet_at_dry"), F.lit(0))).cast("int"))
            .withColumn("continuous_dry_days",
                        (F.col("_dry_n") - F.coalesce(F.col("_dry_at_wet"), F.lit(0))).cast("int"))
            .drop("_wet_n", "_dry_n", "_wet_at_dry", "_dry_at_wet"))
