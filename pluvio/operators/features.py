"""Feature columns of the station-day series: calendar, rolling windows, same-day history, rain counts, weather
patterns and correlation weights.

All row frames count rows, not days: "the last n rows" are the n rows of the same station ending at this one by
date, whatever days are missing between them. Every frame is a window over the station-partitioned series; the
many rolling columns share one window specification, so Spark evaluates them in a single sort and `Window` pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.calendar import calendar_columns
from pluvio.functions.weather import positive_sign, rain_intensity, temp_humidity_index


def _keys(keys: list[str] | None) -> list[str]:
    return list(config.KEYS if keys is None else keys)


def _w(keys: list[str]) -> Window:
    return (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(config.ORDER))


def last_rows(keys: list[str], n: int) -> Window:
    """Frame of the last n rows of the series, this row included."""
    return _w(keys).rowsBetween(1 - n, Window.currentRow)


def with_calendar(df: DataFrame, season_labels: list[str] | None = None) -> DataFrame:
    return df.withColumns(calendar_columns(config.ORDER, season_labels))


def guarded(aggregate: Callable[[Column], Column], x: Column, keys: list[str], n: int, back: int = 0) -> Column:
    """`aggregate` of the n values that end `back` rows before this one, null unless n rows exist and all are non-null."""
    w = _w(keys).rowsBetween(1 - n - back, -back)
    return F.when(F.count(x).over(w) == n, aggregate(x).over(w))


STATISTICS = {"mean": F.avg, "std": F.stddev_samp}


def _from_parts(features: list[str], windows: tuple[int, ...], part: Callable[[str, str, int, int], Column]
                ) -> dict[str, Column]:
    """The rolling columns, where `part(kind, f, n, back)` gives the mean or std of the n rows that end `back` rows before.

    A frame that a shorter one divides consists of such parts: its mean and deviation follow from theirs."""
    cols: dict[str, Column] = {}
    for f in features:
        def parts(kind: str, n: int, f=f) -> tuple[int, list[Column]]:
            size = min(m for m in windows if n % m == 0)
            return size, [part(kind, f, size, back) for back in range(0, n, size)]

        def mean(n: int, parts=parts) -> Column:
            means = parts("mean", n)[1]
            return sum(means[1:], means[0]) / len(means)

        for n in windows:
            size, stds = parts("std", n)
            squares = [F.coalesce(std, F.lit(0.0)) ** 2 * (size - 1) + (m - mean(n)) ** 2 * size
                       for std, m in zip(stds, parts("mean", n)[1])]
            cols[f"{f}_rolling_mean_{n}"] = mean(n)
            cols[f"{f}_rolling_std_{n}"] = stds[0] if size == n else F.sqrt(sum(squares[1:], squares[0]) / (n - 1))
            cols[f"{f}_trend_{n}"] = mean(n) - mean(2 * n)
    return cols


def rolling_columns(features: list[str], windows: tuple[int, ...] = config.ROLLING_WINDOWS,
                    keys: list[str] | None = None) -> dict[str, Column]:
    """`{f}_rolling_mean_{n}`, `{f}_rolling_std_{n}`, `{f}_trend_{n}` (n-row mean minus 2n-row mean)."""
    keys = _keys(keys)
    return _from_parts(features, windows, lambda kind, f, n, back: guarded(STATISTICS[kind], F.col(f), keys, n, back))


def with_rolling(df: DataFrame, features: list[str], windows: tuple[int, ...] = config.ROLLING_WINDOWS,
                 keys: list[str] | None = None) -> DataFrame:
    """Add the columns of `rolling_columns`, in less time: Spark goes through a whole frame for each row, so only the parts
    that end at a row are computed there, and the earlier ones are taken from the rows where they end."""
    keys, needed = _keys(keys), {}

    def part(kind: str, f: str, n: int, back: int) -> Column:
        name = f"_{f}_{kind}_{n}"
        needed[f"{name}_{back}"] = (f"{name}_0", kind, f, n, back)
        return F.col(f"{name}_{back}")

    cols = _from_parts(features, windows, part)
    out = df.withColumns({name: guarded(STATISTICS[kind], F.col(f), keys, n)
                          for name, (_, kind, f, n, back) in needed.items() if back == 0})
    out = out.withColumns({name: F.lag(here, back).over(_w(keys)) for name, (here, *_, back) in needed.items() if back})
    return out.select(*df.columns, *[c.alias(name) for name, c in cols.items()])


def same_day_history_columns(col: str = config.TARGET, windows: tuple[int, ...] = config.ROLLING_WINDOWS,
                             keys: list[str] | None = None) -> dict[str, Column]:
    """`{col}_historical_mean_{n}`: mean of the non-null values over the last n rows with the same
    (month, day of year), this row included; `{col}_historical_diff_{n}` = value - that mean.

    After February a leap year pairs with the next calendar day of other years, as day-of-year grouping implies.
    """
    keys = _keys(keys)
    d = F.col(config.ORDER)
    base = Window.partitionBy(*keys, F.month(d), F.dayofyear(d)).orderBy(d)
    out: dict[str, Column] = {}
    for n in windows:
        out[f"{col}_historical_mean_{n}"] = F.avg(F.col(col)).over(base.rowsBetween(1 - n, Window.currentRow))
    for n in windows:
        out[f"{col}_historical_diff_{n}"] = F.col(col) - out[f"{col}_historical_mean_{n}"]
    return out


def with_same_day_history(df: DataFrame, col: str = config.TARGET,
                          windows: tuple[int, ...] = config.ROLLING_WINDOWS, keys: list[str] | None = None) -> DataFrame:
    cols = same_day_history_columns(col, windows, keys)
    # Means first (one window pass), then the differences from the computed means.
    means = {k: v for k, v in cols.items() if "_mean_" in k}
    out = df.withColumns(means)
    return out.withColumns({f"{col}_historical_diff_{n}": F.col(col) - F.col(f"{col}_historical_mean_{n}")
                            for n in windows})


def with_rain_day_counts(df: DataFrame, rain_col: str = config.TARGET, flag_col: str = "is_extreme_rain",
                         n: int = 7, keys: list[str] | None = None) -> DataFrame:
    """`rain_days`: rows with rain > 0 among the last n (null rain is not wet); `extreme_rain_days`: sum of the
    0/1 flag over them. Both null until n rows exist."""
    keys = _keys(keys)
    w = last_rows(keys, n)
    full = F.count(F.lit(1)).over(w) == n
    wet = F.when(F.col(rain_col) > 0, F.lit(1)).otherwise(F.lit(0))
    return df.withColumns({
        "rain_days": F.when(full, F.sum(wet).over(w)).cast("int"),
        "extreme_rain_days": F.when(full, F.sum(F.col(flag_col)).over(w)).cast("int"),
    })


def with_weather_patterns(df: DataFrame, keys: list[str] | None = None, thi_t: str = "T", thi_u: str = "U") -> DataFrame:
    """temp_humidity_index, pressure_trend (dP), temp_pressure_index (T * P), humidity_change (dU) and
    weather_change_pattern = s(dP) + s(dU) with s = 1 when positive, else -1 (zero and null included)."""
    keys = _keys(keys)
    w = _w(keys)
    out = df.withColumns({
        "temp_humidity_index": temp_humidity_index(F.col(thi_t), F.col(thi_u)),
        "pressure_trend": F.col("P") - F.lag("P").over(w),
        "temp_pressure_index": F.col("T") * F.col("P"),
        "humidity_change": F.col("U") - F.lag("U").over(w),
    })
    return out.withColumn("weather_change_pattern",
                          (positive_sign(F.col("pressure_trend")) + positive_sign(F.col("humidity_change"))).cast("int"))


def with_rain_intensity(df: DataFrame, col: str = config.TARGET, labels: list[str] | None = None,
                        out_col: str = "rain_intensity") -> DataFrame:
    return df.withColumn(out_col, rain_intensity(F.col(col), labels))


# ------------------------------------------------------------------------------------------------- correlation

def pearson(x: Column, y: Column, over: Window | None = None) -> Column:
    """Pearson's r over pairs with both values present; null with fewer than 2 pairs or zero variance.

    Built from regression sums so a constant column gives null instead of a division error. Without `over` it
    is an aggregate for `groupBy`; with `over` each sum is a window aggregate."""
    # Sums of a constant column can differ from zero by rounding; its smallest and largest value cannot differ.
    px, py = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    sums = [F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), F.min(px), F.max(px), F.min(py), F.max(py)]
    if over is not None:
        sums = [s.over(over) for s in sums]
    sxy, sxx, syy, x_lo, x_hi, y_lo, y_hi = sums
    return F.when((x_lo < x_hi) & (y_lo < y_hi), F.try_divide(sxy, F.sqrt(sxx * syy)))


def abs_pearson(x: Column, y: Column, over: Window | None = None) -> Column:
    return F.abs(pearson(x, y, over))


def target_correlation(df: DataFrame, features: list[str], target: str = config.TARGET,
                       keys: list[str] | None = None) -> DataFrame:
    """One row per station and feature: the absolute correlation of the feature with the target."""
    keys = _keys(keys)
    wide = df.groupBy(*keys).agg(*[abs_pearson(F.col(f), F.col(target)).alias(f"c_{f}") for f in features])
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"c_{f}").alias("correlation")) for f in features])
    return wide.select(*keys, F.explode(cells).alias("c")).select(*keys, "c.feature", "c.correlation")


def with_correlation_weights(df: DataFrame, features: list[str], target: str = config.TARGET,
                             keys: list[str] | None = None, null_weight: float | None = 0.0) -> DataFrame:
    """`{f}_weighted` = f times the station's |corr(f, target)|; a null correlation weighs `null_weight`
    (None keeps it null). The correlation is a window aggregate over the station partition."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    cols = {}
    for f in features:
        corr = abs_pearson(F.col(f), F.col(target), over=w)
        if null_weight is not None:
            corr = F.coalesce(corr, F.lit(float(null_weight)))
        cols[f"{f}_weighted"] = F.col(f) * corr
    return df.withColumns(cols)


def with_products(df: DataFrame) -> DataFrame:
    """temp_humidity_comb = T * U and pressure_wind_comb = P * ff10, each when both inputs exist."""
    cols = {}
    if {"T", "U"} <= set(df.columns):
        cols["temp_humidity_comb"] = F.col("T") * F.col("U")
    if {"P", "ff10"} <= set(df.columns):
        cols["pressure_wind_comb"] = F.col("P") * F.col("ff10")
    return df.withColumns(cols) if cols else df
