"""The preparation stages as DataFrame-to-DataFrame plans: load, outliers, imputation and features.

Each stage runs over the station-partitioned series: its statistics are window aggregates over (station) or
(station, month) and its row frames are windows ordered by date, so a stage adds sorts but no shuffle of the
series. `compat=True` reproduces the behaviour of the original scripts where it differs: the rain clamp is not
written back, statistics come from raw rain, derived columns are imputed too, labels keep the original language,
intensity, comfort index and wet-day counts use scaled values, a constant feature keeps a null weight, and the
month join key leaks into the table as `key_0`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio import config
from pluvio.operators import features as feat
from pluvio.operators import impute, outliers, profile, scaling

DERIVED_RAIN = ["is_extreme_rainfall", "rainfall_percentile", "monthly_rain_mean", "monthly_rain_std",
                "monthly_rain_days", "continuous_rain_days", "continuous_dry_days"]


def measure_columns(df: DataFrame) -> list[str]:
    """Numeric measurement columns of a series table (keys, date and derived rain columns excluded)."""
    return [c for c in profile.numeric_columns(df) if c not in DERIVED_RAIN and c != "key_0"]


def load(series: DataFrame, threshold: float = config.LOADER_MISSING_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """The loaded table: the series without the measurement columns whose missing share exceeds `threshold`.

    Returns (loaded, dropped columns). The decision collects one bounded row of null counts."""
    cols = profile.numeric_columns(series)
    dropped = profile.columns_to_drop(series, cols, threshold)
    return series.drop(*dropped), dropped


def _monthly_rain(df: DataFrame, rain: str) -> DataFrame:
    """Monthly extreme flag, quantile bucket and monthly statistics, all on the column `rain`."""
    out = outliers.monthly_extreme_flag(outliers.with_month(df), rain, keep_fence=False)
    out = outliers.monthly_quantile_bucket(out, rain)
    return outliers.attach_monthly_stats(out, rain).drop(outliers.MONTH)


def treat_outliers(loaded: DataFrame, compat: bool = False) -> DataFrame:
    """Clamp rain, flag monthly extremes, bucket rain, repair other outliers, attach monthly statistics and
    streaks. All seven rain columns are always present; no join-key column unless `compat`."""
    keys, order = config.KEYS, config.ORDER
    measures = measure_columns(loaded)
    other = [c for c in measures if c != config.TARGET]
    if compat:
        # The clamp affects only the extreme flag; bucket, statistics and streaks see raw rain.
        df = loaded.withColumn("_clamped", F.when(F.col(config.TARGET) < 0, F.lit(0.0)).otherwise(F.col(config.TARGET)))
        df = outliers.monthly_extreme_flag(df, "_clamped", keep_fence=False).drop("_clamped")
        df = outliers.monthly_quantile_bucket(df, config.TARGET)
        df = outliers.median_repair(df, other)
        df = outliers.attach_monthly_stats(df, config.TARGET)
        df = outliers.rain_streaks(df, config.TARGET)
        df = df.withColumn("key_0", F.month(F.col(order)))
        return df.select(*keys, "key_0", order, *measures, *DERIVED_RAIN)
    # Windows by month first, then those by date: each kind needs one sort.
    df = _monthly_rain(outliers.clamp_negative_rain(loaded), config.TARGET)
    df = outliers.median_repair(df, other)
    df = outliers.rain_streaks(df, config.TARGET)
    return df.select(*keys, order, *measures, *DERIVED_RAIN)


def imputed_stage(loaded: DataFrame, seed: int = 0) -> DataFrame:
    """Repair non-rain outliers (fences from the input), fill gaps from donors, then recompute the rain columns
    on the filled, clamped rain. A null monthly std or bucket becomes 0 so that complete rows stay complete."""
    keys, order = config.KEYS, config.ORDER
    measures = measure_columns(loaded)
    other = [c for c in measures if c != config.TARGET]
    df = outliers.clamp_negative_rain(loaded.select(*keys, order, *measures))
    df = outliers.median_repair(df, other)
    df = impute.donor_fill(df, measures, seed=seed)
    df = outliers.rain_streaks(_monthly_rain(df, config.TARGET), config.TARGET)
    df = df.withColumn("monthly_rain_std", F.coalesce(F.col("monthly_rain_std"), F.lit(0.0)))
    df = df.withColumn("rainfall_percentile", F.coalesce(F.col("rainfall_percentile"), F.lit(0)))
    return df.select(*keys, order, *measures, *DERIVED_RAIN)


def imputed_stage_compat(cleaned: DataFrame, seed: int = 0) -> DataFrame:
    """The original scripts' imputation: every numeric column, derived ones included, is filled; nothing is
    recomputed afterwards."""
    cols = profile.numeric_columns(cleaned)
    return impute.donor_fill(cleaned, cols, seed=seed)


def _rolling_in_order(key_features: list[str]) -> list[str]:
    """The rolling and same-day columns of the feature table, in its order."""
    names = []
    for f in key_features:
        for n in config.ROLLING_WINDOWS:
            names += [f"{f}_rolling_mean_{n}", f"{f}_rolling_std_{n}", f"{f}_trend_{n}"]
            if f == config.TARGET:
                names += [f"{f}_historical_mean_{n}", f"{f}_historical_diff_{n}"]
    return names


def engineer_features(imputed: DataFrame, compat: bool = False,
                      scaling_stats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The feature table: key features scaled per station, calendar parts, rolling windows, same-day history,
    extreme-rain counts, weather patterns and correlation weights; rows with any missing value dropped.

    Returns (features, scaling statistics). Pass `scaling_stats` to apply ranges fitted elsewhere (for example
    on a training period) instead of fitting on `imputed`."""
    keys = config.KEYS
    key_features = [f for f in config.KEY_FEATURES if f in imputed.columns]
    stats = scaling_stats if scaling_stats is not None else scaling.fit_minmax(imputed, key_features, keys)
    df = imputed
    if not compat:
        # Physical-unit copies for the intensity class, the comfort index and the wet-day count.
        units = {"_prcp_mm": F.col(config.TARGET)}
        if {"T", "U"} <= set(df.columns):
            units.update({"_T_c": F.col("T"), "_U_pct": F.col("U")})
        df = df.withColumns(units)
    df = scaling.apply_minmax(df, stats, key_features, keys)
    seasons = config.SEASONS_ORIGINAL if compat else config.SEASONS_EN
    df = feat.with_calendar(df, seasons)

    rolling = _rolling_in_order(key_features)
    df = feat.with_rolling(df, key_features)
    if config.TARGET in key_features:
        df = feat.with_same_day_history(df)
    df = df.select(*[c for c in df.columns if c not in rolling], *rolling)

    df = outliers.p95_extreme_flag(df, config.TARGET)
    rain_mm = config.TARGET if compat else "_prcp_mm"
    labels = config.RAIN_INTENSITY_ORIGINAL if compat else config.RAIN_INTENSITY_EN
    df = feat.with_rain_intensity(df, rain_mm, labels)
    df = feat.with_rain_day_counts(df, rain_mm)
    if {"T", "U", "P"} <= set(df.columns):
        t, u = ("T", "U") if compat else ("_T_c", "_U_pct")
        df = feat.with_weather_patterns(df, thi_t=t, thi_u=u)
    others = [f for f in key_features if f != config.TARGET]
    df = feat.with_correlation_weights(df, others, null_weight=None if compat else 0.0)
    df = feat.with_products(df)
    df = df.drop(*[c for c in df.columns if c.startswith("_")])
    return df.na.drop("any"), stats


def feature_channels(features: DataFrame) -> list[str]:
    from pluvio.operators.sequences import sequence_channels
    return sequence_channels(features.columns)
