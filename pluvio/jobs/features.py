"""Feature jobs: calendar, rolling windows, same-day history, rain counts, weather patterns, correlations,
scaling, the feature table and training sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.weather import reported_rain
from pluvio.jobs import inputs
from pluvio.operators import features as feat
from pluvio.operators import ingest, long_series, outliers, scaling, sequences
from pluvio.operators.series import by_station
from pluvio.plans import stages
from pluvio.session import run_folder
from pluvio.sources import stored

KEY_FEATURES = config.KEY_FEATURES
KEYS_DATE = ["station_id", "date"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.station_day_series(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, cyclic encodings and season of each station-day."""
    s = inputs.station_day_series(spark, data_dir, partitioned=False).select(*KEYS_DATE)
    return feat.with_calendar(s)


def rolling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3/7/14-row means, standard deviations and trends of the key features."""
    s = _series(spark, data_dir).select(*KEYS_DATE, *KEY_FEATURES)
    return feat.with_rolling(s, KEY_FEATURES).drop(*KEY_FEATURES)


def long_series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling statistics and rain streaks over every single report of each station, however long its series is."""
    reports, _, stations = inputs.raw(spark, data_dir)
    measures = ["T", "U", "P", "ff10"]
    rows = ingest.clean_station_reports(reports, stations).select(
        "station_id", F.col("obs_time").alias(config.ORDER), *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in measures],
        reported_rain(F.col("RRR")).alias("rain"))
    rows = stored.materialize(rows, f"{run_folder(spark, 'long_series_windows')}/reports")
    return long_series.windows_and_streaks(rows, [*measures, "rain"], "rain").withColumnRenamed(config.ORDER, "obs_time")


def same_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rain of the same calendar day over the station's last 3/7/14 such rows, and today's departure."""
    s = _series(spark, data_dir).select(*KEYS_DATE, "prcp")
    out = feat.with_same_day_history(s)
    ns = config.ROLLING_WINDOWS
    return out.select(*KEYS_DATE, "prcp", *[f"prcp_historical_mean_{n}" for n in ns],
                      *[f"prcp_historical_diff_{n}" for n in ns])


def rain_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensity class of each day's rain in millimetres."""
    s = inputs.station_day_series(spark, data_dir, partitioned=False).select(*KEYS_DATE, "prcp")
    return feat.with_rain_intensity(s)


def rain_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet days and 95th-percentile extreme days among each station's last seven rows."""
    s = _series(spark, data_dir).select(*KEYS_DATE, "prcp")
    s = outliers.p95_extreme_flag(s)
    return feat.with_rain_day_counts(s).select(*KEYS_DATE, "rain_days", "extreme_rain_days")


def weather_pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comfort index, day-to-day pressure and humidity changes, their sign pattern, temperature-pressure product."""
    s = _series(spark, data_dir).select(*KEYS_DATE, "T", "U", "P")
    return feat.with_weather_patterns(s).select(*KEYS_DATE, "temp_humidity_index", "pressure_trend",
                                                "temp_pressure_index", "humidity_change", "weather_change_pattern")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, |Pearson r| of T, U, P and ff10 with rain."""
    s = inputs.station_day_series(spark, data_dir, partitioned=False)
    return feat.target_correlation(s, ["T", "U", "P", "ff10"])


def correlation_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key features weighted by their station's correlation with rain, plus two products."""
    s = _series(spark, data_dir).select(*KEYS_DATE, "T", "U", "P", "ff10", "prcp")
    others = ["T", "U", "P", "ff10"]
    out = feat.with_products(feat.with_correlation_weights(s, others, null_weight=0.0))
    return out.select(*KEYS_DATE, *[f"{f}_weighted" for f in others], "temp_humidity_comb", "pressure_wind_comb")


def _stored_key_features(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    """The key features, stored as they are read twice (for the ranges, then to scale), and the job's folder."""
    out = run_folder(spark, job)
    s = inputs.station_day_series(spark, data_dir, partitioned=False).select(*KEYS_DATE, *KEY_FEATURES)
    return stored.materialize(s, f"{out}/series"), out


def _scale(spark: SparkSession, data_dir: str, period: tuple | None, job: str) -> DataFrame:
    s, out = _stored_key_features(spark, data_dir, job)
    stats = stored.materialize(scaling.fit_minmax(s, KEY_FEATURES, period=period), f"{out}/ranges")
    return scaling.apply_minmax(s, stats, KEY_FEATURES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key features scaled to [0, 1] by each station's own minimum and maximum (ranges stored)."""
    return _scale(spark, data_dir, None, "minmax_scale")


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled key features mapped back to units from the stored per-station ranges."""
    s, out = _stored_key_features(spark, data_dir, "minmax_inverse")
    stats = stored.materialize(scaling.fit_minmax(s, KEY_FEATURES), f"{out}/ranges")
    scaled = stored.materialize(scaling.apply_minmax(s, stats, KEY_FEATURES), f"{out}/scaled")
    return scaling.invert_minmax(scaled, stats, KEY_FEATURES)


# The default training period of the period-fitted scaling job.
TRAIN_FIRST = dt.date(1961, 1, 1)
TRAIN_LAST = dt.date(2000, 12, 31)


def fit_scaling_on_period(spark: SparkSession, data_dir: str, first: dt.date = TRAIN_FIRST,
                          last: dt.date = TRAIN_LAST) -> DataFrame:
    """Ranges fitted on a training period only (and stored), then applied to every row."""
    return _scale(spark, data_dir, (first, last), "fit_scaling_on_period")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-day rows without any missing value."""
    return inputs.station_day_series(spark, data_dir, partitioned=False).na.drop("any")


def prepared_tables(spark: SparkSession, data_dir: str, job: str, compat: bool = False,
                    run: str | None = None) -> dict[str, DataFrame]:
    """The prepared tables of the station-day series, under a folder of the job (see `prepare`)."""
    return prepare(inputs.station_day_series(spark, data_dir, partitioned=False), run_folder(spark, job, run), compat)


def prepare(series: DataFrame, out: str, compat: bool = False) -> dict[str, DataFrame]:
    """Run load, outliers (compat only), imputation and features, storing each stage in the folder `out` and continuing
    from it. Stages that an earlier start completed there are taken over, not computed again."""
    def stage(name: str, make) -> DataFrame:
        tables[name] = stored.stage(series.sparkSession, f"{out}/{name}", make)
        return tables[name]

    tables = {"folder": out}
    raw = stage("series", lambda: series)
    loaded = stage("loaded", lambda: stages.load(raw)[0])
    if compat:
        cleaned = stage("cleaned", lambda: stages.treat_outliers(by_station(loaded), compat=True))
        imputed = stage("imputed", lambda: stages.imputed_stage_compat(by_station(cleaned)))
    else:
        imputed = stage("imputed", lambda: stages.imputed_stage(by_station(loaded)))
    stage("features", lambda: stages.engineer_features(by_station(imputed), compat=compat)[0])
    return tables


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table from the imputed stage: scaled key features, calendar, rolling, extreme and pattern
    features and correlation weights, complete rows only."""
    return prepared_tables(spark, data_dir, "engineer_features")["features"]


def engineer_features_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as the original scripts compute it, their quirks kept."""
    return prepared_tables(spark, data_dir, "engineer_features_compat", compat=True)["features"]


def sequence_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channels of the training sequences in order, from the feature table's columns.

    The data decide only which sparse columns are dropped; the feature table is planned, not computed."""
    loaded, _ = stages.load(inputs.station_day_series(spark, data_dir, partitioned=False))
    return sequences.channel_table(stages.engineer_features(stages.imputed_stage(loaded))[0])


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row input sequences per station, labelled with the next row's (scaled) rain, written as a table."""
    tables = prepared_tables(spark, data_dir, "training_sequences")
    return store_samples(tables["features"], tables["folder"])


def forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest 14 feature rows, to forecast its next rain value, and the range that turns a scaled forecast
    into millimetres."""
    tables = prepared_tables(spark, data_dir, "forecast_inputs")
    features = tables["features"]
    ranges = tables["imputed"].groupBy("station_id").agg(F.min("prcp").alias("prcp_min"), F.max("prcp").alias("prcp_max"))
    newest = sequences.newest_sequences(features, sequences.sequence_channels(features.columns))
    return newest.join(ranges, "station_id").select("station_id", "last_date", "sequence", "prcp_min", "prcp_max")


def sequences_from(features: DataFrame) -> DataFrame:
    chans = sequences.sequence_channels(features.columns)
    return sequences.training_sequences(by_station(features), chans)


def store_samples(features: DataFrame, folder: str) -> DataFrame:
    """The training sequences, stored in `folder` unless an earlier start completed them there.

    Neighbouring samples share all feature rows but one. Written plainly, these are equal bytes, which compression finds;
    numbered by a dictionary, they take more time and more space."""
    return stored.stage(features.sparkSession, f"{folder}/samples", lambda: sequences_from(features),
                        **{"parquet.enable.dictionary": "false"})
