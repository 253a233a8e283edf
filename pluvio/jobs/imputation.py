"""Imputation jobs: station means, donor rows, a generative row model, and the imputed stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import config
from pluvio.jobs import inputs
from pluvio.operators import impute, mixture, outliers
from pluvio.operators.series import by_station
from pluvio.plans import stages
from pluvio.session import run_folder
from pluvio.sources import stored


def mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing measurements filled with their station's column mean."""
    s = inputs.station_day_series(spark, data_dir)
    return impute.mean_fill(s, config.SERIES_MEASURES)


def _loaded(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame, list[str]]:
    """Store the series, drop its sparse columns and clamp rain: the input of every imputer."""
    out = run_folder(spark, job)
    series = stored.materialize(inputs.station_day_series(spark, data_dir, partitioned=False), f"{out}/series")
    loaded, _ = stages.load(series)
    measures = stages.measure_columns(loaded)
    return out, by_station(outliers.clamp_negative_rain(loaded)), measures


def donor_fill(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each incomplete row's gaps filled from one complete row of its station; stations without donors keep
    their gaps, which are counted in a stored table."""
    out, loaded, measures = _loaded(spark, data_dir, "donor_fill")
    filled = stored.materialize(impute.donor_fill(loaded, measures, seed=seed), f"{out}/filled")
    stored.write_table(impute.remaining_gaps(filled, measures), f"{out}/remaining_gaps")
    return filled


def fit_row_model(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 0) -> DataFrame:
    """Fit one Gaussian mixture over all stations' complete, per-station scaled rows; store it and return its
    components as (component, weight, column_name, mean, std); no rows when no station-day is complete."""
    out, loaded, measures = _loaded(spark, data_dir, "fit_row_model")
    model, stats = mixture.fit_row_model(loaded, measures, k=k, seed=seed)
    stored.write_table(stats, f"{out}/ranges")
    if model is not None:
        model.write().save(f"{out}/model")
    # The fitted model is k components of d numbers each: small, and summarised here row by row.
    rows = []
    for comp, row in enumerate(model.gaussiansDF.collect() if model is not None else []):
        mean, cov = row["mean"].toArray(), row["cov"].toArray()
        for j, c in enumerate(measures):
            rows.append((comp, float(model.weights[comp]), c, float(mean[j]), float(cov[j, j]) ** 0.5))
    return spark.createDataFrame(rows, "component int, weight double, column_name string, mean double, std double")


def generative_fill(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 0) -> DataFrame:
    """Each incomplete row's gaps filled with one draw of the stored row model, mapped back to station units."""
    out, loaded, measures = _loaded(spark, data_dir, "generative_fill")
    model, stats = mixture.fit_row_model(loaded, measures, k=k, seed=seed)
    if model is not None:
        model.write().save(f"{out}/model")
    stats = stored.materialize(stats, f"{out}/ranges")
    filled = mixture.generative_fill(loaded, measures, model, stats, seed=seed)
    return filled.select("station_id", "date", *measures)


def imputed_stage(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Outliers repaired, gaps filled from donors, rain columns recomputed on the filled rain; written."""
    out = run_folder(spark, "imputed_stage")
    series = stored.materialize(inputs.station_day_series(spark, data_dir, partitioned=False), f"{out}/series")
    loaded, _ = stages.load(series)
    return stored.materialize(stages.imputed_stage(by_station(loaded), seed=seed), f"{out}/imputed")
