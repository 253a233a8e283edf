"""Whole-run jobs: stage snapshots, the full preparation run and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import config
from pluvio.jobs import inputs
from pluvio.jobs.features import prepare, prepared_tables, store_samples
from pluvio.operators import impute, profile
from pluvio.operators.series import by_station
from pluvio.plans import stages
from pluvio.session import run_folder
from pluvio.sources import csv as csv_io
from pluvio.sources import stored


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loaded, cleaned and imputed stages, each read back before the next runs; one row per stage
    with its stored row and column counts."""
    out = run_folder(spark, "stage_snapshots")
    series = stored.materialize(inputs.station_day_series(spark, data_dir, partitioned=False), f"{out}/series")
    loaded, _ = stages.load(series)
    loaded = stored.materialize(loaded, f"{out}/loaded")
    cleaned = stored.materialize(stages.treat_outliers(by_station(loaded)), f"{out}/cleaned")
    imputed = stored.materialize(stages.imputed_stage(by_station(loaded)), f"{out}/imputed")
    parts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows",
                                                            F.lit(len(t.columns)).cast("int").alias("columns"))
             for name, t in (("loaded", loaded), ("cleaned", cleaned), ("imputed", imputed))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report(features: DataFrame, samples: DataFrame, channels: int, imputed: DataFrame) -> DataFrame:
    """The run report as (section, metric, value) rows: shapes, numeric features, rain summary, extreme count
    and the gaps that imputation left. Every number is an aggregate of the stored outputs; the quartiles of rain are
    approximate, as they span all stations."""
    numeric = profile.numeric_columns(features)

    def cells(df: DataFrame, items: list[tuple[str, str, object]]) -> DataFrame:
        structs = [F.struct(F.lit(s).alias("section"), F.lit(m).alias("metric"),
                            (v if hasattr(v, "cast") else F.lit(v)).cast("double").alias("value"))
                   for s, m, v in items]
        return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

    shape = cells(features.agg(F.count(F.lit(1)).alias("n")),
                  [("shape", "feature_rows", F.col("n")), ("shape", "feature_columns", len(features.columns))])
    seq = cells(samples.agg(F.count(F.lit(1)).alias("n")),
                [("shape", "sequence_samples", F.col("n")), ("shape", "sequence_length", config.SEQUENCE_LENGTH),
                 ("shape", "sequence_channels", channels)])
    feats = features.sparkSession.createDataFrame(
        [("numeric_feature", c, float(i + 1)) for i, c in enumerate(numeric)], "section string, metric string, value double")
    x = F.col(config.TARGET)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75])
    rain = features.agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                        F.min(x).alias("min"), q.getItem(0).alias("q25"), q.getItem(1).alias("q50"),
                        q.getItem(2).alias("q75"), F.max(x).alias("max"))
    rain = rain.unpivot([], rain.columns, "metric", "value").select(
        F.lit("rain_summary").alias("section"), "metric", F.col("value").cast("double"))
    extremes = imputed.agg(F.count_if(F.col("is_extreme_rainfall")).cast("double").alias("value")).select(
        F.lit("rain_summary").alias("section"), F.lit("extreme_rainfall_rows").alias("metric"), "value")
    gaps = profile.missing_profile(imputed, imputed.columns).select(
        F.lit("remaining_gaps").alias("section"), F.col("column_name").alias("metric"),
        F.col("missing_count").cast("double").alias("value")).filter(F.col("value") > 0)
    return shape.unionByName(seq).unionByName(feats).unionByName(rain).unionByName(extremes).unionByName(gaps)


def _write_results(tables: dict) -> tuple[DataFrame, DataFrame]:
    """Cut the samples of the prepared tables and sum up the run; both stored: (samples, report)."""
    out, features = tables["folder"], tables["features"]
    spark = features.sparkSession
    samples = store_samples(features, out)
    return samples, stored.stage(spark, f"{out}/report", lambda: report(
        features, samples, len(stages.feature_channels(features)), tables["imputed"]))


def compat_preparation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation as the original scripts do it, their quirks kept: the samples. Every stage, the feature
    table and the report are stored too."""
    return _write_results(prepared_tables(spark, data_dir, "compat_preparation_run", compat=True))[0]


def prepare_csv(spark: SparkSession, path: str, compat: bool = False) -> DataFrame:
    """Prepare a single series from a headed CSV file or folder with a column `date` and one row per day: its training
    samples (label_date, sequence, label). No schema is needed, and every stage is stored as in a full run."""
    series = csv_io.infer_csv(spark, path).withColumn("station_id", F.lit(0).cast("long"))
    return _write_results(prepare(series, run_folder(spark, "prepare_csv"), compat))[0].drop("station_id")


def full_preparation_run(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Load and profile, treat outliers, impute, engineer features, cut sequences; store every stage, the
    samples and the report, and return the stored report.

    A run that is given a name can be started again after a stop, and goes on behind the last stage that it completed.
    A name stands for one input: choose a new one when the raw files have changed."""
    tables = prepared_tables(spark, data_dir, "full_preparation_run", run=run)
    out, loaded = tables["folder"], tables["loaded"]
    stored.stage(spark, f"{out}/cleaned", lambda: stages.treat_outliers(by_station(loaded)))
    stored.stage(spark, f"{out}/remaining_gaps", lambda: impute.remaining_gaps(tables["imputed"], stages.measure_columns(loaded)))
    return _write_results(tables)[1]


def processing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of a full preparation run."""
    return full_preparation_run(spark, data_dir)
