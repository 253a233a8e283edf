"""Runs that go on where they stopped, and reads that open only what is asked for."""

from __future__ import annotations

import datetime as dt

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from pluvio.jobs import features, stages
from pluvio.plans import stages as plans
from pluvio.session import run_folder
from tests.compare import assert_same_rows


def test_a_stopped_run_goes_on(spark, sf_small, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    expected = stages.full_preparation_run(spark, sf_small).toPandas()
    with monkeypatch.context() as m:
        m.setattr(plans, "engineer_features", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            stages.full_preparation_run(spark, sf_small, run="stopped_run")
    monkeypatch.setattr(plans, "load", stop)
    monkeypatch.setattr(plans, "imputed_stage", stop)  # both are complete, so neither is called again
    assert_same_rows(stages.full_preparation_run(spark, sf_small, run="stopped_run"), expected)
    values = {(r.section, r.metric): r.value for r in expected.itertuples()}
    assert values["shape", "sequence_length"] == 14 and values["shape", "feature_rows"] > values["shape", "sequence_samples"] > 0
    assert values["rain_summary", "min"] <= values["rain_summary", "q50"] <= values["rain_summary", "max"]


def test_samples_are_stored_as_plain_values(spark):
    rows = spark.range(40).select(F.lit(1).alias("station_id"), F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("date"),
                                  F.rand(1).alias("prcp"), F.rand(2).alias("prcp_trend_3"))
    out = run_folder(spark, "samples_test")
    assert features.store_samples(rows, out).count() == 26
    files = list(pyarrow.dataset.dataset(f"{out}/samples".removeprefix("file:"), format="parquet").get_fragments())
    groups = [file.metadata.row_group(i) for file in files for i in range(file.metadata.num_row_groups)]
    assert not any("DICTIONARY" in e for g in groups for i in range(g.num_columns) for e in g.column(i).encodings)
