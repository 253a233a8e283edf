"""What merges into stored tables cost: no rows held in memory, one sort per read. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio import config
from pluvio.session import run_folder
from pluvio.streaming import ingest


@pytest.fixture
def merged(spark):
    """The stored tables of two batches: merged(merge, text column, arrival time, payload)."""
    def make(merge, text: str, at: str, payload: list[str]) -> str:
        out = run_folder(spark, "merges_test")
        stations = spark.createDataFrame([(1,)], "station_id long")
        for i, days in enumerate((["2020-01-01", "2020-01-02", "bad"], ["2020-01-02", None])):
            rows = spark.createDataFrame([(1, d) for d in days], f"station_id long, {text} string").withColumns(
                {c: F.lit(float(i)) for c in payload if c != at} | {at: F.lit(dt.datetime(2020, 2, 1 + i))})
            merge(rows, stations, f"{out}/target", f"{out}/quarantine", i)
        assert spark.read.parquet(f"{out}/quarantine").count() == 2
        return f"{out}/target"
    return make


@pytest.fixture
def nothing_held(monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame
    monkeypatch.setattr(DataFrame, "persist", lambda self, *level: pytest.fail("rows of a batch are held in memory"))


def sorts(df) -> int:
    """Sorts of a plan that has not run yet."""
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_reports_merge_without_holding_the_batch(spark, merged, nothing_held):
    found = ingest.current_reports(spark, merged(ingest.merge_report_batch, "date", "received_at", config.REPORT_COLUMNS))
    assert sorts(found) == 1
    assert sorted((r.obs_time.day, r.T) for r in found.collect()) == [(1, 0.0), (2, 1.0)]


def test_days_merge_without_holding_the_batch(spark, merged, nothing_held):
    found = ingest.current_daily(spark, merged(ingest.merge_daily_batch, "time", "fetched_at", config.DAILY_COLUMNS))
    assert sorted((r.date.day, r.prcp) for r in found.collect()) == [(1, 0.0), (2, 1.0)]
