"""Properties of the jobs whose output is open (imputers, approximations, sequences, round trips)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pluvio import config
from pluvio.jobs import features, imputation, outliers, profile
from pluvio.operators import impute, mixture, scaling, sequences, upsert
from pluvio.operators import outliers as outlier_ops
from pluvio.operators.series import by_station
from pluvio.plans import stages
from pluvio.session import run_folder
from pluvio.sources import csv as csv_io
from pluvio.sources import stored
from tests.compare import assert_same_rows, duckdb_rows
from pluvio.jobs.reference_sql import CLEAN_DAILY_RECORDS, MONTHLY_EXTREME_FLAG

KEY = ["station_id", "date"]


@pytest.fixture(scope="module")
def loaded(spark, sf_small):
    from pluvio.jobs import inputs
    series = inputs.station_day_series(spark, sf_small, partitioned=False).cache()
    table, dropped = stages.load(series)
    return by_station(outlier_ops.clamp_negative_rain(table)).cache(), stages.measure_columns(table), dropped


def test_loader_drops_the_sparse_columns(loaded):
    _, measures, dropped = loaded
    assert set(dropped) == {"ff10", "snow", "tsun"}
    assert "wpgt" in measures and "wdir" in measures


def test_generative_fill_properties(spark, loaded):
    df, measures, _ = loaded
    model, stats = mixture.fit_row_model(df, measures, k=3, seed=1)
    filled = mixture.generative_fill(df, measures, model, stats, seed=1).cache()
    assert filled.count() == df.count()
    joined = df.alias("a").join(filled.alias("b"), KEY)
    for c in measures:
        changed = joined.filter(F.col(f"a.{c}").isNotNull() & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count()
        assert changed == 0, c
    assert filled.filter(F.greatest(*[F.col(c).isNull() for c in measures])).count() == 0
    # Every fill lies inside its station's observed range (or all stations' range).
    rng = scaling.fit_minmax(df, measures)
    glob = df.agg(*[F.min(c).alias(f"g_lo_{c}") for c in measures], *[F.max(c).alias(f"g_hi_{c}") for c in measures]).first()
    chk = joined.join(rng, "station_id")
    for c in measures:
        lo = F.coalesce(F.col(f"lo_{c}"), F.lit(glob[f"g_lo_{c}"]))
        hi = F.coalesce(F.col(f"hi_{c}"), F.lit(glob[f"g_hi_{c}"]))
        fills = chk.filter(F.col(f"a.{c}").isNull())
        assert fills.filter((F.col(f"b.{c}") < lo - 1e-9) | (F.col(f"b.{c}") > hi + 1e-9)).count() == 0, c
        donors = df.filter(~F.greatest(*[F.col(x).isNull() for x in measures]))
        d = donors.agg(F.avg(c).alias("m"), F.min(c).alias("lo"), F.max(c).alias("hi")).first()
        f = fills.agg(F.avg(f"b.{c}").alias("m")).first()["m"]
        if f is not None and d["hi"] is not None and d["hi"] > d["lo"]:
            assert abs(f - d["m"]) <= 0.1 * (d["hi"] - d["lo"]), c
    again = mixture.generative_fill(df.repartition(3), measures, model, stats, seed=1)
    assert sorted(again.collect()) == sorted(filled.collect())


def test_donor_fill_properties(spark, loaded):
    df, measures, _ = loaded
    filled = impute.donor_fill(df, measures, seed=3).cache()
    assert filled.count() == df.count()
    joined = df.alias("a").join(filled.alias("b"), KEY)
    for c in measures:
        assert joined.filter(F.col(f"a.{c}").isNotNull() & (F.col(f"a.{c}") != F.col(f"b.{c}"))).count() == 0
    # Every filled row equals, on its filled cells, one complete row of its station.
    complete = df.filter(~F.greatest(*[F.col(c).isNull() for c in measures]))
    stations_with_donors = complete.select("station_id").distinct()
    left = filled.join(stations_with_donors, "station_id", "left_semi")
    assert left.filter(F.greatest(*[F.col(c).isNull() for c in measures])).count() == 0


def test_donor_fill_takes_all_gaps_from_one_row(spark):
    # Made-up rows: each complete row carries its own number in every column.
    rows = [(1, dt.date(2001, 1, 1) + dt.timedelta(days=i), None if i % 3 == 0 else float(i), None if i % 3 == 0 else
             float(i), float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "station_id long, date date, T double, U double, P double")
    filled = [r for r in impute.donor_fill(df, ["T", "U", "P"], seed=2).collect() if r["P"] % 3 == 0]
    assert len(filled) == 20 and all(r["T"] == r["U"] and r["T"] % 3 for r in filled)
    assert len({r["T"] for r in filled}) > 5


def test_no_complete_row_leaves_gaps(spark):
    df = spark.createDataFrame([(1, dt.date(2001, 1, 1), 1.0, None), (1, dt.date(2001, 1, 2), None, 2.0)],
                               "station_id long, date date, T double, prcp double")
    model, stats = mixture.fit_row_model(df, ["T", "prcp"])
    assert model is None
    assert sorted(mixture.generative_fill(df, ["T", "prcp"], model, stats).collect()) == sorted(df.collect())


def test_feature_table_shape(spark):
    # One made-up complete series of N rows gives N - 27 feature rows and N - 41 samples of 41 channels.
    n = 120
    rows = []
    for i in range(n):
        d = dt.date(2001, 1, 1) + dt.timedelta(days=i)
        rows.append((1, d, 20.0 + (i % 7), 60.0 + (i % 11), 1000.0 + (i % 5), float((i * 7) % 13)))
    df = spark.createDataFrame(rows, "station_id long, date date, T double, U double, P double, prcp double")
    imputed = stages.treat_outliers(df)
    feats, _ = stages.engineer_features(imputed)
    assert feats.count() == n - 27
    chans = sequences.sequence_channels(feats.columns)
    assert len(chans) == 41 and chans[-1] == "pressure_trend"
    samples = sequences.training_sequences(feats, chans)
    assert samples.count() == n - 41
    first = samples.orderBy("label_date").first()
    assert len(first["sequence"]) == config.SEQUENCE_LENGTH and len(first["sequence"][0]) == 41


def test_training_sequences_brute_force(spark):
    rows = [(s, dt.date(2010, 1, 1) + dt.timedelta(days=2 * i), float(s * 100 + i), float(i % 3))
            for s in (1, 2) for i in range(25)]
    df = spark.createDataFrame(rows, "station_id long, date date, T double, prcp double")
    got = {(r["station_id"], r["label_date"]): ([list(v) for v in r["sequence"]], r["label"])
           for r in sequences.training_sequences(df, ["T", "prcp"], length=5).collect()}
    pdf = pd.DataFrame(rows, columns=["station_id", "date", "T", "prcp"]).sort_values(["station_id", "date"])
    expected = {}
    for s, g in pdf.groupby("station_id"):
        vals = g[["T", "prcp"]].values.tolist()
        for i in range(5, len(g)):
            expected[(s, g["date"].iloc[i])] = (vals[i - 5:i], g["prcp"].iloc[i])
    assert got == expected


def test_csv_round_trip_keeps_text(spark):
    # Made-up text cells with separators, quotes, spaces, line breaks, empty strings and missing-value tokens.
    texts = ["a,b", ' "quoted" ', "line\nbreak", "", None, "NA", "  lead", "trail  ", "x\\y"]
    rows = [(i, t, float(i) / 3 if i % 2 else None, dt.datetime(2020, 1, 1, 0, 0, i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, txt string, v double, ts timestamp_ntz")
    path = csv_io.write_csv(df, f"{run_folder(spark, 'csv_test')}/out")
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    scanned = {r["id"]: r["txt"] for r in csv_io.scan_csv(spark, path, df.schema).collect()}
    assert scanned[3] is None and scanned[4] is None and scanned[5] is None and scanned[0] == "a,b"


def test_csv_scan_fails_on_bad_cell(spark):
    df = spark.createDataFrame([(1, "x"), (2, "3.5")], "id long, v string")
    path = csv_io.write_csv(df, f"{run_folder(spark, 'csv_bad')}/out")
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("v", DoubleType())])
    with pytest.raises(Exception, match="does not fit"):
        csv_io.scan_csv(spark, path, schema).collect()


def test_numbers_with_a_letter_are_text(spark, tmp_path):
    # A made-up file with days in several forms.
    (tmp_path / "own.csv").write_text("date,a,b,c\n2001-01-01,12d,1,-1.5e3\n2001/01/02,7f,NA,.5\n2001-01-03 00:00:00,3,2.,inf\n")
    for multi_line in (True, False):
        got = csv_io.infer_csv(spark, str(tmp_path / "own.csv"), multi_line=multi_line)
        assert [tuple(r) for r in got.orderBy("date").collect()] == [
            (dt.date(2001, 1, 1), "12d", 1.0, -1500.0), (dt.date(2001, 1, 2), "7f", None, 0.5),
            (dt.date(2001, 1, 3), "3", 2.0, float("inf"))]
    with pytest.raises(Exception, match="does not fit"):
        csv_io.scan_csv(spark, str(tmp_path / "own.csv"), spark.createDataFrame(
            [], "date string, a double, b double, c double").schema).collect()


def test_upsert_order_and_replay_do_not_matter(spark, sf_small):
    from pluvio.jobs import inputs
    _, daily, stations = inputs.raw(spark, sf_small)
    from pluvio.operators import ingest as ingest_ops
    usable = ingest_ops.tagged_daily(daily, stations).filter("reason is null").drop("reason")
    a, b, c = usable.randomSplit([0.3, 0.3, 0.4], seed=5)
    out = run_folder(spark, "upsert_test")
    cols = config.DAILY_COLUMNS
    for i, part in enumerate((c, a, b, a)):
        upsert.merge_latest(part, f"{out}/t", i, KEY, ingest_ops.DAILY_ORDER, cols)
    got = upsert.read_latest(spark, f"{out}/t", KEY, ingest_ops.DAILY_ORDER, cols)
    assert_same_rows(got, duckdb_rows(sf_small, CLEAN_DAILY_RECORDS).drop(columns=["versions"]))


def test_a_merge_that_stops_halfway_loses_no_key(spark):
    rows = spark.range(0, 400, 1, 4).selectExpr("id AS station_id", "1 AS day", "id * 10 AS value", "2 AS seen")
    out = f"{run_folder(spark, 'stopped_merge')}/t"
    args = (["station_id", "day"], ["seen"], ["value", "seen"])
    upsert.merge_latest(rows.filter("station_id < 300"), out, 0, *args)
    stops = rows.withColumn("value", F.when(F.col("station_id") == 399, F.raise_error(F.lit("stopped"))).otherwise(1))
    with pytest.raises(Exception, match="stopped"):
        upsert.merge_latest(stops, out, 1, *args)
    assert upsert.read_latest(spark, out, *args).count() == 300
    upsert.merge_latest(rows.filter("station_id >= 290"), out, 1, *args)
    assert {(r.station_id, r.value) for r in upsert.read_latest(spark, out, *args).collect()} == {
        (i, 10 * i) for i in range(400)}
    # What a batch writes doesn't grow with the table.
    assert spark.read.parquet(out).filter("batch_id = 1").count() == 110


def test_a_constant_column_has_no_correlation(spark):
    from pluvio.operators.features import target_correlation
    rows = spark.range(0, 997, 1, 7).selectExpr("1 AS station_id", "1013.7D AS pres", "rand(3) AS prcp")
    assert target_correlation(rows, ["pres"], "prcp", ["station_id"]).first()["correlation"] is None


def test_reading_a_table_keeps_the_overwrite_mode(spark, sf_small):
    from pluvio.sources import tables
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    tables.stations(spark, sf_small)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_minmax_inverse_law(spark, sf_small):
    back = features.minmax_inverse(spark, sf_small)
    from pluvio.jobs import inputs
    orig = inputs.station_day_series(spark, sf_small, partitioned=False).select(*KEY, *config.KEY_FEATURES)
    j = back.alias("b").join(orig.alias("o"), KEY)
    for c in config.KEY_FEATURES:
        assert j.filter(F.abs(F.col(f"b.{c}") - F.col(f"o.{c}")) > 1e-6).count() == 0
        assert j.filter(F.col(f"b.{c}").isNull() != F.col(f"o.{c}").isNull()).count() == 0


def test_stage_snapshots_and_imputed_stage(spark, sf_small):
    from pluvio.jobs import stages as stage_jobs
    snaps = {r["stage"]: (r["rows"], r["columns"]) for r in stage_jobs.stage_snapshots(spark, sf_small).collect()}
    assert snaps["loaded"][0] == snaps["cleaned"][0] == snaps["imputed"][0]
    imputed = imputation.imputed_stage(spark, sf_small)
    assert imputed.filter(F.col("monthly_rain_std").isNull() | F.col("rainfall_percentile").isNull()).count() == 0
    assert imputed.filter(F.col("prcp") < 0).count() == 0


def test_monthly_flag_window_matches_sql(spark, sf_tiny):
    assert_same_rows(outliers.monthly_extreme_flag(spark, sf_tiny), duckdb_rows(sf_tiny, MONTHLY_EXTREME_FLAG))


def test_outlier_stage_shuffles_once(spark, sf_small):
    from pluvio.jobs import inputs
    s = stored.materialize(inputs.station_day_series(spark, sf_small, partitioned=False), run_folder(spark, "test"))
    plan = stages.treat_outliers(by_station(s))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") <= 4  # windows by month share a sort, and so do windows by date


def test_outlier_stage_by_hand(spark):
    # Made-up January days: one wild temperature, one very wet day, one negative and one missing rain value.
    rain = [0.0, 1.0, 0.0, 2.0, -1.0, 1.0, 100.0, None, 0.0, 1.0]
    temp = [10.0, 11.0, 12.0, 500.0, 11.0, 10.0, 12.0, 11.0, 10.0, 12.0]
    rows = [(1, dt.date(2001, 1, 1 + i), t, p) for i, (t, p) in enumerate(zip(temp, rain))]
    df = spark.createDataFrame(rows, "station_id long, date date, T double, prcp double")
    got = stages.treat_outliers(df).orderBy("date").collect()
    assert [r["T"] for r in got] == temp[:3] + [11.0] + temp[4:]
    assert [r["prcp"] for r in got] == [0.0, 1.0, 0.0, 2.0, 0.0, 1.0, 100.0, None, 0.0, 1.0]
    assert [r["is_extreme_rainfall"] for r in got] == [i == 6 for i in range(10)]
    assert [r["continuous_rain_days"] for r in got] == [0, 1, 0, 1, 0, 1, 2, 2, 0, 1]
    assert {r["monthly_rain_days"] for r in got} == {5}
    raw = stages.treat_outliers(df, compat=True).orderBy("date").collect()
    assert [r["prcp"] for r in raw] == rain and {r["key_0"] for r in raw} == {1}
    assert [r["continuous_rain_days"] for r in raw] == [0, 1, 0, 1, 1, 2, 3, 3, 0, 1]


def test_compat_run_samples(spark, sf_small):
    from pluvio.jobs.stages import compat_preparation_run
    samples = compat_preparation_run(spark, sf_small).orderBy("station_id", "label_date").collect()
    assert samples and {len(r["sequence"]) for r in samples} == {14}
    for one, two in zip(samples, samples[1:]):
        if one["station_id"] == two["station_id"]:
            assert one["sequence"][1:] == two["sequence"][:-1]


def test_forecast_inputs_follow_the_last_sample(spark, sf_small):
    newest = {r["station_id"]: r for r in features.forecast_inputs(spark, sf_small).collect()}
    last = {}
    for r in features.training_sequences(spark, sf_small).orderBy("label_date").collect():
        last[r["station_id"]] = r
    assert newest and set(last) <= set(newest)
    for station, r in last.items():
        assert newest[station]["last_date"] == r["label_date"]
        assert newest[station]["sequence"][:-1] == r["sequence"][1:]
        assert newest[station]["prcp_min"] <= newest[station]["prcp_max"]


@pytest.mark.parametrize("compat", [False, True])
def test_own_csv_gives_samples(spark, tmp_path, compat):
    # A made-up file of one series: lines in any order, a gap, a text column and no station.
    from pluvio.jobs.stages import prepare_csv
    n = 90
    lines = [f"{dt.date(2001, 1, 1) + dt.timedelta(days=i)},{20 + i % 7},{60 + i % 11},"
             f"{'NA' if i == 5 else 1000 + i % 5},{i * 7 % 13},mast" for i in range(n)]
    (tmp_path / "own.csv").write_text("date,T,U,P,prcp,place\n" + "\n".join(lines[::-1]) + "\n")
    samples = prepare_csv(spark, str(tmp_path / "own.csv"), compat)
    assert samples.columns == ["label_date", "sequence", "label"] and samples.count() == n - 41
    assert len(samples.first()["sequence"][0]) == 41
