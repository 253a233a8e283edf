"""Edge cases of the operators on small hand-built series, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from pluvio.functions.dates import parse_daily_day, parse_report_time
from pluvio.operators import features as feat
from pluvio.operators import impute, ingest, long_series, outliers, profile, scaling, sequences, series
from pluvio.plans import stages

D0 = dt.date(2019, 3, 1)


def _series(spark, values, col="prcp", station=1, start=D0, step=1):
    rows = [(station, start + dt.timedelta(days=i * step), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"station_id long, date date, {col} double")


def _col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_streaks_repeat_on_null_and_negative(spark):
    df = outliers.rain_streaks(_series(spark, [1, 2, None, 3, 0, 0, -1, 0, 5]))
    assert _col(df, "continuous_rain_days") == [1, 2, 2, 3, 0, 0, 0, 0, 1]
    assert _col(df, "continuous_dry_days") == [0, 0, 0, 0, 1, 2, 2, 3, 0]


def test_streaks_are_per_station(spark):
    a = _series(spark, [1, 1, 0], station=1)
    b = _series(spark, [0, 2, 2], station=2)
    out = outliers.rain_streaks(a.unionByName(b))
    assert _col(out.filter("station_id = 2"), "continuous_rain_days") == [0, 1, 2]


def test_monthly_fence_flags_only_above(spark):
    # One month: quartiles 0 and 3, fence 12; only 13 is extreme; null is never extreme.
    df = outliers.monthly_extreme_flag(outliers.clamp_negative_rain(
        _series(spark, [-1, 0, 0, 0, 1, 2, 3, 12, 13, None])))
    assert set(_col(df, "fence")) == {12.0}
    assert _col(df, "is_extreme_rainfall") == [False] * 8 + [True, False]


def test_iqr_fences_and_centred_median(spark):
    df = _series(spark, [1, 2, 100, None, 4, 5], col="T")
    flags = outliers.iqr_outlier_flag(df, ["T"]).collect()
    assert [(r["value"], r["lower"], r["upper"]) for r in flags] == [(100.0, -2.5, 9.5)]
    repaired = outliers.median_repair(df, ["T"])
    assert _col(repaired, "T") == [1.0, 2.0, 3.0, None, 4.0, 5.0]


def test_centred_median_matches_brute_force(spark):
    # Two stations with gaps, even-sized windows and short ends, against a plain Python median of each window.
    values = {1: [5, None, 1, 8, 2, None, None, 7, 3], 2: [None, 4, 9]}
    df = _series(spark, values[1], col="T").unionByName(_series(spark, values[2], col="T", station=2))
    out = outliers.with_centred_medians(df, ["T"], ["station_id"], "date")
    got = [r["_med_T"] for r in out.orderBy("station_id", "date").collect()]

    def median(xs):
        xs = sorted(x for x in xs if x is not None)
        if not xs:
            return None
        mid = len(xs) // 2
        return float(xs[mid]) if len(xs) % 2 else (xs[mid - 1] + xs[mid]) / 2

    expected = [median(vs[max(0, i - 2):i + 3]) for st in (1, 2) for vs in [values[st]] for i in range(len(vs))]
    assert got == expected


def test_quantile_bucket(spark):
    df = outliers.monthly_quantile_bucket(_series(spark, [0, 0, 0, 1, 2, 10, None]))
    assert _col(df, "rainfall_percentile") == [0, 0, 0, 19, 39, 59, None]
    flat = outliers.monthly_quantile_bucket(_series(spark, [0, 0, 0]))
    assert _col(flat, "rainfall_percentile") == [None, None, None]


def test_rolling_guards_and_trend(spark):
    df = _series(spark, [1, 2, 3, 4, 5, 6, None, 8], col="T")
    out = df.select("date", *[c.alias(n) for n, c in feat.rolling_columns(["T"], (3,)).items()])
    assert _col(out, "T_rolling_mean_3") == [None, None, 2, 3, 4, 5, None, None]
    assert [x for x in _col(out, "T_rolling_std_3") if x is not None] == [1.0] * 4
    assert _col(out, "T_trend_3") == [None] * 5 + [1.5, None, None]


def test_long_frames_are_put_together_from_short_ones(spark):
    # Made-up values with a gap; every result is compared with the plain statistics of its frame.
    values = [float(i * i % 23) if i != 31 else None for i in range(70)]
    df = feat.with_rolling(_series(spark, values, col="T"), ["T"])
    frames = lambda n: [values[i + 1 - n:i + 1] if i + 1 >= n and None not in values[i + 1 - n:i + 1] else None
                        for i in range(len(values))]
    for n in (3, 7, 14):
        means, longer = ([x and statistics.fmean(x) for x in frames(m)] for m in (n, 2 * n))
        assert _col(df, f"T_rolling_mean_{n}") == pytest.approx(means)
        assert _col(df, f"T_rolling_std_{n}") == pytest.approx([x and statistics.stdev(x) for x in frames(n)])
        assert _col(df, f"T_trend_{n}") == pytest.approx([None if b is None else a - b for a, b in zip(means, longer)])
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -6" in plan and "RowFrame, -13, c" not in plan and "RowFrame, -27" not in plan  # frames of 14 and 28 rows are not gone through


def test_rows_not_days(spark):
    # Missing days do not break a row frame: three rows a week apart still make a 3-row mean.
    df = _series(spark, [3, 6, 9], col="T", step=7)
    out = df.select("date", feat.rolling_columns(["T"], (3,))["T_rolling_mean_3"].alias("m"))
    assert _col(out, "m") == [None, None, 6.0]


def test_training_sequences_small(spark):
    df = _series(spark, [10, 20, 30, 40, 50])
    out = sequences.training_sequences(df, ["prcp"], length=3).orderBy("label_date").collect()
    assert [[v[0] for v in r["sequence"]] for r in out] == [[10, 20, 30], [20, 30, 40]]
    assert [r["label"] for r in out] == [40.0, 50.0]


def test_sequence_channels_order():
    cols = ["station_id", "date", "T", "U", "prcp", "T_rolling_mean_3", "T_trend_3", "prcp_historical_mean_3",
            "pressure_trend"]
    assert sequences.sequence_channels(cols) == ["T", "U", "prcp", "T_rolling_mean_3", "T_trend_3", "pressure_trend"]


def test_same_day_history_leap_year(spark):
    rows = [(1, dt.date(2019, 3, 1), 2.0), (1, dt.date(2019, 3, 2), 4.0), (1, dt.date(2020, 3, 1), 8.0)]
    df = spark.createDataFrame(rows, "station_id long, date date, prcp double")
    out = feat.with_same_day_history(df, windows=(3,))
    # 2020-03-01 is day 61 like 2019-03-02, so they share a group.
    assert _col(out, "prcp_historical_mean_3") == [2.0, 4.0, 6.0]


def test_sparse_columns_strictly_above(spark):
    rows = [(i, None if i < 4 else 1.0, None if i < 5 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    assert profile.columns_to_drop(df, ["a", "b"], 0.4) == ["b"]


def test_merge_multiplies_duplicates_and_drops_junk(spark):
    # Station file: d1, d1, d2, junk; daily file: d1, d1, d3 -> 4 rows, all d1.
    reports = spark.createDataFrame(
        [(1, "01.01.2020 00:00", 1.0), (1, "2020-01-01", 2.0), (1, "02.01.2020 00:00", 3.0), (1, "n/a", 4.0)],
        "station_id long, date string, T double")
    for c in ["Po", "P", "U", "ff10", "Td", "Ff", "VV", "tR"]:
        reports = reports.withColumn(c, F.lit(None).cast("double"))
    for c in ["DD", "N", "RRR", "source"]:
        reports = reports.withColumn(c, F.lit(None).cast("string"))
    reports = reports.withColumn("received_at", F.current_timestamp())
    daily = spark.createDataFrame([(1, "2020-01-01", 0.5), (1, "2020/01/01", 0.7), (1, "2020-01-03", 0.9)],
                                  "station_id long, time string, prcp double")
    for c in ["tavg", "tmin", "tmax", "snow", "wdir", "wspd", "wpgt", "pres", "tsun"]:
        daily = daily.withColumn(c, F.lit(None).cast("double"))
    daily = daily.withColumn("fetched_at", F.current_timestamp())
    merged = series.merge_sources(reports, daily).collect()
    assert len(merged) == 4 and {r["date"] for r in merged} == {dt.datetime(2020, 1, 1)}


def test_day_and_time_parsing(spark):
    texts = [" 2020-02-29 ", "2019-02-29", "2020/01/02", "2020-01-02 00:00:00", "2020-1-2", "2020-01-02 01:00:00",
             None, "n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_daily_day(F.col("t"))).collect()]
    assert got == [dt.date(2020, 2, 29), None, dt.date(2020, 1, 2), dt.date(2020, 1, 2), None, None, None, None]
    times = ["31.02.2019 03:00", "24.12.2018 25:00", "24.12.2018 23:59", "2018-12-24 23:59:60", "2018-12-24",
             "\t01.01.2000 00:00\n"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(parse_report_time(F.col("t"))).collect()]
    assert got == [None, None, dt.datetime(2018, 12, 24, 23, 59), None, dt.datetime(2018, 12, 24),
                   dt.datetime(2000, 1, 1)]


def test_latest_version_ties(spark):
    # Made-up revisions of one station-day: the latest fetch wins, then the greater rain, null lowest.
    t1, t2 = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3)
    rows = [(1, dt.date(2020, 1, 1), t1, 9.0), (1, dt.date(2020, 1, 1), t2, None), (1, dt.date(2020, 1, 1), t2, 1.0),
            (1, dt.date(2020, 1, 1), t2, 1.0)]
    df = spark.createDataFrame(rows, "station_id long, date date, fetched_at timestamp, prcp double")
    out = ingest.latest_versions(df, ["station_id", "date"], ["fetched_at", "prcp"], ["fetched_at", "prcp"]).collect()
    assert [(r["prcp"], r["versions"]) for r in out] == [(1.0, 4)]


def test_labels_and_index(spark):
    from pluvio.functions.weather import positive_sign, rain_intensity, temp_humidity_index
    df = spark.createDataFrame([(v,) for v in [0.0, 0.1, 10.0, 25.0, 50.0, 50.1, None]], "x double")
    assert [r[0] for r in df.select(rain_intensity(F.col("x"))).collect()] == [
        "none", "light", "light", "moderate", "heavy", "storm", None]
    one = spark.createDataFrame([(30.0, 80.0)], "T double, U double")
    assert one.select(temp_humidity_index(F.col("T"), F.col("U"))).first()[0] == pytest.approx(82.88)
    pairs = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (None, None)], "a double, b double")
    assert [r[0] for r in pairs.select(positive_sign(F.col("a")) + positive_sign(F.col("b"))).collect()] == [
        2, 0, -2, -2]
    months = spark.createDataFrame([(dt.date(2020, m, 1),) for m in (3, 4, 9, 12)], "date date")
    assert [r["season"] for r in feat.with_calendar(months).collect()] == ["winter", "spring", "summer", "autumn"]


def test_minmax_constant_and_null(spark):
    a = _series(spark, [2, 4, None, 6], col="T", station=1)
    b = _series(spark, [7, 7], col="T", station=2)
    df = a.unionByName(b)
    scaled, stats = scaling.minmax_scale(df, ["T"])
    assert _col(scaled.filter("station_id = 1"), "T") == [0.0, 0.5, None, 1.0]
    assert _col(scaled.filter("station_id = 2"), "T") == [0.0, 0.0]
    back = scaling.invert_minmax(scaled, stats, ["T"])
    assert _col(back.filter("station_id = 1"), "T") == [2.0, 4.0, None, 6.0]


def test_correlation_of_constant_is_null(spark):
    rows = [(1, D0 + dt.timedelta(days=i), 2.0, float(i + 1)) for i in range(3)]
    df = spark.createDataFrame(rows, "station_id long, date date, T double, prcp double")
    assert feat.target_correlation(df, ["T"]).first()["correlation"] is None
    weighted = feat.with_correlation_weights(df, ["T"])
    assert _col(weighted, "T_weighted") == [0.0, 0.0, 0.0]


def test_donor_fill_single_donor(spark):
    rows = [(1, D0, 1.0, 10.0), (1, D0 + dt.timedelta(days=1), None, 99.0), (1, D0 + dt.timedelta(days=2), 5.0, None)]
    df = spark.createDataFrame(rows, "station_id long, date date, a double, b double")
    out = impute.donor_fill(df, ["a", "b"]).orderBy("date").collect()
    assert [(r["a"], r["b"]) for r in out] == [(1.0, 10.0), (1.0, 99.0), (5.0, 10.0)]


def test_donor_fill_without_donors_keeps_gaps(spark):
    rows = [(1, D0, None, 1.0), (1, D0 + dt.timedelta(days=1), 2.0, None)]
    df = spark.createDataFrame(rows, "station_id long, date date, a double, b double")
    out = impute.donor_fill(df, ["a", "b"])
    assert out.filter("a is null or b is null").count() == 2
    gaps = impute.remaining_gaps(out, ["a", "b"]).first()
    assert (gaps["incomplete_rows"], gaps["missing_cells"]) == (2, 2)


def test_donor_choice_ignores_partitioning(spark):
    rows = [(s, D0 + dt.timedelta(days=i), None if i % 3 == 0 else float(i), float(i)) for s in (1, 2)
            for i in range(30)]
    df = spark.createDataFrame(rows, "station_id long, date date, a double, b double")
    one = impute.donor_fill(df.repartition(1), ["a", "b"], seed=7)
    many = impute.donor_fill(df.repartition(5), ["a", "b"], seed=7)
    key = ["station_id", "date"]
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.join(many, key).count() == 60


def test_treat_outliers_always_has_flag_columns(spark):
    df = _series(spark, [0, 0, 1, 0])
    df = df.withColumn("T", F.lit(1.0))
    out = stages.treat_outliers(df)
    for c in stages.DERIVED_RAIN:
        assert c in out.columns
    assert "key_0" not in out.columns and out.count() == 4


def test_sequence_count_matches_rows(spark):
    n, length = 40, 14
    df = _series(spark, list(range(n)))
    assert sequences.training_sequences(df, ["prcp"], length=length).count() == n - length
    assert math.isclose(sequences.training_sequences(df, ["prcp"], length=length)
                        .orderBy("label_date").first()["label"], float(length))


def test_salted_station_check_matches_broadcast(spark, odd_dir):
    # Forcing the large-station-list path (no broadcast) must tag every row exactly as the broadcast path does.
    from pluvio.sources import tables
    daily, stations = tables.daily_records(spark, odd_dir), tables.stations(spark, odd_dir)
    reports = tables.station_reports(spark, odd_dir)
    for parsed, text, col in ((ingest.parse_daily(daily), "time", "date"),
                              (ingest.parse_reports(reports), "date", "obs_time")):
        wide = ingest.tag_rejections(parsed, stations, text, col)
        salted = ingest.tag_rejections(parsed, stations, text, col, broadcast_limit=0)
        assert wide.count() == salted.count() == parsed.count()
        assert wide.exceptAll(salted).count() == 0 and salted.exceptAll(wide).count() == 0


@pytest.mark.parametrize("block_rows", [28, 41, 1000])
def test_blocks_of_a_long_series_do_not_show(spark, block_rows):
    # Made-up reports every nine hours: long wet and dry spells that cross blocks, negative and missing values.
    rain = [[0.0, 1.0, None, -1.0, 2.0][(i * i // 37) % 5] if i % 90 < 60 else float(i % 180 >= 90) for i in range(400)]
    rows = [(s, dt.datetime(2001, 1, 1) + dt.timedelta(hours=9 * i), float(i * i % 31), r)
            for s in (1, 2) for i, r in enumerate(rain[s:])]
    df = spark.createDataFrame(rows, "station_id long, date timestamp_ntz, T double, rain double")
    whole = outliers.rain_streaks(df, "rain").select(
        "station_id", "date", "rain", *[c.alias(n) for n, c in feat.rolling_columns(["T", "rain"]).items()],
        F.col("continuous_rain_days").cast("long").alias("wet_streak"),
        F.col("continuous_dry_days").cast("long").alias("dry_streak"))
    got = long_series.windows_and_streaks(df, ["T", "rain"], "rain", block_rows=block_rows)
    assert got.columns == whole.columns and got.count() == len(rows)
    assert got.exceptAll(whole).count() == 0
