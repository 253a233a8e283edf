"""Tables kept current by streams, against the same rules applied to all days at once. All days are made up."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import threading

import pytest
from pyspark.sql import functions as F

from pluvio import config
from pluvio.operators import outliers, quartiles, upsert
from pluvio.session import run_folder
from pluvio.sources.stored import finished
from pluvio.streaming import derived
from pluvio.streaming import ingest as streams

START = dt.date(2020, 1, 1)
SCHEMA = "station_id long, time string, " + ", ".join(f"{c} double" for c in config.DAILY_MEASURES) + ", fetched_at timestamp"


def raw_days(spark, rows):
    """Raw daily rows from (station, day number, rain, hour of fetching)."""
    return spark.createDataFrame([(s, str(START + dt.timedelta(days=d)), *[x if c == "prcp" else 1.0 for c in config.DAILY_MEASURES],
                                   dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)) for s, d, x, h in rows], SCHEMA)


def random_batches(rng, batches=6):
    """Batches with new days, late days, revisions of earlier ones, repeats and an older version that comes late."""
    values = [None, 0.0, 0.0, 0.1, 0.3, 7.7, -1.0, float("nan"), 812.5]
    out = [[(s, d, rng.choice(values), 0) for s in (1, 2) for d in rng.sample(range(90), 45)]]
    for hour in range(1, batches):
        out.append([(rng.choice((1, 2)), rng.randrange(100), rng.choice(values), hour) for _ in range(12)])
        out[-1] += [out[hour - 1][0], (1, 50, 5.0, -1)]
    return out


def latest(batches):
    best = {}
    for s, d, x, h in (row for batch in batches for row in batch):
        rank = (h, x is not None, x != x, x or 0.0)  # a missing value is the lowest, NaN the greatest
        if (s, d) not in best or rank > best[s, d][0]:
            best[s, d] = (rank, x)
    return {key: x for key, (_, x) in best.items()}


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([(1,), (2,)], "station_id long")


def test_streaks_follow_every_change(spark, stations):
    batches = random_batches(random.Random(1))
    out = run_folder(spark, "streaks_test")
    handle = derived.streaks_handler(stations, f"{out}/daily", f"{out}/streaks", f"{out}/quarantine", merge_every=2)
    for i, rows in enumerate(batches):
        for _ in range(1 + i % 2):  # every other batch is run again, as after a stop
            handle(raw_days(spark, rows), i)
        days = spark.createDataFrame([(s, START + dt.timedelta(days=d), x) for (s, d), x in latest(batches[:i + 1]).items()],
                                     "station_id long, date date, prcp double")
        expected = outliers.rain_streaks(days).select("station_id", "date", *derived.STREAKS)
        assert sorted(map(str, derived.current_streaks(spark, f"{out}/streaks").collect())) == sorted(map(str, expected.collect()))


def test_small_files_are_merged_together(spark):
    out, sizes = run_folder(spark, "arrivals_test"), []
    rows = raw_days(spark, [(1, d, 1.0, 0) for d in range(60)])
    for i in range(2):
        rows.repartition(5).write.parquet(f"{out}/in/s{i}")
        stream = streams.arrival_stream(spark, f"{out}/in/s*", rows.schema)
        streams.run(stream, lambda batch, _: sizes.append(batch.count()), f"{out}/checkpoint")
    assert sizes == [60, 60]


def test_a_new_day_writes_few_rows(spark, stations):
    out = run_folder(spark, "streaks_test")
    handle = derived.streaks_handler(stations, f"{out}/daily", f"{out}/streaks", f"{out}/quarantine")
    handle(raw_days(spark, [(s, d, float(d % 2), 0) for s in (1, 2) for d in range(200)]), 0)
    handle(raw_days(spark, [(s, 200, 1.0, 1) for s in (1, 2)]), 1)
    handle(raw_days(spark, [(1, 50, 3.0, 2), (2, 50, 0.0, 2)]), 2)  # 0.0 was known already, but is a newer version
    written = spark.read.parquet(f"{out}/streaks").groupBy("batch_id").count().collect()
    assert dict(written) == {0: 400, 1: 2, 2: 4}


def test_monthly_sums_lose_replaced_values(spark, stations):
    batches = random_batches(random.Random(2))
    out = run_folder(spark, "monthly_test")
    handle = derived.monthly_stats_handler(stations, f"{out}/daily", f"{out}/sums", f"{out}/quarantine", merge_every=2)
    for i, rows in enumerate(batches):
        for _ in range(1 + i % 2):
            handle(raw_days(spark, rows), i)
        months = {}
        for (s, d), x in latest(batches[:i + 1]).items():
            months.setdefault((s, (START + dt.timedelta(days=d)).month), []).append(x)
        got = {(r.station_id, r.month): r for r in derived.current_monthly_stats(spark, f"{out}/sums").collect()}
        assert set(got) == set(months)
        for key, values in months.items():
            known = [max(x, 0.0) for x in values if x is not None and x == x]
            r = got[key]
            assert r.monthly_rain_days == sum(x > 0 for x in known)
            assert r.monthly_rain_mean == (pytest.approx(statistics.mean(known), abs=1e-6) if known else None)
            assert r.monthly_rain_std == (pytest.approx(statistics.stdev(known), abs=1e-6) if len(known) > 1 else None)


def test_changed_rain_needs_no_other_measurement(spark, stations):
    out = run_folder(spark, "rain_test")
    for i, rain in enumerate((1.0, 2.0)):
        streams.merge_daily_batch(raw_days(spark, [(1, 0, rain, i), (1, i + 1, rain, i)]), stations, f"{out}/daily",
                                  f"{out}/quarantine", i)
    changed = derived.changed_rain(spark, f"{out}/daily", 1)
    assert sorted((r.date, r.new.prcp, r.old and r.old.prcp) for r in changed.collect()) == [
        (START, 2.0, 1.0), (START + dt.timedelta(days=2), 2.0, None)]
    assert "tavg" not in changed._jdf.queryExecution().executedPlan().toString()


def test_independent_steps_run_at_the_same_time():
    met = threading.Barrier(3, timeout=20)  # lets nobody pass before all three are there
    derived.together(met.wait, met.wait, met.wait)
    with pytest.raises(ZeroDivisionError):
        derived.together(lambda: None, lambda: 1 / 0)


def test_joined_days_are_written_alone(spark, stations):
    schema = "station_id long, date string, " + ", ".join(f"{c} double" for c in config.REPORT_MEASURES) + \
        ", DD string, N string, RRR string, tR double, source string, received_at timestamp"
    report = lambda s, d, x, h: (s, f"{START + dt.timedelta(days=d)} 00:00:00", *[x] * len(config.REPORT_MEASURES), None, None,
                                 None, None, "synop", dt.datetime(2024, 1, 1, h))
    out = run_folder(spark, "joined_test")
    handle = derived.station_day_handler(stations, f"{out}/reports", f"{out}/daily", f"{out}/joined", f"{out}/quarantine",
                                         merge_every=2, summaries_target=f"{out}/summaries")
    batches = [([report(s, d, 1.0, 0) for s in (1, 2) for d in range(50)], [(s, d, 0.0, 0) for s in (1, 2) for d in range(40)]),
               ([report(1, 5, 2.0, 1)], [(2, 45, 3.0, 1)]), ([], [(1, 5, 4.0, 2), (1, 90, 4.0, 2)])]
    for i, (reports, days) in enumerate(batches):
        handle(streams.union_streams(spark.createDataFrame(reports, schema), raw_days(spark, days)
                                     if days else raw_days(spark, [(1, 0, 0.0, 0)]).limit(0)), i)
    assert dict(spark.read.parquet(f"{out}/joined").groupBy("batch_id").count().collect()) == {0: 80, 1: 2, 2: 1}
    got = {(r.station_id, (r.date - START).days): (r.T, r.prcp) for r in derived.current_series(spark, f"{out}/joined").collect()}
    summaries = quartiles.current_summaries(spark, f"{out}/summaries")
    n, *renewed = quartiles.period_quartiles(summaries, 2020, 2020).filter(
        "station_id = 1 and month = 1 and column_name = 'prcp'").select("n", "q25", "q75").first()
    assert n == 31 and renewed == [0.0, 0.0]
    assert spark.read.parquet(f"{out}/summaries").filter("batch_id = 2").select("station_id", "month").distinct().count() == 1
    assert len(got) == 81 and (got[1, 5], got[2, 45], got[2, 5]) == ((2.0, 4.0), (1.0, 3.0), (1.0, 0.0))


def test_a_stopped_copy_loses_nothing(spark):
    out, args = f"{run_folder(spark, 'compact_test')}/t", (["k"], ["v"], ["v"])
    for i in range(5):
        upsert.merge_latest(spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 0 + i).alias("v")), out, i, *args)
    expected = [(k, 4) for k in range(100)]
    current = lambda: sorted(tuple(r) for r in upsert.read_latest(spark, out, *args).collect())

    def stops(rows):
        return upsert.latest(rows, *args).withColumn("v", F.when(F.col("k") == 57, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))

    with pytest.raises(Exception, match="stopped"):
        upsert.compact(spark, out, 4, ["k"], stops)
    assert not finished(spark, f"{out}_merged/upto=*/*") and current() == expected
    upsert.compact(spark, out, 4, ["k"], lambda rows: upsert.latest(rows, *args))
    assert current() == expected
    upsert.merge_latest(spark.createDataFrame([(3, 9)], "k long, v long"), out, 5, *args)
    assert current() == sorted([*expected[:3], (3, 9), *expected[4:]])
    read = upsert.stored_rows(spark, out)
    assert read.count() == 101 and len({f for f in read.inputFiles() if "_merged" in f}) >= 1
