"""Quartiles from merged summaries, against the ranks of the values themselves. All days are made up."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pluvio.operators import quartiles


def test_quartiles_keep_their_ranks(spark):
    rng, days = random.Random(1), []
    for i in range(9000):
        rain = rng.choice([None, 0.0, 0.0, -1.0, float("nan"), round(rng.expovariate(0.2), 1)])
        days.append((1 + i % 2, dt.date(1985, 1, 1) + dt.timedelta(days=i // 2 * 3), rng.gauss(10, 8), rain, None))
    series = spark.createDataFrame(days, "station_id long, date date, T double, prcp double, snow double")
    got = quartiles.period_quartiles(quartiles.month_summaries(series, ["T", "prcp", "snow"]), 1991, 2015).collect()
    values = {}
    for s, d, t, p, _ in days:
        if 1991 <= d.year <= 2015:
            for month in (0, d.month):
                values.setdefault((s, month, "T"), []).append(t)
                if p is not None and p == p:
                    values.setdefault((s, month, "prcp"), []).append(max(p, 0.0))
    assert {(r.station_id, r.month, r.column_name): r.n for r in got} == {k: len(v) for k, v in values.items()}
    for r in got:
        known = sorted(values[r.station_id, r.month, r.column_name])
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high, wanted = bisect.bisect_left(known, q), bisect.bisect_right(known, q) - 1, p * (r.n - 1)
            assert low <= high and low - 1 - 0.01 * r.n <= wanted <= high + 1 + 0.01 * r.n


def test_no_days(spark):
    empty = spark.createDataFrame([], "station_id long, date date, T double")
    assert quartiles.period_quartiles(quartiles.month_summaries(empty, ["T"]), 1991, 2020).collect() == []
