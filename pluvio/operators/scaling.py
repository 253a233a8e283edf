"""Per-station min-max scaling with stored statistics.

`fit_minmax` returns a small statistics table (one row per station, `lo_f` and `hi_f` per feature) that can be
stored and applied to other data, e.g. fitted on a training period and applied to every row. Applying is a join
on the station key: the series side is already partitioned by station and the statistics are aggregated by
station, so the join adds no shuffle of the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio import config


def _keys(keys: list[str] | None) -> list[str]:
    return list(config.KEYS if keys is None else keys)


def fit_minmax(df: DataFrame, features: list[str], keys: list[str] | None = None,
               period: tuple | None = None) -> DataFrame:
    """Per station: minimum and maximum of each feature's non-null values, optionally only on rows whose date
    lies in `period` = (first, last), both inclusive."""
    keys = _keys(keys)
    src = df
    if period is not None:
        a, b = period
        src = df.filter(F.col(config.ORDER).between(F.lit(a).cast("date"), F.lit(b).cast("date")))
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f)).alias(f"lo_{f}"), F.max(F.col(f)).alias(f"hi_{f}")]
    return src.groupBy(*keys).agg(*aggs)


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    rng = hi - lo
    return F.when(x.isNull() | lo.isNull(), F.lit(None).cast("double")).when(rng == 0, F.lit(0.0)).otherwise(
        (x - lo) / rng)


def _unscaled(z: Column, lo: Column, hi: Column) -> Column:
    rng = hi - lo
    return F.when(z.isNull() | lo.isNull(), F.lit(None).cast("double")).when(rng == 0, lo).otherwise(z * rng + lo)


def _with_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        raise ValueError("scaling statistics are keyed by series; give at least one key column")
    return df.join(stats, keys, "left")


def apply_minmax(df: DataFrame, stats: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """(x - lo) / (hi - lo) in place; 0 when hi = lo; null when x is null or the station has no statistics."""
    keys = _keys(keys)
    joined = _with_stats(df, stats, keys)
    out = joined.withColumns({f: _scaled(F.col(f), F.col(f"lo_{f}"), F.col(f"hi_{f}")) for f in features})
    return out.select(*df.columns)


def invert_minmax(df: DataFrame, stats: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """z * (hi - lo) + lo in place; lo when hi = lo; null stays null."""
    keys = _keys(keys)
    joined = _with_stats(df, stats, keys)
    out = joined.withColumns({f: _unscaled(F.col(f), F.col(f"lo_{f}"), F.col(f"hi_{f}")) for f in features})
    return out.select(*df.columns)


def minmax_scale(df: DataFrame, features: list[str], keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit on the whole input and scale it: (scaled, stats)."""
    stats = fit_minmax(df, features, keys)
    return apply_minmax(df, stats, features, keys), stats
