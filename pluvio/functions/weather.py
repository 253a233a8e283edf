"""Row-level weather expressions: rain clamping, intensity classes, comfort index and change signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio import config


def clamp_negative(x: Column) -> Column:
    """Negative values become 0; null stays null (unlike `greatest`, which would turn null into 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def reported_rain(text: Column) -> Column:
    """Millimetres of a report's rain text: a plain number, 0 for none or a trace, null for anything else."""
    text = F.lower(F.trim(text))
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("double")).when(
        text.isin("no precipitation", "trace of precipitation"), F.lit(0.0))


def rain_intensity(prcp: Column, labels: list[str] | None = None) -> Column:
    """Intensity class with right-closed bins: <=0, (0,10], (10,25], (25,50], >50. Null rain gives null."""
    labels = labels or config.RAIN_INTENSITY_EN
    expr = None
    for bound, label in zip(config.RAIN_INTENSITY_BOUNDS, labels):
        cond = prcp <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(prcp.isNotNull(), F.lit(labels[-1]))


def temp_humidity_index(t: Column, u: Column) -> Column:
    """0.8 T + (U / 100)(T - 14.4) + 46.4."""
    return F.lit(0.8) * t + (u / F.lit(100.0)) * (t - F.lit(14.4)) + F.lit(46.4)


def positive_sign(x: Column) -> Column:
    """1 when x > 0, otherwise -1 (zero and null included)."""
    return F.when(x > 0, F.lit(1)).otherwise(F.lit(-1))


def null_count(cols: list[str]) -> Column:
    """Number of null cells among the columns, as INT."""
    if not cols:
        return F.lit(0)
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def any_null(cols: list[str]) -> Column:
    if not cols:
        return F.lit(False)
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond
