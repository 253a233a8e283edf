"""Calendar parts, cyclic encodings and season labels of a DATE column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio import config


def month(day: Column) -> Column:
    return F.month(day)


def day_of_year(day: Column) -> Column:
    return F.dayofyear(day)


def cyclic(value: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = value * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def season(day: Column, labels: list[str] | None = None) -> Column:
    """Season of the quarter: months 1-3, 4-6, 7-9 and 10-12 map to the four labels in order."""
    labels = labels or config.SEASONS_EN
    return F.element_at(F.array(*[F.lit(s) for s in labels]), F.quarter(day))


def calendar_columns(day_col: str = "date", season_labels: list[str] | None = None) -> dict[str, Column]:
    """month, day_of_year, month_sin/cos (period 12), day_sin/cos (period 365 in every year) and season."""
    d = F.col(day_col)
    m, doy = month(d), day_of_year(d)
    msin, mcos = cyclic(m, 12.0)
    dsin, dcos = cyclic(doy, 365.0)
    return {
        "month": m,
        "day_of_year": doy,
        "month_sin": msin,
        "month_cos": mcos,
        "day_sin": dsin,
        "day_cos": dcos,
        "season": season(d, season_labels),
    }
