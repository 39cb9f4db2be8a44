"""Calendar parts, cyclical encodings and calendar flags of a wall-clock timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcast.functions import presets as P

TWO_PI = 2.0 * math.pi


def cyclic(x: Column, period: float) -> tuple[Column, Column]:
    """``(sin, cos)`` of ``2*pi*x/period``."""
    angle = F.lit(TWO_PI) * x.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar parts of a ``timestamp_ntz``; weekday is Monday 0 to Sunday 6, week is ISO 8601."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
        "day_name": F.date_format(ts, "EEEE"),
        "week_of_year": F.weekofyear(ts),
        "quarter": F.quarter(ts),
        "day_of_year": F.dayofyear(ts),
    }


def cyclic_columns(month: Column, week: Column, hour: Column, weekday: Column) -> dict[str, Column]:
    """Cyclical pairs of month (12), ISO week (52, so week 53 wraps onto 1), hour (24), weekday (7)."""
    out = {}
    for name, col, period in (("month", month, 12), ("week", week, 52), ("hour", hour, 24), ("weekday", weekday, 7)):
        s, c = cyclic(col, period)
        out[f"{name}_sin"] = s
        out[f"{name}_cos"] = c
    return out


def is_weekend(weekday: Column) -> Column:
    return F.when(weekday >= 5, 1).otherwise(0)


def is_night(hour: Column) -> Column:
    return F.when((hour >= 22) | (hour <= 5), 1).otherwise(0)


def season(month: Column) -> Column:
    expr = None
    for months, name in P.SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(P.SEASON_OTHER))


def time_of_day(hour: Column) -> Column:
    expr = None
    for start, end, name in P.TIME_OF_DAY:
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(P.TIME_OF_DAY_OTHER))


def festival_period(month: Column, day: Column) -> Column:
    (m0, d0), (m1, d1) = P.FESTIVAL_START, P.FESTIVAL_END
    md = month * 100 + day
    return F.when(md.between(m0 * 100 + d0, m1 * 100 + d1), 1).otherwise(0)


def crop_burning_season(month: Column, in_burning_zone: Column) -> Column:
    """1 in the burning months for a location in the burning zone; 0 otherwise, also when unknown."""
    return F.when(
        F.coalesce(in_burning_zone, F.lit(False)) & month.isin(*P.CROP_BURNING_MONTHS), 1
    ).otherwise(0)
