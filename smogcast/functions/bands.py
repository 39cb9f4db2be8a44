"""Band builders: turn an ordered list of (upper bound, label) pairs into one native CASE expression.

Keeping bands as data means every category in the library (index categories, humidity, wind, PM
bands, strata) is one ``when`` chain evaluated inside whole-stage codegen, never a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcast.functions import presets as P


def band(value: Column, bands: Sequence[tuple[Any, Any]], closed: str = "right") -> Column:
    """Label ``value`` by the first band whose upper bound it does not pass.

    ``bands`` is ``[(upper, label), ..., (None, last_label)]``. With ``closed='right'`` a value
    equal to the bound belongs to that band (``<=``), with ``closed='left'`` it belongs to the next
    (``<``). A null value gives null; the final ``None`` bound catches everything else.
    """
    expr = None
    for upper, label in bands:
        if upper is None:
            cond = F.lit(True)
        elif closed == "right":
            cond = value <= F.lit(upper)
        else:
            cond = value < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNull(), F.lit(None)).otherwise(expr)


def us_category(aqi: Column) -> Column:
    """US index category (inclusive upper bounds)."""
    return band(aqi, P.US_CATEGORIES, closed="right")


def pm25_category_india(pm25: Column) -> Column:
    """Indian PM2.5 band (inclusive upper bounds)."""
    return band(pm25, P.PM25_INDIA_BANDS, closed="right")


def humidity_category(humidity: Column) -> Column:
    """Humidity band (exclusive upper bounds)."""
    return band(humidity, P.HUMIDITY_BANDS, closed="left")


def wind_category(gusts: Column) -> Column:
    """Wind-gust band (exclusive upper bounds)."""
    return band(gusts, P.WIND_BANDS, closed="left")


def indian_category(aqi: Column) -> Column:
    """Indian index category as ``struct<category, emoji, color>`` (inclusive upper bounds)."""
    fields = {
        "category": [(u, name) for u, name, _, _ in P.INDIAN_CATEGORIES],
        "emoji": [(u, emoji) for u, _, emoji, _ in P.INDIAN_CATEGORIES],
        "color": [(u, color) for u, _, _, color in P.INDIAN_CATEGORIES],
    }
    return F.struct(*[band(aqi, b, closed="right").alias(k) for k, b in fields.items()])


def strata_bin(value: Column, edges: Sequence[float] = P.STRATA_EDGES) -> Column:
    """Right-closed bin number ``k`` for ``edges[k] < value <= edges[k+1]``; null outside."""
    expr = None
    for k in range(len(edges) - 1):
        cond = (value > F.lit(edges[k])) & (value <= F.lit(edges[k + 1]))
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(None).cast("int"))


def rain_flags(precipitation: Column) -> tuple[Column, Column]:
    """``(is_raining, heavy_rain)`` as 0/1 ints; a null precipitation gives 0."""
    is_raining = F.when(precipitation > F.lit(P.RAIN_THRESHOLD), 1).otherwise(0)
    heavy = F.when(precipitation > F.lit(P.HEAVY_RAIN_THRESHOLD), 1).otherwise(0)
    return is_raining, heavy
