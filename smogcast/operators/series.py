"""Per-series window operators: gap filling, lags, trailing statistics and supervised windows.

Offsets count rows, not hours. Every window is partitioned by the series key and ordered by time,
so the work spreads over series; a series grows with its time span (one row per hour), not with
the number of series, which bounds the size of one window partition. Frames never run to
``unboundedFollowing`` (quadratic in Spark); "next value" lookups use the reversed order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(key: Sequence[str], ts: str, descending: bool = False):
    order = F.col(ts).desc() if descending else F.col(ts).asc()
    return Window.partitionBy(*key).orderBy(order)


def interpolate_fill(df: DataFrame, key: Sequence[str], ts: str, value: str, flag: str | None = "filled") -> DataFrame:
    """Linear interpolation by row position between known values, then carry to both ends.

    Leading gaps take the first known value, trailing gaps the last; a series without any known
    value stays null.
    """
    fwd = _w(key, ts).rowsBetween(Window.unboundedPreceding, 0)
    bwd = _w(key, ts, descending=True).rowsBetween(Window.unboundedPreceding, 0)
    pos = F.row_number().over(_w(key, ts))
    df = df.withColumn("_pos", pos)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value).alias("v")))
    df = df.withColumn("_prev", F.last(known, ignorenulls=True).over(fwd)) \
           .withColumn("_next", F.last(known, ignorenulls=True).over(bwd))
    p0, v0, p1, v1 = F.col("_prev.p"), F.col("_prev.v"), F.col("_next.p"), F.col("_next.v")
    line = v0 + (v1 - v0) * (F.col("_pos") - p0).cast("double") / (p1 - p0).cast("double")
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
               .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), line)
               .when(F.col("_prev").isNotNull(), v0)
               .otherwise(v1))
    out = df.withColumn(value, filled) if flag is None else \
        df.withColumn(flag, F.col(value).isNull()).withColumn(value, filled)
    return out.drop("_pos", "_prev", "_next")


def backward_fill(df: DataFrame, key: Sequence[str], ts: str, columns: Sequence[str]) -> DataFrame:
    """Each null takes the next non-null value of its column in the series."""
    bwd = _w(key, ts, descending=True).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.coalesce(F.col(c), F.last(F.col(c), ignorenulls=True).over(bwd)) for c in columns})


def lag_columns(key: Sequence[str], ts: str, value: str, lags: Sequence[int]) -> dict[str, Column]:
    w = _w(key, ts)
    return {f"lag_{k}": F.lag(F.col(value), k).over(w) for k in lags}


def trailing_columns(key: Sequence[str], ts: str, value: str, sizes: Sequence[int],
                     stats: Sequence[str] = ("mean", "std")) -> dict[str, Column]:
    """Mean and sample deviation of the previous ``n`` rows, excluding the current row."""
    out = {}
    for n in sizes:
        frame = _w(key, ts).rowsBetween(-n, -1)
        if "mean" in stats:
            out[f"mean_{n}"] = F.avg(F.col(value)).over(frame)
        if "std" in stats:
            out[f"std_{n}"] = F.stddev_samp(F.col(value)).over(frame)
    return out


def row_index(key: Sequence[str], ts: str) -> Column:
    """0-based row position within the series."""
    return (F.row_number().over(_w(key, ts)) - 1).cast("int")


def series_length(key: Sequence[str]) -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(*key)).cast("int")


def windows_ending_here(df: DataFrame, key: Sequence[str], ts: str, value: str, lookback: int,
                        horizon: int) -> DataFrame:
    """One row per supervised sample, anchored on the sample's last input row.

    Sample ``i`` has inputs at rows ``i .. i+L-1`` and targets at rows ``i+L .. i+L+H-1``; its
    anchor is row ``i+L-1``. Targets come from a forward frame of exactly ``H`` rows (wrapped in
    structs so that null loads keep their place).
    """
    w = _w(key, ts)
    ahead = w.rowsBetween(1, horizon)
    idx = row_index(key, ts)
    n = series_length(key)
    anchored = df.select(
        *key, ts, idx.alias("_r"), n.alias("_n"),
        F.lag(F.col(ts), lookback - 1).over(w).alias("input_start"),
        F.collect_list(F.struct(F.col(value).alias("v"))).over(ahead).alias("_targets"),
    )
    valid = (F.col("_r") >= lookback - 1) & (F.col("_r") + horizon <= F.col("_n") - 1)
    return anchored.filter(valid).select(
        *key, (F.col("_r") - (lookback - 1)).alias("sample"), "input_start",
        F.col(ts).alias("input_end"), F.transform("_targets", lambda s: s["v"]).alias("targets"))
