"""Row-wise cleaning rules and whole-table winsorizing caps.

Every rule is a single projection (``withColumns``) so a chain of rules stays inside one
whole-stage-codegen span; only the caps need an aggregate, computed exactly by
:mod:`smogcast.operators.order_stats` or approximately by ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators.order_stats import order_statistics


def drop_columns(df: DataFrame, columns: Sequence[str] = P.DROP_COLUMNS) -> DataFrame:
    """Drop the listed columns that exist."""
    return df.drop(*[c for c in columns if c in df.columns])


def out_of_range(value: Column, lo: float, hi: float) -> Column:
    """True for a non-null value outside the inclusive range."""
    return value.isNotNull() & ~value.between(lo, hi)


def null_out_of_range(df: DataFrame, ranges: Mapping[str, tuple[float, float]] = P.VALID_RANGES) -> DataFrame:
    """Null values outside their inclusive valid range; rows are kept. Idempotent."""
    present = {c: r for c, r in ranges.items() if c in df.columns}
    return df.withColumns({
        c: F.when(out_of_range(F.col(c), lo, hi), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, (lo, hi) in present.items()
    })


def pm_inverted(fine: str = "pm2_5", coarse: str = "pm10") -> Column:
    return F.coalesce(F.col(fine) > F.col(coarse), F.lit(False))


def fix_pm_order(df: DataFrame, fine: str = "pm2_5", coarse: str = "pm10", flag: str | None = "swapped") -> DataFrame:
    """Swap fine and coarse particulates where both exist and fine > coarse."""
    inverted = pm_inverted(fine, coarse)
    cols = {
        fine: F.when(inverted, F.col(coarse)).otherwise(F.col(fine)),
        coarse: F.when(inverted, F.col(fine)).otherwise(F.col(coarse)),
    }
    if flag:
        cols[flag] = inverted
    return df.withColumns(cols)


def clamp_negatives(df: DataFrame, columns: Sequence[str] = P.NON_NEGATIVE) -> DataFrame:
    """Raise negatives to 0; nulls stay null (``greatest`` would turn them into 0)."""
    return df.withColumns({
        c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in columns if c in df.columns
    })


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col, value)`` pairs of the listed columns (one stack expression, no extra scan)."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("kv")).select("kv.col", "kv.value")


def _lower_rank(n: Column, q: float) -> Column:
    return F.floor(n * F.lit(q)) + 1


def _upper_rank(n: Column, q: float) -> Column:
    # (1 - q) is formed in double precision first, as the rank definition requires.
    return n - F.floor(n * F.lit(1.0 - q))


def winsor_caps(df: DataFrame, columns: Sequence[str] = P.WINSOR_COLUMNS,
                lower_q: float = P.WINSOR_LOWER, upper_q: float = P.WINSOR_UPPER) -> DataFrame:
    """Exact caps: order statistics at ranks ``floor(lq n) + 1`` and ``n - floor((1 - uq) n)``.

    Returns ``col, n, lower, upper, lower_hits, upper_hits``; a column without values has n = 0
    and null caps.
    """
    spark = df.sparkSession
    long = _long_values(df, columns).filter(F.col("value").isNotNull())
    stats = order_statistics(long, ["col"], "value", {
        "lower": lambda n: _lower_rank(n, lower_q),
        "upper": lambda n: _upper_rank(n, upper_q),
    }, counts=True)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "col string, _i int")
    zero = lambda c, name: F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
    return (names.join(stats, "col", "left")
                 .select("col", zero("n", "n"), "lower", "upper", zero("lower_below", "lower_hits"),
                         zero("upper_above", "upper_hits"), "_i")
                 .orderBy("_i").drop("_i"))


def winsor_caps_approx(df: DataFrame, columns: Sequence[str] = P.WINSOR_COLUMNS,
                       lower_q: float = P.WINSOR_LOWER, upper_q: float = P.WINSOR_UPPER,
                       rank_error: float = 0.001) -> DataFrame:
    """Approximate caps from quantile sketches, for tables too large for the exact passes.

    One aggregate counts each column; a second builds one ``percentile_approx`` sketch per cap,
    asking for the probability whose rank is the exact cap's rank, with accuracy set so the
    sketch's rank error stays below ``rank_error * n``. Returned caps are values of the column.
    """
    spark = df.sparkSession
    accuracy = int(math.ceil(2.0 / rank_error))
    counts = df.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    aggs = []
    for c in columns:
        n = counts[c]
        if n == 0:
            continue
        lo_rank = math.floor(n * lower_q) + 1
        hi_rank = n - math.floor(n * (1.0 - upper_q))
        # percentile_approx returns the value at rank ceil(p * n); aim at the middle of the rank.
        aggs.append(F.percentile_approx(c, (lo_rank - 0.5) / n, accuracy).alias(f"{c}__lower"))
        aggs.append(F.percentile_approx(c, (hi_rank - 0.5) / n, accuracy).alias(f"{c}__upper"))
    caps = df.agg(*aggs).first().asDict() if aggs else {}
    rows = [(c, int(counts[c]), caps.get(f"{c}__lower"), caps.get(f"{c}__upper")) for c in columns]
    return spark.createDataFrame(rows, "col string, n bigint, lower double, upper double")


def apply_caps(df: DataFrame, caps: DataFrame) -> DataFrame:
    """Clamp each capped column to its ``[lower, upper]``; nulls stay null.

    ``caps`` has one row per column, so it is collected (a handful of numbers) and the clamp is
    compiled into the projection.
    """
    bounds = {r["col"]: (r["lower"], r["upper"]) for r in caps.select("col", "lower", "upper").collect()}
    cols = {}
    for c, (lo, hi) in bounds.items():
        if c not in df.columns or lo is None:
            continue
        cols[c] = (F.when(F.col(c) < F.lit(lo), F.lit(lo))
                    .when(F.col(c) > F.lit(hi), F.lit(hi)).otherwise(F.col(c)))
    return df.withColumns(cols)
