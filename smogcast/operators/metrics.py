"""Accuracy aggregates over any table of actual and predicted values.

Each metric family is a single grouped aggregate (partial aggregation before the shuffle), so
scoring millions of predictions per model costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators.combine import side_by_side
from smogcast.operators.order_stats import interpolated_quantiles

METRIC_NAMES = ["rmse", "mae", "r2", "mape"] + [f"within_{k}" for k in P.WITHIN_LEVELS]


def _r2(sse: Column, ss_tot: Column, n: Column) -> Column:
    """1 - SSE/SST; constant actuals give 1 when exact, else 0; fewer than two rows give null."""
    return (F.when(n < 2, F.lit(None).cast("double"))
             .when(ss_tot == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
             .otherwise(F.lit(1.0) - sse / ss_tot))


def regression_aggs(actual: str = "actual", predicted: str = "predicted",
                    within: Sequence[int] = P.WITHIN_LEVELS, mape_eps: float = P.MAPE_EPS) -> list[Column]:
    """Aggregate columns for n, sse, sum |e|, SST (via ``var_pop``), MAPE and within-N shares."""
    a, p = F.col(actual), F.col(predicted)
    e = a - p
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
        (F.lit(100.0) * F.avg(F.abs(e) / F.greatest(F.abs(a), F.lit(mape_eps)))).alias("mape"),
    ]
    for k in within:
        aggs.append((F.lit(100.0) * F.avg(F.when(F.abs(e) <= k, 1.0).otherwise(0.0))).alias(f"within_{k}"))
    return aggs


def regression_metrics(df: DataFrame, group_cols: Sequence[str], actual: str = "actual",
                       predicted: str = "predicted", within: Sequence[int] = P.WITHIN_LEVELS) -> DataFrame:
    """``group_cols, n, rmse, mae, r2, mape, within_*`` per group."""
    agg = df.groupBy(*group_cols).agg(*regression_aggs(actual, predicted, within))
    return agg.select(
        *group_cols, "n",
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae",
        _r2(F.col("_sse"), F.col("_sst"), F.col("n")).alias("r2"),
        "mape", *[f"within_{k}" for k in within])


def error_distribution(df: DataFrame, group_cols: Sequence[str], actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """Signed-error moments and exact interpolated percentiles of signed and absolute errors."""
    e = df.select(*group_cols, (F.col(actual) - F.col(predicted)).alias("e"))
    moments = e.groupBy(*group_cols).agg(
        F.avg("e").alias("mean"), F.stddev_pop("e").alias("std"), F.max("e").alias("max_error"),
        F.min("e").alias("min_error"), F.avg(F.abs("e")).alias("abs_mean"))
    signed = interpolated_quantiles(e, group_cols, "e", {"median": 0.5, "p25": 0.25, "p75": 0.75}).drop("n")
    absolute = interpolated_quantiles(e.withColumn("ae", F.abs("e")), group_cols, "ae",
                                      {"abs_median": 0.5, "abs_p95": 0.95, "abs_p99": 0.99}).drop("n")
    out = join_on_groups(join_on_groups(moments, signed, group_cols), absolute, group_cols)
    return out.select(*group_cols, "mean", "std", "median", "max_error", "min_error", "p25", "p75",
                      "abs_mean", "abs_median", "abs_p95", "abs_p99")


def join_on_groups(left: DataFrame, right: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join two per-group summaries on their (possibly null) group keys."""
    if not group_cols:
        return side_by_side(left, right)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in group_cols],
                     *[c for c in right.columns if c not in group_cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in group_cols]
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in group_cols])


def approx_error_quantiles(df: DataFrame, group_cols: Sequence[str], actual: str = "actual",
                           predicted: str = "predicted", rank_error: float = 0.01) -> DataFrame:
    """Sketch-based error quantiles (rank error below ``rank_error * n``) in one pass."""
    accuracy = int(2.0 / rank_error) * 10
    e = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(e, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("_q"),
        F.percentile_approx(F.abs(e), F.array(F.lit(0.95), F.lit(0.99)), accuracy).alias("_a"))
    return agg.select(*group_cols, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"), F.col("_a")[0].alias("abs_p95"), F.col("_a")[1].alias("abs_p99"))
