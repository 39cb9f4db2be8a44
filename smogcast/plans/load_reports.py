"""Accuracy reports over saved multi-horizon load forecasts (long form: one row per step).

Each report is a grouped aggregate over ``(horizon, ...)``; the per-step error table is small
(horizons x steps) and is the only side ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.sources.tables import read_table

BINS = 50
MAX_LEAD_DAYS = 30


def observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_forecasts").filter(F.col("actual").isNotNull())


def pooled_metrics_of(df: DataFrame, group_cols=("horizon",)) -> DataFrame:
    """n, mae, rmse, r2 (null when actuals are constant), mape and mae as % of mean prediction."""
    a, p = F.col("actual"), F.col("predicted")
    e = a - p
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sum(e * e).alias("_sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
        (F.lit(100.0) * F.avg(F.abs(e) / (F.abs(a) + F.lit(P.LOAD_MAPE_EPS)))).alias("mape"),
        F.avg(p).alias("_mean_pred"))
    return agg.select(
        *group_cols, "n", "mae", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        F.when(F.col("_sst") == 0, F.lit(None).cast("double")).otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        "mape", (F.lit(100.0) * F.col("mae") / F.col("_mean_pred")).alias("mae_pct"))


def pooled_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled_metrics_of(observed(spark, data_dir))


def by_step_of(df: DataFrame) -> DataFrame:
    ae = F.abs(F.col("actual") - F.col("predicted"))
    agg = df.groupBy("horizon", "step").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ae).alias("mae"),
        (F.lit(100.0) * F.avg(ae / (F.abs("actual") + F.lit(P.LOAD_MAPE_EPS)))).alias("_mape"))
    return agg.select("horizon", "step", "n", "mae",
                      F.when(F.col("step").isin(*P.LOAD_MAPE_STEPS), F.col("_mape")).alias("mape"))


def error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_step_of(observed(spark, data_dir))


def by_lead_day_of(df: DataFrame) -> DataFrame:
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("int")
    return (df.withColumn("day", day).filter(F.col("day") <= MAX_LEAD_DAYS)
              .groupBy("horizon", "day")
              .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae")))


def error_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE per 24-step lead day (at most 30); a horizon under 24 steps is one day."""
    return by_lead_day_of(observed(spark, data_dir))


def error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of daily MAE on lead day, per horizon with two days or more."""
    daily = by_lead_day_of(observed(spark, data_dir))
    return (daily.groupBy("horizon")
                 .agg(F.count(F.lit(1)).alias("days"), F.regr_slope("mae", "day").alias("slope"),
                      F.regr_intercept("mae", "day").alias("intercept"))
                 .filter(F.col("days") >= 2))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of one-step errors (predicted - actual) per horizon, empty bins kept."""
    err = observed(spark, data_dir).filter(F.col("step") == 1).select(
        "horizon", (F.col("predicted") - F.col("actual")).alias("err"))
    bounds = err.groupBy("horizon").agg(F.min("err").alias("lo"), F.max("err").alias("hi"),
                                        F.avg("err").alias("mean_error"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(BINS))
    binned = err.join(bounds, "horizon").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                .otherwise(F.least(F.floor((F.col("err") - F.col("lo")) / width) + 1, F.lit(BINS))).cast("int"))
    counts = binned.groupBy("horizon", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("horizon", "lo", "hi", "mean_error",
                         F.explode(F.sequence(F.lit(1), F.lit(BINS))).alias("bin"))
    return grid.join(counts, ["horizon", "bin"], "left").select(
        "horizon", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("lo") + F.col("bin") * width).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean_error")


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage and per-step-MAE bands around every saved forecast value."""
    rows = read_table(spark, data_dir, "load_forecasts")
    # One row per (horizon, step): bounded by the horizons' step counts, so safe to broadcast.
    mae = by_step_of(rows.filter(F.col("actual").isNotNull())).select("horizon", "step", F.col("mae").alias("_mae"))
    return rows.join(F.broadcast(mae), ["horizon", "step"], "left").select(
        "region", "horizon", "origin", "step", "predicted",
        (F.lit(0.95) * F.col("predicted")).alias("lower_pct"), (F.lit(1.05) * F.col("predicted")).alias("upper_pct"),
        (F.col("predicted") - F.col("_mae")).alias("lower_mae"), (F.col("predicted") + F.col("_mae")).alias("upper_mae"))


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forecast load per horizon (and 'all') split into generation sources by fixed shares."""
    rows = read_table(spark, data_dir, "load_forecasts")
    means = rows.groupBy("horizon").agg(F.avg("predicted").alias("mean_mw"))
    overall = means.agg(F.avg("mean_mw").alias("mean_mw")).select(F.lit("all").alias("horizon"), "mean_mw")
    shares = F.array(*[F.struct(F.lit(s).alias("source"), F.lit(v).alias("share")) for s, v in P.GENERATION_SHARES])
    return means.unionByName(overall).select("horizon", "mean_mw", F.explode(shares).alias("s")).select(
        "horizon", "s.source", "s.share", "mean_mw", (F.col("mean_mw") * F.col("s.share")).alias("mw"))


def tensors_of(rows: DataFrame) -> DataFrame:
    """Per forecast origin: actual and predicted arrays ordered by step (then predicted)."""
    packed = rows.groupBy("region", "horizon", "origin").agg(
        F.array_sort(F.collect_list(F.struct("step", "predicted", "actual"))).alias("_rows"))
    return packed.select("region", "horizon", "origin", F.size("_rows").alias("steps"),
                         F.transform("_rows", lambda r: r["actual"]).alias("actual"),
                         F.transform("_rows", lambda r: r["predicted"]).alias("predicted"))


def forecast_tensor_store(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write each origin's step arrays and read them back (the stored copy is returned)."""
    from smogcast.session import state_dir

    tensors = tensors_of(read_table(spark, data_dir, "load_forecasts"))
    path = out_path or state_dir(spark, "forecast_tensors")
    tensors.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _oracle_sql():
    obs = "(SELECT * FROM load_forecasts WHERE actual IS NOT NULL)"
    e = "(actual - predicted)"
    pooled = f"""
SELECT horizon, count(*) AS n, avg(abs({e})) AS mae, sqrt(avg({e} * {e})) AS rmse,
  CASE WHEN var_pop(actual) = 0 THEN NULL ELSE 1 - sum({e} * {e}) / (var_pop(actual) * count(*)) END AS r2,
  100 * avg(abs({e}) / (abs(actual) + 1e-8)) AS mape, 100 * avg(abs({e})) / avg(predicted) AS mae_pct
FROM {obs} GROUP BY horizon"""
    by_step = f"""
SELECT horizon, step, count(*) AS n, avg(abs({e})) AS mae,
  CASE WHEN step IN (1, 6, 12, 18, 24) THEN 100 * avg(abs({e}) / (abs(actual) + 1e-8)) END AS mape
FROM {obs} GROUP BY horizon, step"""
    lead = f"""
SELECT horizon, day, count(*) AS n, avg(abs({e})) AS mae
FROM (SELECT *, (floor((step - 1) / 24) + 1)::INT AS day FROM {obs}) WHERE day <= 30 GROUP BY horizon, day"""
    trend = f"""
SELECT horizon, count(*) AS days, regr_slope(mae, day) AS slope, regr_intercept(mae, day) AS intercept
FROM ({lead}) GROUP BY horizon HAVING count(*) >= 2"""
    hist = f"""
WITH e AS (SELECT horizon, predicted - actual AS err FROM {obs} WHERE step = 1),
b AS (SELECT horizon, min(err) AS lo, max(err) AS hi, avg(err) AS mean_error FROM e GROUP BY horizon),
c AS (SELECT e.horizon, CASE WHEN hi = lo THEN 1 ELSE least(floor((err - lo) / ((hi - lo) / 50.0)) + 1, 50) END::INT AS bin,
        count(*) AS cnt FROM e JOIN b USING (horizon) GROUP BY 1, 2)
SELECT b.horizon, k.bin::INT AS bin, lo + (k.bin - 1) * ((hi - lo) / 50.0) AS bin_start, lo + k.bin * ((hi - lo) / 50.0) AS bin_end,
  coalesce(c.cnt, 0) AS count, mean_error
FROM b CROSS JOIN range(1, 51) k(bin) LEFT JOIN c ON c.horizon = b.horizon AND c.bin = k.bin"""
    bands = f"""
SELECT f.region, f.horizon, f.origin, f.step, f.predicted, 0.95 * f.predicted AS lower_pct, 1.05 * f.predicted AS upper_pct,
  f.predicted - s.mae AS lower_mae, f.predicted + s.mae AS upper_mae
FROM load_forecasts f LEFT JOIN ({by_step}) s USING (horizon, step)"""
    share_rows = " UNION ALL ".join(f"SELECT '{s}' AS source, {v}::DOUBLE AS share" for s, v in P.GENERATION_SHARES)
    mix = f"""
WITH m AS (SELECT horizon, avg(predicted) AS mean_mw FROM load_forecasts GROUP BY horizon),
a AS (SELECT * FROM m UNION ALL SELECT 'all', avg(mean_mw) FROM m)
SELECT horizon, source, share, mean_mw, mean_mw * share AS mw FROM a CROSS JOIN ({share_rows})"""
    tensors = """
SELECT region, horizon, origin, count(*)::INT AS steps, list(actual ORDER BY step, predicted) AS actual,
  list(predicted ORDER BY step, predicted) AS predicted
FROM load_forecasts GROUP BY region, horizon, origin"""
    return pooled, by_step, lead, trend, hist, bands, mix, tensors


# Reference SQL (DuckDB) for the load-forecast reports.
(POOLED_FORECAST_SQL, ERROR_BY_STEP_SQL, ERROR_BY_LEAD_DAY_SQL, ERROR_TREND_SQL, ERROR_HISTOGRAM_SQL,
 FORECAST_BANDS_SQL, GENERATION_MIX_SQL, FORECAST_TENSORS_SQL) = _oracle_sql()
