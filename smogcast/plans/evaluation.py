"""Model-quality reports over saved AQI predictions (one row per station, hour and model).

All reports derive from one grouped metric aggregate, :func:`regression_metrics`, so they agree
with each other by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import aqi as AQ
from smogcast.functions import bands as B
from smogcast.functions import presets as P
from smogcast.operators import metrics as M
from smogcast.operators.combine import side_by_side
from smogcast.plans.panel import ingest_observations
from smogcast.sources.tables import read_table

SPLITS = ["train", "validation", "test"]


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aqi_predictions").filter(F.col("predicted").isNotNull())


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_predictions(spark, data_dir).filter(F.col("split") == "test")


def metrics_of(preds: DataFrame) -> DataFrame:
    return M.regression_metrics(preds, ["model", "split"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, rmse, mae, r2, mape and within-N shares per model and split."""
    return metrics_of(scored_predictions(spark, data_dir))


def category_metrics_of(preds: DataFrame) -> DataFrame:
    preds = preds.withColumn("category", B.us_category(F.col("actual")))
    per = M.regression_metrics(preds, ["model", "category"], within=[])
    totals = preds.groupBy("model").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "model").select(
        "model", "category", F.col("n").alias("count"),
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("share"), "rmse", "mae", "r2")


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy per model within each US category of the actual value."""
    return category_metrics_of(test_predictions(spark, data_dir))


def metrics_by_city_of(preds: DataFrame, stations: DataFrame) -> DataFrame:
    with_city = preds.join(stations.select("station_id", "city"), "station_id", "left")
    per = with_city.groupBy("model", "city").agg(
        *M.regression_aggs(within=[]), F.avg("actual").alias("mean_actual"), F.avg("predicted").alias("mean_predicted"))
    return per.select(
        "model", "city", "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae",
        M._r2(F.col("_sse"), F.col("_sst"), F.col("n")).alias("r2"), "mean_actual", "mean_predicted")


def metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy per model and city (a station missing from ``stations`` has a null city)."""
    return metrics_by_city_of(test_predictions(spark, data_dir), read_table(spark, data_dir, "stations"))


def busiest_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per model, the ``k`` cities with most test rows (ties by name)."""
    per = metrics_by_city(spark, data_dir)
    w = Window.partitionBy("model").orderBy(F.col("n").desc(), F.col("city").asc_nulls_last())
    return per.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed and absolute test-error distribution per model (exact percentiles)."""
    return M.error_distribution(test_predictions(spark, data_dir), ["model"])


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based error quantiles per model over all splits."""
    return M.approx_error_quantiles(scored_predictions(spark, data_dir), ["model"])


def acceptance_of(test_metrics: DataFrame) -> DataFrame:
    """Gate rows per model: each criterion with threshold, actual and result, then 'overall'."""
    rows = []
    for name, op, threshold in P.ACCEPTANCE:
        actual = F.col(name)
        passed = (actual >= threshold) if op == ">=" else (actual <= threshold)
        rows.append(F.struct(F.lit(name).alias("criterion"), F.lit(float(threshold)).alias("threshold"),
                             actual.cast("double").alias("actual"),
                             F.coalesce(passed, F.lit(False)).alias("passed")))
    long = test_metrics.select("model", F.explode(F.array(*rows)).alias("c")).select("model", "c.*")
    overall = long.groupBy("model").agg(F.bool_and("passed").alias("passed")).select(
        "model", F.lit("overall").alias("criterion"), F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("double").alias("actual"), "passed")
    return long.unionByName(overall)


def acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return acceptance_of(regression_metrics(spark, data_dir).filter(F.col("split") == "test"))


def metrics_split_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics as rows and splits as columns, per model."""
    m = regression_metrics(spark, data_dir)
    long = m.select("model", "split", F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value")) for k in M.METRIC_NAMES
    ])).alias("kv")).select("model", "split", "kv.metric", "kv.value")
    return long.groupBy("model", "metric").pivot("split", SPLITS).agg(F.first("value"))


def rank_of(metrics: DataFrame, split: str = "validation") -> DataFrame:
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model"))
    ranked = metrics.filter(F.col("split") == split).select("model", "r2", "rmse", "mae") \
                    .withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


def rank_models(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """Models ranked by a split's r2 (one row per model; the window spans the few models)."""
    return rank_of(regression_metrics(spark, data_dir), split)


def gain_report(test_metrics: DataFrame, baseline: str = "boosted_trees", tuned: str = "boosted_tuned") -> DataFrame:
    """Tuned vs baseline on r2, rmse and mae; positive gain is better."""
    b = test_metrics.filter(F.col("model") == baseline).select(
        *[F.col(k).alias(f"b_{k}") for k in ("r2", "rmse", "mae")])
    t = test_metrics.filter(F.col("model") == tuned).select(
        *[F.col(k).alias(f"t_{k}") for k in ("r2", "rmse", "mae")])
    both = side_by_side(b, t)
    regressed = (F.col("b_r2") - F.col("t_r2")) > 0.02
    rows = [
        F.struct(F.lit("r2").alias("metric"), F.col("b_r2").alias("baseline"), F.col("t_r2").alias("tuned"),
                 (F.col("t_r2") - F.col("b_r2")).alias("gain")),
        F.struct(F.lit("rmse").alias("metric"), F.col("b_rmse").alias("baseline"), F.col("t_rmse").alias("tuned"),
                 (F.col("b_rmse") - F.col("t_rmse")).alias("gain")),
        F.struct(F.lit("mae").alias("metric"), F.col("b_mae").alias("baseline"), F.col("t_mae").alias("tuned"),
                 (F.col("b_mae") - F.col("t_mae")).alias("gain")),
    ]
    return both.select(F.explode(F.array(*rows)).alias("g"), F.coalesce(regressed, F.lit(False)).alias("regressed")) \
               .select("g.*", "regressed")


def tuning_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return gain_report(regression_metrics(spark, data_dir).filter(F.col("split") == "test"))


def leaderboard_of(metrics: DataFrame) -> DataFrame:
    ranks = rank_of(metrics, "validation").select("model", "rank")
    return metrics.join(ranks, "model", "left").select(
        "model", "split", "rmse", "mae", "r2", "mape", "within_25", "rank",
        F.coalesce(F.col("rank") == 1, F.lit(False)).alias("winner"))


def model_leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model on every split, with its validation rank and the winner flagged."""
    return leaderboard_of(regression_metrics(spark, data_dir))


def write_leaderboard(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Comparison table as CSV with a header, and the winner's three-split metrics as JSON."""
    board = model_leaderboard_report(spark, data_dir)
    board.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/comparison")
    board.filter("winner").write.mode("overwrite").json(f"{out_dir}/winner")


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe-episode floor on saved predictions using the observed PM of the same station-hour."""
    preds = scored_predictions(spark, data_dir).select("prediction_id", "station_id", "ts", "model", "predicted")
    panel = ingest_observations(spark, data_dir).select("station_id", "ts", "pm2_5", "pm10")
    joined = preds.join(panel, ["station_id", "ts"], "inner")
    calibrated = AQ.severe_floor(F.col("predicted"), F.col("pm2_5"), F.col("pm10"))
    out = joined.withColumn("calibrated", calibrated)
    return out.select("prediction_id", "model", "calibrated",
                      (F.col("calibrated") > F.col("predicted")).alias("floor_applied"),
                      B.indian_category(F.col("calibrated"))["category"].alias("category"))


def _oracle_sql():
    from smogcast.plans.features import INDIAN_AQI_SQL
    from smogcast.plans.panel import OBSERVATION_PANEL_SQL

    e = "(actual - predicted)"
    metric_cols = f"""count(*) AS n, sqrt(avg({e} * {e})) AS rmse, avg(abs({e})) AS mae,
  CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(actual) = 0 THEN CASE WHEN sum({e} * {e}) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum({e} * {e}) / (var_pop(actual) * count(*)) END AS r2"""
    full = metric_cols + f""",
  100 * avg(abs({e}) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
  100 * avg(CASE WHEN abs({e}) <= 5 THEN 1.0 ELSE 0.0 END) AS within_5,
  100 * avg(CASE WHEN abs({e}) <= 10 THEN 1.0 ELSE 0.0 END) AS within_10,
  100 * avg(CASE WHEN abs({e}) <= 25 THEN 1.0 ELSE 0.0 END) AS within_25,
  100 * avg(CASE WHEN abs({e}) <= 50 THEN 1.0 ELSE 0.0 END) AS within_50"""
    preds = "(SELECT * FROM aqi_predictions WHERE predicted IS NOT NULL)"
    reg = f"SELECT model, split, {full} FROM {preds} GROUP BY model, split"
    cat = ("CASE WHEN actual <= 50 THEN 'Good' WHEN actual <= 100 THEN 'Moderate' WHEN actual <= 150 THEN "
           "'Unhealthy for Sensitive Groups' WHEN actual <= 200 THEN 'Unhealthy' WHEN actual <= 300 THEN "
           "'Very Unhealthy' ELSE 'Hazardous' END")
    by_cat = f"""
SELECT model, category, n AS count, 100.0 * n / sum(n) OVER (PARTITION BY model) AS share, rmse, mae, r2
FROM (SELECT model, {cat} AS category, {metric_cols} FROM {preds} WHERE split = 'test' GROUP BY 1, 2)"""
    by_city = f"""
SELECT model, s.city, {metric_cols}, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted
FROM {preds} p LEFT JOIN stations s USING (station_id) WHERE split = 'test' GROUP BY model, s.city"""
    dist = f"""
SELECT model, avg(e) AS mean, stddev_pop(e) AS std, quantile_cont(e, 0.5) AS median, max(e) AS max_error,
  min(e) AS min_error, quantile_cont(e, 0.25) AS p25, quantile_cont(e, 0.75) AS p75, avg(abs(e)) AS abs_mean,
  quantile_cont(abs(e), 0.5) AS abs_median, quantile_cont(abs(e), 0.95) AS abs_p95, quantile_cont(abs(e), 0.99) AS abs_p99
FROM (SELECT model, {e} AS e FROM {preds} WHERE split = 'test') GROUP BY model"""
    accept = f"""
WITH t AS (SELECT * FROM ({reg}) WHERE split = 'test'),
c AS (
  SELECT model, 'r2' AS criterion, 0.90 AS threshold, r2 AS actual, coalesce(r2 >= 0.90, false) AS passed FROM t
  UNION ALL SELECT model, 'rmse', 15.0, rmse, coalesce(rmse <= 15, false) FROM t
  UNION ALL SELECT model, 'mae', 10.0, mae, coalesce(mae <= 10, false) FROM t
  UNION ALL SELECT model, 'within_25', 90.0, within_25, coalesce(within_25 >= 90, false) FROM t)
SELECT model, criterion, threshold::DOUBLE AS threshold, actual::DOUBLE AS actual, passed FROM c
UNION ALL SELECT model, 'overall', NULL, NULL, bool_and(passed) FROM c GROUP BY model"""
    metric_union = " UNION ALL ".join(
        f"SELECT model, split, '{k}' AS metric, {k}::DOUBLE AS v FROM r" for k in M.METRIC_NAMES)
    matrix = f"""
WITH r AS ({reg}), l AS ({metric_union})
SELECT model, metric, max(v) FILTER (WHERE split = 'train') AS train,
  max(v) FILTER (WHERE split = 'validation') AS validation, max(v) FILTER (WHERE split = 'test') AS test
FROM l GROUP BY model, metric"""
    rank = f"""
SELECT model, r2, rmse, mae, rank, rank = 1 AS best FROM (
  SELECT model, r2, rmse, mae, row_number() OVER (ORDER BY r2 DESC NULLS LAST, model)::INT AS rank
  FROM ({reg}) WHERE split = 'validation')"""
    gain = f"""
WITH t AS (SELECT * FROM ({reg}) WHERE split = 'test'),
b AS (SELECT * FROM t WHERE model = 'boosted_trees'), u AS (SELECT * FROM t WHERE model = 'boosted_tuned')
SELECT 'r2' AS metric, b.r2 AS baseline, u.r2 AS tuned, u.r2 - b.r2 AS gain, coalesce(b.r2 - u.r2 > 0.02, false) AS regressed FROM b, u
UNION ALL SELECT 'rmse', b.rmse, u.rmse, b.rmse - u.rmse, coalesce(b.r2 - u.r2 > 0.02, false) FROM b, u
UNION ALL SELECT 'mae', b.mae, u.mae, b.mae - u.mae, coalesce(b.r2 - u.r2 > 0.02, false) FROM b, u"""
    board = f"""
WITH r AS ({reg}), k AS ({rank})
SELECT r.model, r.split, r.rmse, r.mae, r.r2, r.mape, r.within_25, k.rank, coalesce(k.rank = 1, false) AS winner
FROM r LEFT JOIN k USING (model)"""
    icat = " ".join(f"WHEN calibrated <= {b[0]} THEN '{b[1]}'" for b in P.INDIAN_CATEGORIES if b[0] is not None)
    calib = f"""
SELECT prediction_id, model, calibrated, calibrated > predicted AS floor_applied,
  CASE WHEN calibrated IS NULL THEN NULL {icat} ELSE 'Severe' END AS category
FROM (SELECT p.prediction_id, p.model, p.predicted,
        CASE WHEN coalesce(o.pm2_5, 0) >= 250 OR coalesce(o.pm10, 0) >= 350 THEN greatest(p.predicted, i.aqi)
             ELSE p.predicted END AS calibrated
      FROM {preds} p JOIN ({OBSERVATION_PANEL_SQL}) o USING (station_id, ts)
      JOIN ({INDIAN_AQI_SQL}) i USING (station_id, ts))"""
    return reg, by_cat, by_city, dist, accept, matrix, rank, gain, board, calib


# Reference SQL (DuckDB) for the prediction reports.
(REGRESSION_METRICS_SQL, METRICS_BY_CATEGORY_SQL, METRICS_BY_CITY_SQL, ERROR_DISTRIBUTION_SQL,
 ACCEPTANCE_CHECK_SQL, METRICS_SPLIT_MATRIX_SQL, RANK_MODELS_SQL, TUNING_GAIN_REPORT_SQL,
 MODEL_LEADERBOARD_SQL, CALIBRATE_PREDICTIONS_SQL) = _oracle_sql()
