import math

from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.plans import load_model as lm


def _hours(spark, n, region="r"):
    """A made-up load with a daily and a weekly cycle."""
    h = F.col("id")
    load = 1000 + 200 * F.sin(h * (2 * math.pi / 24)) + 80 * F.cos(h * (2 * math.pi / 168)) + F.pmod(h * 7919, F.lit(13))
    return spark.range(n).select(F.lit(region).alias("region"), F.timestamp_seconds(h * 3600).cast("timestamp_ntz").alias("ts"), load.alias("load_mw"))


def test_model_beats_the_last_load_and_metrics_agree(spark, sf01):
    preds = lm.multi_horizon_load_model(spark, sf01).cache()
    assert preds.filter(F.col("predicted").isNull() | F.isnan("predicted")).count() == 0
    series = lm.combined_filled(spark, sf01).select(F.col("ts").alias("origin"), F.col("load_mw").alias("last"))
    errors = preds.join(series, "origin").groupBy("horizon").agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"), F.avg(F.abs(F.col("actual") - F.col("last"))).alias("last")).collect()
    assert {r.horizon for r in errors} == {"daily", "weekly", "monthly"}
    assert all(r.model < r.last for r in errors), errors
    report = {r.horizon: r.mae for r in lm.load_forecast_training(spark, sf01).collect()}
    assert all(math.isclose(report[r.horizon], r.model, rel_tol=1e-9) for r in errors)


def test_long_series_keeps_every_part(spark):
    filled = _hours(spark, 80_000).cache()
    for _, lookback, steps, fit_windows in P.LOAD_PRESETS:
        got = {r.split: r["count"] for r in lm.samples_of(filled, lookback, steps, fit_windows).groupBy("split").count().collect()}
        n = 80_000 - lookback - steps + 1
        train, validation = math.floor(n * 0.70), math.floor(n * 0.85)
        assert got == {"train": min(train, fit_windows or train), "validation": validation - train, "test": n - validation}


def test_latest_forecast_needs_only_the_last_window(spark):
    filled = _hours(spark, 1500).cache()
    model = lm.fit_load_model(lm.samples_of(filled, 72, 24), "daily", 72, 24)
    short = _hours(spark, 72, "short").unionByName(_hours(spark, 71, "too short"))
    changed = filled.withColumn("load_mw", F.when(F.col("ts") < F.lit("1970-03-01").cast("timestamp_ntz"), 5.0).otherwise(F.col("load_mw")))
    before, after = ({(r.region, r.step): r.predicted for r in lm.forecast_latest(df.unionByName(short), [model]).collect()} for df in (filled, changed))
    assert before == after and {k[0] for k in before} == {"r", "short"} and len(before) == 48
    truth = {i + 1: 1000 + 200 * math.sin(h * 2 * math.pi / 24) + 80 * math.cos(h * 2 * math.pi / 168) + h * 7919 % 13 for i, h in enumerate(range(1500, 1524))}
    assert all(abs(before["r", s] - v) < 30 for s, v in truth.items())


def test_without_training_windows_the_window_mean_stands(spark):
    filled = _hours(spark, 80).cache()
    model = lm.fit_load_model(lm.samples_of(filled, 72, 24), "daily", 72, 24)
    mean = filled.filter(F.col("ts") >= F.lit("1970-01-01 08:00:00").cast("timestamp_ntz")).orderBy("ts").limit(71).agg(F.avg("load_mw")).first()[0]
    assert all(math.isclose(r.predicted, mean) for r in lm.forecast_latest(filled, [model]).collect())
