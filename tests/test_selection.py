from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.plans import selection


def _planted(spark, n=3000):
    # Made-up rows: the label follows `signal` closely; `noise` is unrelated.
    return spark.range(n).select(
        ((F.col("id") * 7919) % 1000).cast("double").alias("signal"),
        ((F.col("id") * 104729) % 997).cast("double").alias("noise"),
        (((F.col("id") * 7919) % 1000) * 0.3 + (F.col("id") % 5)).cast("double").alias(P.TARGET))


def test_tree_importances_rank_signal_first(spark):
    out = {r.feature: r for r in selection.tree_importance_of(_planted(spark), ["signal", "noise"], min_leaf=20).collect()}
    assert abs(sum(r.importance for r in out.values()) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in out.values())
    assert out["signal"].rank == 1.0 and out["signal"].importance > out["noise"].importance


def test_mutual_info_prefers_signal(spark):
    out = {r.feature: r.mutual_info for r in selection.mutual_info_of(_planted(spark), ["signal", "noise"]).collect()}
    assert out["signal"] > out["noise"] >= 0.0


def test_tree_importances_job(spark, sf001):
    out = selection.tree_importances(spark, sf001).toPandas()
    assert len(out) > 20 and abs(out.importance.sum() - 1.0) < 1e-6
    assert P.TARGET not in set(out.feature) and "station_id" not in set(out.feature)
