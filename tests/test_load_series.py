import pytest
from pyspark.sql import functions as F

from smogcast.operators import series as S
from smogcast.plans import load_series as ls
from tests.oracle import assert_matches, duck

CASES = [
    ("load_series_by_region", "LOAD_SERIES_SQL", ["region", "ts"]),
    ("combined_load_series", "COMBINED_LOAD_SQL", ["ts"]),
    ("fill_load_gaps", "FILLED_LOAD_SQL", ["region", "ts"]),
    ("load_lag_features", "LOAD_LAG_FEATURES_SQL", ["region", "ts"]),
    ("supervised_windows", "SUPERVISED_WINDOWS_SQL", ["region", "sample"]),
    ("sequence_split", "SEQUENCE_SPLIT_SQL", ["region", "sample"]),
    ("robust_scaler_fit", "ROBUST_SCALER_SQL", ["region", "feature"]),
    ("target_scaler_fit", "TARGET_SCALER_SQL", ["region"]),
    ("latest_lookback_rows", "LATEST_LOOKBACK_SQL", ["region", "ts"]),
    ("recent_sample_cap", "RECENT_SAMPLE_CAP_SQL", ["preset", "region", "sample"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_load_jobs_match_sql(spark, sf01, odd, name, sql, key):
    for d in (sf01, odd):
        assert_matches(getattr(ls, name)(spark, d), duck(getattr(ls, sql), d), key, tol=1e-7)


def test_worked_fill_and_trailing(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 10.0, None, None, 40.0, None])] + [("b", 0, None)]
    df = spark.createDataFrame(rows, "region string, t int, load_mw double").withColumn(
        "ts", F.timestamp_seconds(F.col("t") * 3600).cast("timestamp_ntz"))
    out = S.interpolate_fill(df, ["region"], "ts", "load_mw").orderBy("region", "ts").collect()
    assert [r.load_mw for r in out] == [10, 10, 20, 30, 40, 40, None]
    assert [r.filled for r in out] == [True, False, True, True, False, True, True]
    loads = spark.createDataFrame([("a", i, v) for i, v in enumerate([10.0, 20.0, 30.0, 40.0])],
                                  "region string, t int, load_mw double").withColumn(
        "ts", F.timestamp_seconds(F.col("t") * 3600).cast("timestamp_ntz"))
    feats = ls.lag_features_of(loads.withColumn("filled", F.lit(False))).orderBy("ts").collect()
    assert [r.mean_6 for r in feats] == [10, 10, 15, 20]
    assert [round(r.std_6, 4) for r in feats] == [7.0711, 7.0711, 7.0711, 10]


def test_window_count(spark):
    df = spark.range(100).select(F.lit("a").alias("region"),
                                 F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("ts"),
                                 F.col("id").cast("double").alias("load_mw"))
    w = ls.windows_of(df, 72, 24).orderBy("sample").collect()
    assert len(w) == 5 and w[0].targets == [float(x) for x in range(72, 96)]


def test_combined_cache_is_reused(spark, sf001, tmp_path):
    path = str(tmp_path / "combined")
    first = ls.cached_combined_series(spark, sf001, path).count()
    assert ls.cached_combined_series(spark, sf001, path).count() == first
