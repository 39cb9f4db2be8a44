import pytest
from pyspark.sql import functions as F
from smogcast.functions import bands as B
from smogcast.plans import features
from tests.oracle import assert_matches, duck

KEY = ["station_id", "ts"]

CASES = [
    ("calendar_features", "CALENDAR_FEATURES_SQL", KEY),
    ("seasonal_flags", "SEASONAL_FLAGS_SQL", KEY),
    ("weather_bands", "WEATHER_BANDS_SQL", KEY),
    ("pollution_bands", "POLLUTION_BANDS_SQL", KEY),
    ("label_encode", "LABEL_DICTIONARY_SQL", ["col", "value"]),
    ("indian_aqi", "INDIAN_AQI_SQL", KEY),
    ("daily_aqi_summary", "DAILY_AQI_SUMMARY_SQL", ["city", "date"]),
    ("correlation_scores", "CORRELATION_SCORES_SQL", ["feature"]),
    ("target_profile", "TARGET_PROFILE_SQL", None),
    ("target_strata", "TARGET_STRATA_SQL", ["bin"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_feature_jobs_match_sql(spark, sf01, odd, name, sql, key):
    for d in (sf01, odd):
        assert_matches(getattr(features, name)(spark, d), duck(getattr(features, sql), d), key, tol=1e-6)


def test_strata_edges(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (50.1,), (1000.0,), (1001.0,)], "y double")
    assert [r.b for r in df.select(B.strata_bin(F.col("y")).alias("b")).collect()] == [None, 0, 1, 6, None]


def test_stage_report_tells_what_was_added(spark, sf001):
    before = spark.createDataFrame([(1, 2.0), (2, None)], "station_id long, pm10 double")
    after = before.withColumns({"hour_sin": F.lit(0.5), "heavy_rain": F.lit(None).cast("int"), "city_encoded": F.lit(1), "season": F.lit("Winter")})
    got = {r.feature: (r.added, r.family, r.filled) for r in features.added_columns(before, after).collect()}
    assert got == {"station_id": (False, "input", 2), "pm10": (False, "input", 1), "hour_sin": (True, "cyclical", 2),
                   "heavy_rain": (True, "derived", 0), "city_encoded": (True, "encoded", 2), "season": (True, "datetime", 2)}
    whole = {r.feature: r for r in features.feature_stage_report(spark, sf001).collect()}
    assert whole["station_id"].filled == features.ingest_observations(spark, sf001).count()
    for job in (features.calendar_features, features.seasonal_flags, features.weather_bands, features.pollution_bands):
        assert all(whole[c].added for c in job(spark, sf001).columns if c not in KEY)
    assert whole["city_encoded"].family == whole["state_encoded"].family == "encoded"
