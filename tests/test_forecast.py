import json

from pyspark.sql import functions as F
from smogcast.functions import presets as P
from smogcast.plans import scenarios as sc
from tests.oracle import assert_matches, duck

PAYLOAD_SCHEMA = ("request_id bigint, station_id bigint, requested_at timestamp_ntz, forecast_days int, "
                  "weather_json string, air_quality_json string")


def formula(df):
    # A fixed linear scorer standing in for a fitted model, so results are predictable.
    return df.withColumn("prediction", F.lit(0.5) * F.col("pm2_5") + F.lit(0.1) * F.col("pm10") + F.lit(5.0))


def _body(times, **arrays):
    return json.dumps({"latitude": 0, "hourly": {"time": times, **arrays}})


def test_scenarios_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_matches(sc.validate_scenarios(spark, d), duck(sc.VALIDATE_SCENARIOS_SQL, d), ["scenario_id"])
        assert_matches(sc.fill_sparse_scenarios(spark, d), duck(sc.FILL_SCENARIOS_SQL, d), ["scenario_id"])
