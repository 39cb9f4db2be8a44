import pytest

from smogcast.plans import load_reports as lr
from tests.oracle import assert_matches, duck

CASES = [
    ("pooled_forecast_metrics", "POOLED_FORECAST_SQL", ["horizon"]),
    ("error_by_step", "ERROR_BY_STEP_SQL", ["horizon", "step"]),
    ("error_by_lead_day", "ERROR_BY_LEAD_DAY_SQL", ["horizon", "day"]),
    ("error_trend", "ERROR_TREND_SQL", ["horizon"]),
    ("error_histogram", "ERROR_HISTOGRAM_SQL", ["horizon", "bin"]),
    ("forecast_bands", "FORECAST_BANDS_SQL", ["region", "horizon", "origin", "step", "predicted"]),
    ("generation_mix", "GENERATION_MIX_SQL", ["horizon", "source"]),
    ("forecast_tensor_store", "FORECAST_TENSORS_SQL", ["region", "horizon", "origin"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_load_reports_match_sql(spark, sf01, odd, name, sql, key):
    for d in (sf01, odd):
        assert_matches(getattr(lr, name)(spark, d), duck(getattr(lr, sql), d), key, tol=1e-7)


def test_mix_sums_to_mean(spark, sf01):
    rows = lr.generation_mix(spark, sf01).toPandas()
    for _, g in rows.groupby("horizon"):
        assert abs(g.mw.sum() - g.mean_mw.iloc[0]) < 1e-6 * max(1, g.mean_mw.iloc[0])
