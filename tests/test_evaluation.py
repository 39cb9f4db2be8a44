import pytest
from pyspark.sql import functions as F

from smogcast.operators import metrics as M
from smogcast.plans import evaluation as ev
from tests.oracle import assert_matches, duck

CASES = [
    ("regression_metrics", "REGRESSION_METRICS_SQL", ["model", "split"]),
    ("metrics_by_category", "METRICS_BY_CATEGORY_SQL", ["model", "category"]),
    ("metrics_by_city", "METRICS_BY_CITY_SQL", ["model", "city"]),
    ("error_distribution", "ERROR_DISTRIBUTION_SQL", ["model"]),
    ("acceptance_check", "ACCEPTANCE_CHECK_SQL", ["model", "criterion"]),
    ("metrics_split_matrix", "METRICS_SPLIT_MATRIX_SQL", ["model", "metric"]),
    ("rank_models", "RANK_MODELS_SQL", ["model"]),
    ("tuning_gain_report", "TUNING_GAIN_REPORT_SQL", ["metric"]),
    ("model_leaderboard_report", "MODEL_LEADERBOARD_SQL", ["model", "split"]),
    ("calibrate_predictions", "CALIBRATE_PREDICTIONS_SQL", ["prediction_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_reports_match_sql(spark, sf01, odd, name, sql, key):
    for d in (sf01, odd):
        assert_matches(getattr(ev, name)(spark, d), duck(getattr(ev, sql), d), key, tol=1e-7)


def test_worked_metrics(spark):
    df = spark.createDataFrame([(50.0, 55.0), (100.0, 90.0), (150.0, 175.0), (200.0, 140.0)], "actual double, predicted double")
    m = M.regression_metrics(df, []).first()
    assert round(m.rmse, 4) == 32.9773 and m.mae == 25 and round(m.r2, 3) == 0.652
    assert round(m.mape, 4) == 16.6667 and (m.within_5, m.within_10, m.within_25, m.within_50) == (25, 50, 75, 75)
    d = M.error_distribution(df, []).first()
    assert d.mean == 10 and round(d.std, 4) == 31.4245 and (d.p25, d.median, d.p75) == (-10, 2.5, 22.5)
    assert d.abs_median == 17.5 and round(d.abs_p95, 2) == 54.75 and round(d.abs_p99, 2) == 58.95
    assert d.max_error == 60 and d.min_error == -25


def test_constant_actuals_r2(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "actual double, predicted double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "actual double, predicted double")
    one = spark.createDataFrame([(5.0, 4.0)], "actual double, predicted double")
    assert M.regression_metrics(exact, []).first().r2 == 1.0
    assert M.regression_metrics(off, []).first().r2 == 0.0
    assert M.regression_metrics(one, []).first().r2 is None


def test_approx_quantiles_within_rank_error(spark, sf01):
    approx = {r.model: r for r in ev.error_quantiles_approx(spark, sf01).collect()}
    pdf = ev.scored_predictions(spark, sf01).select("model", (F.col("actual") - F.col("predicted")).alias("e")).toPandas()
    for model, g in pdf.groupby("model"):
        r = approx[model]
        n = len(g)
        assert r.n == n
        for name, q, vals in (("p25", .25, g.e), ("median", .5, g.e), ("p75", .75, g.e),
                              ("abs_p95", .95, g.e.abs()), ("abs_p99", .99, g.e.abs())):
            v = sorted(vals.tolist())
            got = r[name]
            first = v.index(got) + 1
            last = n - v[::-1].index(got)
            target = q * (n - 1) + 1
            assert first - 0.01 * n <= target <= last + 0.01 * n, (model, name)
