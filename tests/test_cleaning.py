import duckdb
from pyspark.sql import functions as F

from smogcast.operators import cleaning as C
from smogcast.operators.order_stats import interpolated_quantiles, order_statistics
from smogcast.plans import cleaning
from tests.oracle import assert_matches, duck

KEY = ["station_id", "ts"]


def test_single_rules_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_matches(cleaning.null_out_of_range(spark, d), duck(cleaning.NULL_OUT_OF_RANGE_SQL, d), KEY)
        assert_matches(cleaning.fix_pm_order(spark, d), duck(cleaning.FIX_PM_ORDER_SQL, d), KEY)
        assert_matches(cleaning.clamp_negatives(spark, d), duck(cleaning.CLAMP_NEGATIVES_SQL, d), KEY)


def test_caps_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_matches(cleaning.winsorize_readings(spark, d), duck(cleaning.WINSOR_CAPS_SQL, d), ["col"])


def test_audit_matches_sql(spark, sf01):
    assert_matches(cleaning.cleaning_audit(spark, sf01), duck(cleaning.CLEANING_AUDIT_SQL, sf01), ["rule", "col"])


def test_caps_of_1_to_1000(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("x"))
    caps = C.winsor_caps(df, ["x"]).first()
    assert (caps.n, caps.lower, caps.upper) == (1000, 6.0, 997.0)


def test_empty_column_has_null_caps(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    caps = C.winsor_caps(df, ["x"]).first()
    assert caps.n == 0 and caps.lower is None and caps.upper is None


def test_order_statistics_with_ties_and_weights(spark):
    rows = [("a", 1.0, 2), ("a", 1.0, 1), ("a", 5.0, 1), ("a", 3.0, 4), ("b", None, 1), ("b", 2.5, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    out = {r.g: r for r in order_statistics(df, ["g"], "v", {"r4": lambda n: n * 0 + 4, "last": lambda n: n},
                                            weight_col="w").collect()}
    assert out["a"].n == 8 and out["a"].r4 == 3.0 and out["a"]["last"] == 5.0
    assert out["b"].n == 1 and out["b"]["last"] == 2.5 and out["b"].r4 is None


def test_interpolated_quantiles_match_duckdb(spark):
    vals = [(-5.0,), (10.0,), (-25.0,), (60.0,)]
    df = spark.createDataFrame(vals, "e double")
    q = interpolated_quantiles(df, [], "e", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).first()
    assert (q.p25, q.p50, q.p75) == (-10.0, 2.5, 22.5)


def test_approx_caps_within_rank_error(spark, sf01):
    ordered = cleaning.ordered_panel(spark, sf01)
    approx = {r.col: r for r in C.winsor_caps_approx(ordered).collect()}
    pdf = ordered.select(*C.P.WINSOR_COLUMNS).toPandas()
    for col, r in approx.items():
        v = sorted(pdf[col].dropna().tolist())
        n = len(v)
        assert r.n == n
        lo_rank = int(n * 0.005) + 1
        hi_rank = n - int(n * (1.0 - 0.997))
        for cap, rank in ((r.lower, lo_rank), (r.upper, hi_rank)):
            first = v.index(cap) + 1
            last = n - v[::-1].index(cap)
            assert first - 0.001 * n <= rank <= last + 0.001 * n, (col, cap, rank, first, last)
