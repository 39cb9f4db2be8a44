import pytest
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators.splits import shared_out
from smogcast.plans import splits as sp
from tests.oracle import assert_matches, duck


def _rows(spark, n, hours=None):
    hours = hours or n
    return spark.range(n).select(
        (F.col("id") % 7).alias("station_id"),
        F.timestamp_seconds((F.col("id") % hours) * 3600).cast("timestamp_ntz").alias("ts"),
        ((F.col("id") * 37) % 400).cast("double").alias(P.TARGET)).dropDuplicates(["station_id", "ts"])


def test_split_panel_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_matches(sp.split_panel(spark, d), duck(sp.SPLIT_PANEL_SQL, d), ["station_id", "ts"])


@pytest.mark.parametrize("n,expected", [(30, (22, 4, 4)), (10, (6, 2, 2))])
def test_temporal_sizes(spark, n, expected):
    out = sp.temporal_split_of(_rows(spark, n)).groupBy("split").count().collect()
    got = {r.split: r["count"] for r in out}
    assert (got["train"], got["validation"], got["test"]) == expected


def test_temporal_order_law(spark):
    out = sp.temporal_split_of(_rows(spark, 500, hours=40))
    agg = out.groupBy("split").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    b = {r.split: r for r in agg}
    assert b["train"].hi <= b["validation"].lo and b["validation"].hi <= b["test"].lo


def test_empty_part_fails(spark):
    with pytest.raises(sp.EmptySplit):
        sp.temporal_split_of(_rows(spark, 2))


def test_stratified_sizes_and_shares(spark):
    rows = _rows(spark, 2000)
    out = sp.stratified_split_of(rows).cache()
    n = out.count()
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    import math
    t = math.ceil(0.15 * n)
    assert counts["test"] == t and counts["validation"] == math.ceil(0.15 / 0.85 * (n - t))
    per = out.groupBy("split", "_stratum").count().toPandas()
    total = out.groupBy("_stratum").count().toPandas().set_index("_stratum")["count"]
    for _, r in per.iterrows():
        expect = total[r._stratum] * counts[r.split] / n
        assert abs(r["count"] - expect) <= 1.0
    again = sp.stratified_split_of(rows)
    assert out.join(again, ["station_id", "ts"]).filter(out.split != again.split).count() == 0


@pytest.mark.parametrize("sizes,totals", [([1, 1, 1], [1, 1, 1]), ([1] * 5 + [100] * 3, [46, 46, 213]), ([7, 0, 300], [47, 47, 213]), ([], [0, 0, 0])])
def test_small_strata_get_their_share(sizes, totals):
    got = shared_out(dict(enumerate(sizes)), totals)
    assert [sum(got[i]) for i in got] == sizes and (not sizes or [sum(c) for c in zip(*got.values())] == totals)
    assert all(abs(got[i][j] - sizes[i] * t / sum(sizes)) < 1 for i in got for j, t in enumerate(totals))


def test_capped_sample_exact(spark):
    rows = _rows(spark, 1000)
    got = sp.capped_sample_of(rows, cap=100).filter("_keep")
    assert got.count() == 100
    assert sp.capped_sample_of(rows, cap=5000).filter("_keep").count() == rows.count()
