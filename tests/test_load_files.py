from datetime import datetime, timedelta

from pyspark.sql import functions as F

from smogcast.plans import load_files, load_series
from tests.oracle import assert_matches, duck


def test_series_equals_sql(spark, sf001):
    assert_matches(load_files.ingest_load_files(spark, sf001), duck(load_files.LOAD_FILE_SERIES_SQL, sf001), ["region", "ts"])


def test_lines_of_any_shape(spark, tmp_path):
    # Made-up file contents.
    text = ' \r\n\nTime,Load\r\n\n"2024-01-01 00:00:00" ,\t"5.5",x\r\n2024-01-01 00:00:00,4\n2024-01-01 01:00:00,1e3\n2024-02-30 00:00:00,1\n2024-01-01,2\n2024-01-01 02:00:00'
    rows = [(1, "a", text), (2, "a", "2024-01-01 00:00:00,9\n2024-01-01 02:00:00,-.5"), (3, "b", ""), (4, "b", None), (5, "b", "only a header")]
    folder = str(tmp_path / "out")
    got = load_files.ingest_files(spark.createDataFrame(rows, "file_id long, region string, content string"), folder)
    day = datetime(2024, 1, 1)
    assert {(r.region, r.ts, r.load_mw, r.lines) for r in got.collect()} == {
        ("a", day, 9.5, 2), ("a", day + timedelta(hours=1), None, 1), ("a", day + timedelta(hours=2), -0.5, 2)}
    rejected = spark.read.parquet(f"{folder}/rejected_lines").collect()
    assert {(r.file_id, r.line, r.text) for r in rejected} == {(1, 8, "2024-02-30 00:00:00,1"), (1, 9, "2024-01-01,2")}
    assert load_series.load_series_by_region(spark, folder).count() == 3


def _loads(spark, hours: int):
    """Two regions with a daily and a weekly rhythm and some holes, made up for the test."""
    n = F.col("id")
    ts = (F.lit(datetime(2023, 1, 1)) + F.make_dt_interval(hours=n)).cast("timestamp_ntz")
    load = 1000 + 300 * F.sin(n / 24 * 6.2832) + F.when(F.weekday(ts) >= 5, -200).otherwise(0) + F.pmod(F.xxhash64(n), F.lit(50))
    rows = spark.range(hours).select(ts.alias("ts"), F.when(n % 97 > 2, load).alias("load_mw"), (n % 89 != 0).alias("there"))
    big, small = rows.withColumn("region", F.lit("big")), rows.withColumn("region", F.lit("small")).withColumn("load_mw", F.col("load_mw") / 10)
    return big.unionByName(small.where("ts >= '2023-09-10'")).where("there").select("region", "ts", "load_mw")


def test_backtest_knows_only_the_past(spark):
    loads = _loads(spark, 24 * 310)
    rows = load_files.backtest(loads, origins=2).toPandas()
    first, second = datetime(2023, 9, 30, 23), datetime(2023, 8, 31, 23)
    assert rows.groupby(["region", "origin"]).size().to_dict() == {("big", first): 720, ("big", second): 720, ("small", first): 720}
    known = rows.dropna(subset=["actual"])
    seen = loads.where("load_mw is not null").toPandas().sort_values("ts")
    at_origin = {(r, o): seen[(seen.region == r) & (seen.ts <= o)].load_mw.iloc[-1] for r, o in known.groupby(["region", "origin"]).groups}
    last = known.apply(lambda r: at_origin[r.region, r.origin], axis=1)
    assert (known.predicted - known.actual).abs().mean() < 0.5 * (last - known.actual).abs().mean()

    later = loads.withColumn("load_mw", F.when(F.col("ts") > F.lit(second), F.col("load_mw") * 3 + 7).otherwise(F.col("load_mw")))
    changed = load_files.backtest(later.where("ts <> '2023-09-01'"), origins=2).toPandas()
    key = ["region", "origin", "step"]
    both = rows[rows.origin == second].merge(changed, on=key)
    assert len(both) == 720 and (both.predicted_x == both.predicted_y).all() and both.naive_x.equals(both.naive_y)


def test_backtest_of_no_or_short_series(spark):
    loads = _loads(spark, 24 * 40)
    assert load_files.backtest(loads.limit(0)).count() == 0
    assert load_files.backtest(loads).count() == 0
