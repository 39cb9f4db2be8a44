"""Train/validation/test splits of the labelled panel and the capped stratified sample."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import bands as B
from smogcast.functions import presets as P
from smogcast.operators import splits as S
from smogcast.plans.panel import ingest_observations

KEY = ["station_id", "ts"]
PARTS = ["train", "validation", "test"]
TEST_SIZE = 0.15
VALIDATION_SIZE = 0.15
SAMPLE_CAP = 500_000


class EmptySplit(ValueError):
    """A split part would hold no rows."""


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_observations(spark, data_dir).filter(F.col(P.TARGET).isNotNull())


def temporal_split_of(rows: DataFrame, test_size: float = TEST_SIZE, validation_size: float = VALIDATION_SIZE) -> DataFrame:
    """Label rows in global ``(ts, station_id)`` order: the last ``round(0.15 n)`` test, the
    ``round(0.15 n)`` before them validation, the rest train (Python's half-to-even rounding)."""
    n = rows.count()
    m_test, m_val = round(test_size * n), round(validation_size * n)
    n_train = n - m_test - m_val
    if min(n_train, m_val, m_test) <= 0:
        raise EmptySplit(f"split of {n} rows gives train {n_train}, validation {m_val}, test {m_test}")
    g = rows.withColumn("_g", F.lit(0))
    spark = rows.sparkSession
    cuts = spark.createDataFrame([(0, "train", n_train), (0, "validation", n_train + m_val)],
                                 "_g int, cut string, rank long")
    # Hours are the buckets: one count per distinct hour, only the boundary hours are numbered.
    keys = S.cut_keys(g, "_g", ["ts", "station_id"], F.col("ts"), cuts)
    bounds = {0: [keys[(0, "train")], keys[(0, "validation")]]}
    return g.withColumn("split", S.label_by_cuts(g, "_g", ["ts", "station_id"], bounds, PARTS)).drop("_g")


def split_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global time-ordered split of the labelled panel into train, validation and test."""
    return temporal_split_of(labelled_panel(spark, data_dir)).select(*KEY, "split")


def split_report(split_rows: DataFrame, method: str) -> DataFrame:
    """Per part: rows, share, label mean, sample deviation, extremes and share above 300."""
    y = F.col(P.TARGET)
    per = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"),
        F.min(y).alias("min"), F.max(y).alias("max"),
        (F.lit(100.0) * F.avg(F.when(y > 300, 1.0).otherwise(0.0))).alias("above_300_pct"))
    total = split_rows.agg(F.count(F.lit(1)).alias("_n"))
    from smogcast.operators.combine import side_by_side

    return side_by_side(per, total).select(
        "split", "rows", (F.lit(100.0) * F.col("rows") / F.col("_n")).alias("share"), "mean", "std", "min", "max",
        "above_300_pct", F.lit(method).alias("method"))


def write_split(spark: SparkSession, data_dir: str, out_dir: str, method: str = "temporal") -> DataFrame:
    """Write the labelled panel partitioned by split (part pruning on read) and the report."""
    rows = labelled_panel(spark, data_dir)
    labelled = temporal_split_of(rows) if method == "temporal" else stratified_split_of(rows)
    labelled.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/parts")
    stored = spark.read.parquet(f"{out_dir}/parts")
    split_report(stored, method).write.mode("overwrite").json(f"{out_dir}/report")
    return stored


def _strata(rows: DataFrame, stratify: bool) -> DataFrame:
    code = F.coalesce(B.strata_bin(F.col(P.TARGET)), F.lit(-1)) if stratify else F.lit(0)
    return rows.withColumn("_stratum", code.cast("int"))


def stratified_split_of(rows: DataFrame, seed: int = P.SEED, stratify: bool = True,
                        test_size: float = TEST_SIZE, validation_size: float = VALIDATION_SIZE) -> DataFrame:
    """Seeded random split with exact part sizes; strata keep their overall share per part.

    Rows are ordered within each stratum by a seeded hash of the key; each stratum's quota per part
    is its proportional share rounded down or up.
    """
    spark = rows.sparkSession
    st = _strata(rows, stratify).withColumn("_h", S.seeded_hash(KEY, seed))
    sizes = {r["_stratum"]: r["count"] for r in st.groupBy("_stratum").count().collect()}
    n = sum(sizes.values())
    n_test = math.ceil(test_size * n)
    n_val = math.ceil(validation_size / (1 - test_size) * (n - n_test))
    cut_rows = []
    for s, (test, validation, _) in S.shared_out(sizes, [n_test, n_val, n - n_test - n_val]).items():
        if test > 0:
            cut_rows.append((s, "test", test))
        if validation > 0:
            cut_rows.append((s, "validation", test + validation))
    cuts = spark.createDataFrame(cut_rows, "_stratum int, cut string, rank long")
    keys = S.cut_keys(st, "_stratum", ["_h", *KEY], S.hash_bucket(F.col("_h")), cuts) if cut_rows else {}
    bounds = {s: [keys.get((s, "test")), keys.get((s, "validation"))] for s in sizes}
    return st.withColumn("split", S.label_by_cuts(st, "_stratum", ["_h", *KEY], bounds,
                                                  ["test", "validation", "train"])).drop("_h")


def stratified_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split_of(labelled_panel(spark, data_dir)).select(*KEY, "split")


def stratum_report(split_rows: DataFrame) -> DataFrame:
    """Per part and stratum: rows and share of the part."""
    per = split_rows.groupBy("split", "_stratum").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    return per.withColumn("share", F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def capped_sample_of(rows: DataFrame, cap: int = SAMPLE_CAP, seed: int = P.SEED) -> DataFrame:
    """All rows when ``n <= cap``, else exactly ``cap`` rows with strata in proportion."""
    spark = rows.sparkSession
    st = _strata(rows, True).withColumn("_h", S.seeded_hash(KEY, seed))
    sizes = {r["_stratum"]: r["count"] for r in st.groupBy("_stratum").count().collect()}
    n = sum(sizes.values())
    if n <= cap:
        return st.withColumn("_keep", F.lit(True))
    quota = S.largest_remainder(cap, sizes)
    cut_rows = [(s, "keep", q) for s, q in quota.items() if q > 0]
    cuts = spark.createDataFrame(cut_rows, "_stratum int, cut string, rank long")
    keys = S.cut_keys(st, "_stratum", ["_h", *KEY], S.hash_bucket(F.col("_h")), cuts)
    bounds = {s: [keys.get((s, "keep"))] for s in sizes}
    label = S.label_by_cuts(st, "_stratum", ["_h", *KEY], bounds, ["keep", "drop"])
    return st.withColumn("_keep", label == "keep")


def capped_stratified_sample(spark: SparkSession, data_dir: str, cap: int = SAMPLE_CAP) -> DataFrame:
    sample = capped_sample_of(labelled_panel(spark, data_dir), cap)
    return sample.filter("_keep").select(*KEY, B.strata_bin(F.col(P.TARGET)).alias("bin"))


def _oracle_sql():
    from smogcast.plans.panel import OBSERVATION_PANEL_SQL

    return f"""
WITH l AS (SELECT station_id, ts FROM ({OBSERVATION_PANEL_SQL}) WHERE us_aqi IS NOT NULL),
r AS (SELECT station_id, ts, row_number() OVER (ORDER BY ts, station_id) AS rn, count(*) OVER () AS n FROM l),
m AS (SELECT *, round_even(0.15::DOUBLE * n, 0) AS k FROM r)
SELECT station_id, ts, CASE WHEN rn <= n - 2 * k THEN 'train' WHEN rn <= n - k THEN 'validation' ELSE 'test' END AS split
FROM m"""


# Reference SQL (DuckDB) for the temporal split.
SPLIT_PANEL_SQL = _oracle_sql()
