"""Electricity-load series preparation: per-region series, totals, gap filling, lag features,
supervised windows, sequence splits and scaler statistics.

Every job keys its windows by ``region`` so many regional series are prepared at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import calendar as CAL
from smogcast.functions import presets as P
from smogcast.operators import series as S
from smogcast.operators.order_stats import interpolated_quantiles
from smogcast.sources.tables import read_table

KEY = ["region"]
LAG_COLUMNS = [f"lag_{k}" for k in P.LOAD_LAGS]
MEAN_COLUMNS = [f"mean_{n}" for n in P.LOAD_TRAILING]
STD_COLUMNS = [f"std_{n}" for n in P.LOAD_TRAILING]
FEATURE_COLUMNS = LAG_COLUMNS + MEAN_COLUMNS + STD_COLUMNS
CALENDAR_INPUTS = ["hour", "weekday", "month", "is_weekend", "is_night", "hour_sin", "hour_cos",
                   "weekday_sin", "weekday_cos"]


def series_of(readings: DataFrame) -> DataFrame:
    """One load per region and timestamp: repeated clock hours are summed; all-null stays null."""
    return readings.groupBy("region", "ts").agg(F.sum("load_mw").alias("load_mw"),
                                                F.count(F.lit(1)).alias("rows"))


def load_series_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_of(read_table(spark, data_dir, "load_readings"))


def combined_of(readings: DataFrame) -> DataFrame:
    """Total of every region and repeated row per timestamp; 0 when all loads are null."""
    return readings.groupBy("ts").agg(F.coalesce(F.sum("load_mw"), F.lit(0.0)).alias("total_mw"),
                                      F.countDistinct("region").alias("regions"))


def combined_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_of(read_table(spark, data_dir, "load_readings"))


def cached_combined_series(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Read-through cache: reuse the stored total series if a complete copy exists, else build it.

    A copy counts as complete only when Spark's commit marker is present, so a run stopped while
    writing rebuilds instead of reading a partial table.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        combined_load_series(spark, data_dir).orderBy("ts").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def filled_of(series: DataFrame) -> DataFrame:
    return S.interpolate_fill(series.select("region", "ts", "load_mw"), KEY, "ts", "load_mw", flag="filled")


def fill_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: straight-line interpolation over row positions, then carried to the ends."""
    return filled_of(load_series_by_region(spark, data_dir))


def lag_features_of(filled: DataFrame) -> DataFrame:
    """Lags, trailing means and deviations (previous rows only), then backward fill."""
    cols = {}
    cols.update(S.lag_columns(KEY, "ts", "load_mw", P.LOAD_LAGS))
    cols.update(S.trailing_columns(KEY, "ts", "load_mw", P.LOAD_TRAILING))
    wide = filled.select("region", "ts", "load_mw").withColumns(cols)
    ordered = wide.select("region", "ts", "load_mw", *LAG_COLUMNS, *MEAN_COLUMNS, *STD_COLUMNS)
    return S.backward_fill(ordered, KEY, "ts", FEATURE_COLUMNS)


def load_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_features_of(fill_load_gaps(spark, data_dir))


def with_load_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    hour, weekday, month = F.hour(ts), F.weekday(ts), F.month(ts)
    hs, hc = CAL.cyclic(hour, 24)
    ws, wc = CAL.cyclic(weekday, 7)
    return df.withColumns({
        "hour": hour, "weekday": weekday, "month": month, "is_weekend": CAL.is_weekend(weekday),
        "is_night": CAL.is_night(hour), "hour_sin": hs, "hour_cos": hc, "weekday_sin": ws, "weekday_cos": wc,
    })


def windows_of(features: DataFrame, lookback: int, horizon: int) -> DataFrame:
    return S.windows_ending_here(features, KEY, "ts", "load_mw", lookback, horizon)


def supervised_windows(spark: SparkSession, data_dir: str, lookback: int = 72, horizon: int = 24) -> DataFrame:
    """Per region: overlapping input windows and the following ``horizon`` loads."""
    return windows_of(load_lag_features(spark, data_dir), lookback, horizon)


def window_inputs(features: DataFrame, lookback: int) -> DataFrame:
    """Each sample's input matrix: lag, trailing and calendar columns of its ``lookback`` rows.

    Anchored on the sample's last input row; the load itself is not an input.
    """
    w = Window.partitionBy(*KEY).orderBy("ts")
    back = w.rowsBetween(-(lookback - 1), 0)
    with_cal = with_load_calendar(features)
    row = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS + CALENDAR_INPUTS])
    anchored = with_cal.select(*KEY, "ts", S.row_index(KEY, "ts").alias("_r"),
                               F.collect_list(row).over(back).alias("inputs"))
    return anchored.filter(F.col("_r") >= lookback - 1).select(
        *KEY, (F.col("_r") - (lookback - 1)).alias("sample"), F.col("ts").alias("input_end"), "inputs")


def split_of(samples: DataFrame, train: float = P.LOAD_SPLIT[0], validation: float = P.LOAD_SPLIT[1]) -> DataFrame:
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return samples.withColumn("_n", n).withColumn(
        "split",
        F.when(F.col("sample") < F.floor(F.col("_n") * train), "train")
         .when(F.col("sample") < F.floor(F.col("_n") * validation), "validation")
         .otherwise("test")).drop("_n")


def sequence_split(spark: SparkSession, data_dir: str, lookback: int = 72, horizon: int = 24) -> DataFrame:
    """Per region: first 70% of samples train, next 15% validation, the rest test (no gap)."""
    return split_of(supervised_windows(spark, data_dir, lookback, horizon)).select("region", "sample", "split")


def _sample_counts(features: DataFrame, lookback: int, horizon: int) -> DataFrame:
    """Per region: rows n, samples S = n - L - H + 1 and training samples T = floor(0.7 S)."""
    return features.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows")).select(
        *KEY, "_rows", F.greatest(F.col("_rows") - lookback - horizon + 1, F.lit(0)).alias("_samples")
    ).withColumn("_train", F.floor(F.col("_samples") * P.LOAD_SPLIT[0]).cast("long"))


def _weighted_rows(features: DataFrame, lookback: int, horizon: int) -> DataFrame:
    """Rows with their multiplicity in the training windows' inputs and in their targets.

    Row ``r`` lies in the inputs of training samples ``max(0, r-L+1) .. min(r, T-1)`` and in the
    targets of samples ``max(0, r-L-H+1) .. min(r-L, T-1)``; the counts are the weights, so the
    flattened training tensors are never materialised.
    """
    counts = _sample_counts(features, lookback, horizon)
    rows = features.withColumn("_r", S.row_index(KEY, "ts")).join(counts, KEY)
    r, t = F.col("_r"), F.col("_train")
    w_in = F.least(r, t - 1) - F.greatest(F.lit(0), r - lookback + 1) + 1
    w_tg = F.least(r - lookback, t - 1) - F.greatest(F.lit(0), r - lookback - horizon + 1) + 1
    return rows.withColumn("_w_in", F.greatest(w_in, F.lit(0))).withColumn("_w_tg", F.greatest(w_tg, F.lit(0)))


def robust_scaler_of(features: DataFrame, lookback: int = 72, horizon: int = 24) -> DataFrame:
    weighted = _weighted_rows(features, lookback, horizon).filter(F.col("_w_in") > 0)
    long = weighted.select(*KEY, "_w_in", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS
    ])).alias("kv")).select(*KEY, "kv.feature", "kv.value", "_w_in")
    q = interpolated_quantiles(long, KEY + ["feature"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75},
                               weight_col="_w_in")
    iqr = F.col("q75") - F.col("q25")
    return q.select(*KEY, "feature", "q25", "median", "q75",
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def robust_scaler_fit(spark: SparkSession, data_dir: str, lookback: int = 72, horizon: int = 24) -> DataFrame:
    """Median and IQR of each window feature per region, over the training windows."""
    return robust_scaler_of(load_lag_features(spark, data_dir), lookback, horizon)


def target_scaler_of(features: DataFrame, lookback: int = 72, horizon: int = 24) -> DataFrame:
    weighted = _weighted_rows(features, lookback, horizon).filter(F.col("_w_tg") > 0)
    y, w = F.col("load_mw"), F.col("_w_tg")
    first = weighted.groupBy(*KEY).agg((F.sum(y * w) / F.sum(w)).alias("mean"), F.sum(w).alias("values"))
    dev = weighted.join(first, KEY).groupBy(*KEY, "mean", "values").agg(
        F.sqrt(F.sum(w * (y - F.col("mean")) * (y - F.col("mean"))) / F.first("values")).alias("std"))
    return dev.select(*KEY, "mean", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("std"),
                      F.col("values").cast("bigint").alias("values"))


def target_scaler_fit(spark: SparkSession, data_dir: str, lookback: int = 72, horizon: int = 24) -> DataFrame:
    """Mean and population deviation of the training targets per region."""
    return target_scaler_of(load_lag_features(spark, data_dir), lookback, horizon)


def latest_rows_of(filled: DataFrame, lookback: int) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy(F.col("ts").desc())
    return filled.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= lookback) \
                 .select("region", "ts", "rank", "load_mw")


def latest_lookback_rows(spark: SparkSession, data_dir: str, lookback: int = 72) -> DataFrame:
    """The ``lookback`` most recent rows per region (a ranked top-k, planned as a group limit)."""
    return latest_rows_of(fill_load_gaps(spark, data_dir), lookback)


def recent_sample_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample numbers kept for the long presets: the latest ``cap`` samples of each region.

    Sample numbers follow from the region's row count alone, so they are generated from one
    count per region instead of building the windows.
    """
    features = load_lag_features(spark, data_dir)
    counts = features.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows"))
    parts = []
    for name, lookback, horizon, cap in P.LOAD_PRESETS:
        if cap is None:
            continue
        samples = F.col("_rows") - lookback - horizon + 1
        first = F.greatest(samples - cap, F.lit(0))
        parts.append(counts.filter(samples > 0).select(
            F.lit(name).alias("preset"), "region",
            F.explode(F.sequence(first.cast("int"), (samples - 1).cast("int"))).alias("sample")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _oracle_sql():
    by_region = """
SELECT region, ts, sum(load_mw) AS load_mw, count(*) AS rows FROM load_readings GROUP BY region, ts"""
    combined = """
SELECT ts, coalesce(sum(load_mw), 0.0) AS total_mw, count(DISTINCT region) AS regions FROM load_readings GROUP BY ts"""
    filled = f"""
WITH s AS (SELECT region, ts, load_mw, row_number() OVER (PARTITION BY region ORDER BY ts) AS pos FROM ({by_region})),
k AS (SELECT *,
  max(CASE WHEN load_mw IS NOT NULL THEN pos END) OVER (PARTITION BY region ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
  min(CASE WHEN load_mw IS NOT NULL THEN pos END) OVER (PARTITION BY region ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1
  FROM s),
v AS (SELECT k.*, a.load_mw AS v0, b.load_mw AS v1 FROM k
  LEFT JOIN s a ON a.region = k.region AND a.pos = k.p0 LEFT JOIN s b ON b.region = k.region AND b.pos = k.p1)
SELECT region, ts,
  CASE WHEN load_mw IS NOT NULL THEN load_mw
       WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN v0 + (v1 - v0) * (pos - p0)::DOUBLE / (p1 - p0)::DOUBLE
       WHEN p0 IS NOT NULL THEN v0 ELSE v1 END AS load_mw,
  load_mw IS NULL AS filled
FROM v"""
    w = "PARTITION BY region ORDER BY ts"
    lags = ",\n  ".join(f"lag(load_mw, {k}) OVER ({w}) AS lag_{k}" for k in P.LOAD_LAGS)
    means = ",\n  ".join(f"avg(load_mw) OVER ({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS mean_{n}"
                         for n in P.LOAD_TRAILING)
    stds = ",\n  ".join(f"stddev_samp(load_mw) OVER ({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS std_{n}"
                        for n in P.LOAD_TRAILING)
    bfill = ",\n  ".join(
        f"coalesce({c}, first({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
        for c in FEATURE_COLUMNS)
    lagged = f"""
SELECT region, ts, load_mw,
  {bfill}
FROM (SELECT region, ts, load_mw,
  {lags},
  {means},
  {stds}
  FROM ({filled}))"""
    windows = f"""
WITH f AS (SELECT *, row_number() OVER ({w}) - 1 AS r, count(*) OVER (PARTITION BY region) AS n FROM ({lagged}))
SELECT a.region, (a.r - 71)::INT AS sample, s.ts AS input_start, a.ts AS input_end,
  (SELECT list(b.load_mw ORDER BY b.r) FROM f b WHERE b.region = a.region AND b.r BETWEEN a.r + 1 AND a.r + 24) AS targets
FROM f a JOIN f s ON s.region = a.region AND s.r = a.r - 71
WHERE a.r >= 71 AND a.r + 24 <= a.n - 1"""
    split = f"""
SELECT region, sample, CASE WHEN sample < floor(n * 0.70::DOUBLE) THEN 'train' WHEN sample < floor(n * 0.85::DOUBLE) THEN 'validation'
  ELSE 'test' END AS split
FROM (SELECT region, sample, count(*) OVER (PARTITION BY region) AS n FROM ({windows}))"""
    weights = f"""
WITH f AS (SELECT *, row_number() OVER ({w}) - 1 AS r FROM ({lagged})),
c AS (SELECT region, floor(greatest(count(*) - 72 - 24 + 1, 0) * 0.70::DOUBLE)::BIGINT AS t FROM f GROUP BY region)
SELECT f.*, c.t, greatest(least(r, t - 1) - greatest(0, r - 71) + 1, 0) AS w_in,
  greatest(least(r - 72, t - 1) - greatest(0, r - 72 - 24 + 1) + 1, 0) AS w_tg
FROM f JOIN c USING (region)"""
    unions = " UNION ALL ".join(f"SELECT region, '{c}' AS feature, {c} AS value, w_in FROM wr" for c in FEATURE_COLUMNS)
    robust = f"""
WITH wr AS ({weights}), l AS ({unions}),
e AS (SELECT region, feature, value FROM l, range(w_in) WHERE w_in > 0)
SELECT region, feature, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q75,
  CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
       ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END AS scale
FROM e GROUP BY region, feature"""
    target = f"""
WITH wr AS ({weights}), e AS (SELECT region, load_mw FROM wr, range(w_tg) WHERE w_tg > 0)
SELECT region, avg(load_mw) AS mean, CASE WHEN stddev_pop(load_mw) = 0 THEN 1.0 ELSE stddev_pop(load_mw) END AS std,
  count(*) AS values
FROM e GROUP BY region"""
    latest = f"""
SELECT region, ts, rank, load_mw FROM (
  SELECT region, ts, load_mw, row_number() OVER (PARTITION BY region ORDER BY ts DESC)::INT AS rank FROM ({filled}))
WHERE rank <= 72"""
    cap_parts = []
    for name, lookback, horizon, cap in P.LOAD_PRESETS:
        if cap is None:
            continue
        cap_parts.append(f"""
SELECT '{name}' AS preset, region, s::INT AS sample FROM (
  SELECT region, count(*) - {lookback} - {horizon} + 1 AS m FROM ({by_region}) GROUP BY region) c,
  range(greatest(m - {cap}, 0), m) t(s) WHERE m > 0""")
    cap_sql = " UNION ALL ".join(cap_parts)
    return by_region, combined, filled, lagged, windows, split, robust, target, latest, cap_sql


# Reference SQL (DuckDB) for the load-series jobs (default lookback 72 and horizon 24).
(LOAD_SERIES_SQL, COMBINED_LOAD_SQL, FILLED_LOAD_SQL, LOAD_LAG_FEATURES_SQL, SUPERVISED_WINDOWS_SQL,
 SEQUENCE_SPLIT_SQL, ROBUST_SCALER_SQL, TARGET_SCALER_SQL, LATEST_LOOKBACK_SQL, RECENT_SAMPLE_CAP_SQL) = _oracle_sql()
