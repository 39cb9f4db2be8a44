"""Feature jobs over the observation panel: calendar parts, bands, flags, codes and the index.

Every per-row feature is a native column expression, so the whole feature table is one
projection over the panel (plus a broadcast join to the small city dimension and dictionaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import aqi as AQ
from smogcast.functions import bands as B
from smogcast.functions import calendar as CAL
from smogcast.functions import presets as P
from smogcast.operators.combine import side_by_side
from smogcast.operators.encoding import apply_dictionary, fit_dictionary
from smogcast.operators.order_stats import interpolated_quantiles
from smogcast.operators.ranking import fractional_rank
from smogcast.plans.panel import ingest_observations
from smogcast.session import state_dir
from smogcast.sources.tables import read_table

KEY = ["station_id", "ts"]

CALENDAR_COLUMNS = ["year", "month", "day", "hour", "weekday", "day_name", "week_of_year", "quarter",
                    "day_of_year", "month_sin", "month_cos", "week_sin", "week_cos", "hour_sin",
                    "hour_cos", "weekday_sin", "weekday_cos", "is_weekend", "is_night"]
# Columns narrowed to int32 in the feature table.
INT_COLUMNS = ["year", "month", "day", "hour", "weekday", "week_of_year", "quarter", "day_of_year",
               "is_weekend", "is_night", "is_raining", "heavy_rain", "festival_period",
               "crop_burning_season"]


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    cal = CAL.calendar_columns(F.col(ts))
    df = df.withColumns(cal)
    df = df.withColumns(CAL.cyclic_columns(F.col("month"), F.col("week_of_year"), F.col("hour"), F.col("weekday")))
    return df.withColumns({"is_weekend": CAL.is_weekend(F.col("weekday")), "is_night": CAL.is_night(F.col("hour"))})


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, cyclical pairs and weekend/night flags for every panel hour."""
    return with_calendar(ingest_observations(spark, data_dir).select(*KEY)).select(*KEY, *CALENDAR_COLUMNS)


def with_seasonal_flags(df: DataFrame, cities: DataFrame, ts: str = "ts") -> DataFrame:
    """Season, time of day, festival and crop-burning flags; ``cities`` is broadcast (fixed size)."""
    zone = cities.select("city", F.col("agri_burning_zone").alias("_zone"))
    month, day, hour = F.month(ts), F.dayofmonth(ts), F.hour(ts)
    return (df.join(F.broadcast(zone), "city", "left")
              .withColumns({
                  "season": CAL.season(month),
                  "time_of_day": CAL.time_of_day(hour),
                  "festival_period": CAL.festival_period(month, day),
                  "crop_burning_season": CAL.crop_burning_season(month, F.col("_zone")),
              }).drop("_zone"))


def seasonal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = ingest_observations(spark, data_dir).select(*KEY, "city")
    cities = read_table(spark, data_dir, "cities")
    return with_seasonal_flags(panel, cities).select(*KEY, "season", "time_of_day", "festival_period",
                                                      "crop_burning_season")


def with_weather_bands(df: DataFrame) -> DataFrame:
    is_raining, heavy = B.rain_flags(F.col("precipitation"))
    return df.withColumns({
        "humidity_category": B.humidity_category(F.col("relative_humidity_2m")),
        "wind_category": B.wind_category(F.col("wind_gusts_10m")),
        "is_raining": is_raining,
        "heavy_rain": heavy,
    })


def weather_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_weather_bands(ingest_observations(spark, data_dir)).select(
        *KEY, "humidity_category", "wind_category", "is_raining", "heavy_rain")


def with_pollution_bands(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "aqi_category": B.us_category(F.col("us_aqi")),
        "pm25_category_india": B.pm25_category_india(F.col("pm2_5")),
    })


def pollution_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_pollution_bands(ingest_observations(spark, data_dir)).select(
        *KEY, "aqi_category", "pm25_category_india")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionaries of city and state over the panel."""
    return fit_dictionary(ingest_observations(spark, data_dir), ["city", "state"])


def with_indian_aqi(df: DataFrame, pm25: str = "pm2_5", pm10: str = "pm10") -> DataFrame:
    df = df.withColumns({
        "pm25_subindex": AQ.pm25_subindex(F.col(pm25)),
        "pm10_subindex": AQ.pm10_subindex(F.col(pm10)),
    }).withColumn("aqi", F.greatest("pm25_subindex", "pm10_subindex"))
    cat = B.indian_category(F.col("aqi"))
    return df.withColumns({"category": cat["category"], "emoji": cat["emoji"], "color": cat["color"]})


def indian_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indian index with its sub-indices and category for every panel hour."""
    panel = ingest_observations(spark, data_dir).select(*KEY, "pm2_5", "pm10")
    return with_indian_aqi(panel).select(*KEY, "pm25_subindex", "pm10_subindex", "aqi", "category",
                                         "emoji", "color")


def daily_aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and date: mean, max and min Indian AQI over the city's station-hours.

    A grouped aggregate with map-side partial sums, so a city holding a large share of the rows
    is reduced before the shuffle.
    """
    panel = ingest_observations(spark, data_dir).select("city", "ts", "pm2_5", "pm10")
    idx = panel.filter(F.col("city").isNotNull()).withColumn("aqi", AQ.indian_aqi(F.col("pm2_5"), F.col("pm10")))
    daily = idx.groupBy("city", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("aqi").alias("_avg"),
        F.max("aqi").alias("_max"), F.min("aqi").alias("_min"))
    cat = B.indian_category(F.col("_avg"))
    return daily.select(
        "city", "date", "hours", AQ.round1(F.col("_avg")).alias("avg_aqi"),
        AQ.round1(F.col("_max")).alias("max_aqi"), AQ.round1(F.col("_min")).alias("min_aqi"),
        cat["category"].alias("category"), cat["emoji"].alias("emoji"), cat["color"].alias("color"))


CORRELATION_FEATURES = ["latitude", "longitude", "is_day"] + P.WEATHER_DOUBLES + P.POLLUTANTS


def correlation_table(df: DataFrame, features: list[str], target: str = P.TARGET) -> DataFrame:
    """``(feature, score)``: |Pearson r| over complete pairs; null under two pairs or a constant side.

    One aggregate computes every feature's moments together. A deviation of 0 leaves no correlation.
    """
    aggs = []
    for f in features:
        x, y = F.col(f).cast("double"), F.col(target).cast("double")
        xs, ys = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        aggs.append(F.abs(F.try_divide(F.covar_pop(x, y), F.stddev_pop(xs) * F.stddev_pop(ys))).alias(f))
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("score")) for f in features]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.feature", "r.score")


def correlation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = ingest_observations(spark, data_dir)
    return fractional_rank(correlation_table(panel, CORRELATION_FEATURES), "score", "rank")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_observations(spark, data_dir).filter(F.col(P.TARGET).isNotNull())


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range in time, centre, spread and very-high share of the label (exact median)."""
    rows = labelled(spark, data_dir).select("ts", P.TARGET)
    y = F.col(P.TARGET)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"), F.min(y).alias("min"), F.max(y).alias("max"),
        F.count_if(y > 300).alias("above_300"))
    med = interpolated_quantiles(rows, [], P.TARGET, {"median": 0.5}).select("median")
    return side_by_side(stats, med).select(
        "n", "first_ts", "last_ts", "mean", "median", "std", "min", "max", "above_300",
        (F.lit(100.0) * F.col("above_300") / F.col("n")).alias("above_300_pct"))


def target_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled(spark, data_dir).select(B.strata_bin(F.col(P.TARGET)).alias("bin"))
    counts = rows.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return side_by_side(counts, total).select(
        "bin", "count", (F.lit(100.0) * F.col("count") / F.col("_n")).alias("share"))


def build_feature_table(cleaned: DataFrame, cities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Widen a cleaned panel: calendar, cyclical codes, bands, flags, codes, fixed types."""
    df = with_calendar(cleaned)
    df = with_seasonal_flags(df, cities)
    df = with_weather_bands(df)
    df = with_pollution_bands(df)
    df = apply_dictionary(df, dictionary, "city")
    df = apply_dictionary(df, dictionary, "state")
    casts = {c: F.col(c).cast("int") for c in INT_COLUMNS if c in df.columns}
    casts.update({f.name: F.col(f.name).cast("float") for f in df.schema.fields
                  if f.dataType.typeName() == "double"})
    return df.withColumns(casts)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table over the cleaned panel."""
    from smogcast.plans.cleaning import clean_observations

    cleaned = clean_observations(spark, data_dir)
    dictionary = fit_dictionary(cleaned, ["city", "state"])
    return build_feature_table(cleaned, read_table(spark, data_dir, "cities"), dictionary)


def feature_family(name: str) -> str:
    """The kind of an added feature, told by its name."""
    if name.endswith("_encoded"):
        return "encoded"
    if name.endswith(("_sin", "_cos")):
        return "cyclical"
    return "derived" if name in P.DERIVED_FEATURES else "datetime"


def added_columns(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per column of ``after``: whether ``before`` lacks it, its family, and how many rows fill it."""
    filled = after.agg(*[F.count(F.col(c)).alias(c) for c in after.columns])
    rows = []
    for c in after.columns:
        added = c not in before.columns
        rows.append(F.struct(F.lit(c).alias("feature"), F.lit(added).alias("added"),
                             F.lit(feature_family(c) if added else "input").alias("family"), F.col(c).alias("filled")))
    return filled.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def feature_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the feature stage added to the cleaned panel; a summary by family is stored as JSON beside the rows."""
    from smogcast.plans.cleaning import clean_observations

    cleaned = clean_observations(spark, data_dir)
    dictionary = fit_dictionary(cleaned, ["city", "state"])
    table = build_feature_table(cleaned, read_table(spark, data_dir, "cities"), dictionary)
    folder = state_dir(spark, "feature-stage-report")
    added_columns(cleaned, table).write.parquet(f"{folder}/columns")
    stored = spark.read.parquet(f"{folder}/columns")
    families = stored.filter("added").groupBy("family").agg(F.sort_array(F.collect_list("feature")).alias("names"))
    by_family = families.agg(F.map_from_entries(F.collect_list(F.struct("family", "names"))).alias("added_by_family"))
    rows = stored.filter("feature = 'station_id'").select(F.col("filled").alias("rows"))
    before, after = len(cleaned.columns), len(table.columns)
    side_by_side(rows, by_family).select(
        "rows", F.lit(before).alias("columns_before"), F.lit(after).alias("columns_after"),
        F.lit(after - before).alias("new_columns"), "added_by_family").write.json(f"{folder}/summary")
    return stored


def _oracle_sql():
    from smogcast.plans.panel import OBSERVATION_PANEL_SQL as PANEL

    cal = f"""
SELECT station_id, ts, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
       hour(ts)::INT AS hour, isodow(ts)::INT - 1 AS weekday, dayname(ts) AS day_name,
       weekofyear(ts)::INT AS week_of_year, quarter(ts)::INT AS quarter, dayofyear(ts)::INT AS day_of_year,
       sin(2*pi()*month(ts)/12) AS month_sin, cos(2*pi()*month(ts)/12) AS month_cos,
       sin(2*pi()*weekofyear(ts)/52) AS week_sin, cos(2*pi()*weekofyear(ts)/52) AS week_cos,
       sin(2*pi()*hour(ts)/24) AS hour_sin, cos(2*pi()*hour(ts)/24) AS hour_cos,
       sin(2*pi()*(isodow(ts) - 1)/7) AS weekday_sin, cos(2*pi()*(isodow(ts) - 1)/7) AS weekday_cos,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END AS is_night
FROM ({PANEL})"""
    seasonal = f"""
SELECT p.station_id, p.ts,
  CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Summer'
       WHEN month(ts) IN (6, 7, 8, 9) THEN 'Monsoon' ELSE 'Post_Monsoon' END AS season,
  CASE WHEN hour(ts) >= 5 AND hour(ts) < 9 THEN 'Early_Morning' WHEN hour(ts) >= 9 AND hour(ts) < 12 THEN 'Morning'
       WHEN hour(ts) >= 12 AND hour(ts) < 15 THEN 'Afternoon' WHEN hour(ts) >= 15 AND hour(ts) < 18 THEN 'Evening'
       WHEN hour(ts) >= 18 AND hour(ts) < 21 THEN 'Night' ELSE 'Late_Night' END AS time_of_day,
  CASE WHEN month(ts) * 100 + day(ts) BETWEEN 1015 AND 1115 THEN 1 ELSE 0 END AS festival_period,
  CASE WHEN coalesce(c.agri_burning_zone, false) AND month(ts) IN (10, 11) THEN 1 ELSE 0 END AS crop_burning_season
FROM ({PANEL}) p LEFT JOIN cities c ON c.city = p.city"""
    weather = f"""
SELECT station_id, ts,
  CASE WHEN relative_humidity_2m IS NULL THEN NULL WHEN relative_humidity_2m < 30 THEN 'Dry'
       WHEN relative_humidity_2m < 60 THEN 'Comfortable' WHEN relative_humidity_2m < 80 THEN 'Humid'
       ELSE 'Very_Humid' END AS humidity_category,
  CASE WHEN wind_gusts_10m IS NULL THEN NULL WHEN wind_gusts_10m < 5 THEN 'Calm' WHEN wind_gusts_10m < 15 THEN 'Light'
       WHEN wind_gusts_10m < 30 THEN 'Moderate' WHEN wind_gusts_10m < 50 THEN 'Strong' ELSE 'Very_Strong' END AS wind_category,
  CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS is_raining,
  CASE WHEN precipitation > 7.5 THEN 1 ELSE 0 END AS heavy_rain
FROM ({PANEL})"""
    pollution = f"""
SELECT station_id, ts,
  CASE WHEN us_aqi IS NULL THEN NULL WHEN us_aqi <= 50 THEN 'Good' WHEN us_aqi <= 100 THEN 'Moderate'
       WHEN us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN us_aqi <= 200 THEN 'Unhealthy'
       WHEN us_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category,
  CASE WHEN pm2_5 IS NULL THEN NULL WHEN pm2_5 <= 30 THEN 'Good' WHEN pm2_5 <= 60 THEN 'Satisfactory'
       WHEN pm2_5 <= 90 THEN 'Moderate' WHEN pm2_5 <= 120 THEN 'Poor' WHEN pm2_5 <= 250 THEN 'Very_Poor'
       ELSE 'Severe' END AS pm25_category_india
FROM ({PANEL})"""
    label = f"""
SELECT 'city' AS col, city AS value, (row_number() OVER (ORDER BY city COLLATE "C") - 1)::INT AS code
FROM (SELECT DISTINCT city FROM ({PANEL}) WHERE city IS NOT NULL)
UNION ALL
SELECT 'state', state, (row_number() OVER (ORDER BY state COLLATE "C") - 1)::INT
FROM (SELECT DISTINCT state FROM ({PANEL}) WHERE state IS NOT NULL)"""

    def sub(c, bps):
        parts = " ".join(
            f"WHEN {c} >= {lo} AND {c} <= {hi} THEN {ilo} + ({ihi} - {ilo}) * ({c} - {lo}) / ({hi} - {lo})"
            for lo, hi, ilo, ihi in bps)
        last = bps[-1]
        return (f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 {parts} "
                f"WHEN {c} > {last[1]} THEN {last[3]} + ({c} - {last[1]}) * 1.5 ELSE 0.0 END)::DOUBLE")

    def cat(x, what):
        idx = {"category": 1, "emoji": 2, "color": 3}[what]
        whens = " ".join(f"WHEN {x} <= {b[0]} THEN '{b[idx]}'" for b in P.INDIAN_CATEGORIES if b[0] is not None)
        return f"CASE WHEN {x} IS NULL THEN NULL {whens} ELSE '{P.INDIAN_CATEGORIES[-1][idx]}' END"

    index = f"""
SELECT station_id, ts, pm25_subindex, pm10_subindex, greatest(pm25_subindex, pm10_subindex) AS aqi,
  {cat('greatest(pm25_subindex, pm10_subindex)', 'category')} AS category,
  {cat('greatest(pm25_subindex, pm10_subindex)', 'emoji')} AS emoji,
  {cat('greatest(pm25_subindex, pm10_subindex)', 'color')} AS color
FROM (SELECT station_id, ts, {sub('pm2_5', P.PM25_BREAKPOINTS)} AS pm25_subindex,
             {sub('pm10', P.PM10_BREAKPOINTS)} AS pm10_subindex FROM ({PANEL}))"""
    daily = f"""
SELECT city, date, hours, round(a, 1) AS avg_aqi, round(mx, 1) AS max_aqi, round(mn, 1) AS min_aqi,
  {cat('a', 'category')} AS category, {cat('a', 'emoji')} AS emoji, {cat('a', 'color')} AS color
FROM (SELECT p.city, p.ts::DATE AS date, count(*) AS hours, avg(i.aqi) AS a, max(i.aqi) AS mx, min(i.aqi) AS mn
      FROM ({PANEL}) p JOIN ({index}) i USING (station_id, ts) WHERE p.city IS NOT NULL GROUP BY 1, 2)"""
    corr_parts = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CASE WHEN count(*) FILTER (WHERE {f} IS NOT NULL AND us_aqi IS NOT NULL) >= 2 "
        f"AND stddev_pop({f}) FILTER (WHERE us_aqi IS NOT NULL) > 0 AND stddev_pop(us_aqi) FILTER (WHERE {f} IS NOT NULL) > 0 "
        f"THEN abs(corr({f}, us_aqi)) END AS score FROM p" for f in CORRELATION_FEATURES)
    corr = f"""
WITH p AS ({PANEL}), s AS ({corr_parts})
SELECT feature, score,
  CASE WHEN score IS NULL THEN NULL ELSE
    (rank() OVER (ORDER BY score DESC NULLS LAST) + (count(*) OVER (PARTITION BY score) - 1) / 2.0)::DOUBLE END AS rank
FROM s"""
    profile = f"""
SELECT count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, avg(us_aqi) AS mean,
  quantile_cont(us_aqi, 0.5) AS median, stddev_samp(us_aqi) AS std, min(us_aqi) AS min, max(us_aqi) AS max,
  count(*) FILTER (WHERE us_aqi > 300) AS above_300, 100.0 * count(*) FILTER (WHERE us_aqi > 300) / count(*) AS above_300_pct
FROM ({PANEL}) WHERE us_aqi IS NOT NULL"""
    bins = " ".join(f"WHEN us_aqi > {P.STRATA_EDGES[k]} AND us_aqi <= {P.STRATA_EDGES[k + 1]} THEN {k}"
                    for k in range(len(P.STRATA_EDGES) - 1))
    strata = f"""
WITH b AS (SELECT CASE {bins} END::INT AS bin FROM ({PANEL}) WHERE us_aqi IS NOT NULL)
SELECT bin, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM b) AS share FROM b GROUP BY bin"""
    return cal, seasonal, weather, pollution, label, index, daily, corr, profile, strata


# Reference SQL (DuckDB) for the panel feature jobs.
(CALENDAR_FEATURES_SQL, SEASONAL_FLAGS_SQL, WEATHER_BANDS_SQL, POLLUTION_BANDS_SQL, LABEL_DICTIONARY_SQL,
 INDIAN_AQI_SQL, DAILY_AQI_SUMMARY_SQL, CORRELATION_SCORES_SQL, TARGET_PROFILE_SQL,
 TARGET_STRATA_SQL) = _oracle_sql()
