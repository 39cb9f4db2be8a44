"""Observation panel: ingest the landed weather and pollution feeds into one station-hour table.

Jobs here:

* :func:`ingest_observations` - earliest delivery per feed hour, weather left-joined to pollution,
  enriched with station coordinates and the city's state;
* :func:`coverage_report`, :func:`missing_stations`, :func:`feed_duplicate_report` - what the
  ingest kept, lost and removed;
* :func:`location_catalogue`, :func:`backfill_plan` - the location dimension and history plan;
* :func:`write_panel` / :func:`run_ingest` - the stored panel, ordered by station and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators.combine import side_by_side
from smogcast.operators.dedup import earliest_delivery
from smogcast.sources.tables import read_table

KEY = ["station_id", "ts"]
WEATHER_COLS = P.WEATHER_DOUBLES + ["is_day"]
POLLUTION_COLS = P.POLLUTANTS + ["us_aqi", "eu_aqi"]
PANEL_COLUMNS = (["station_id", "ts", "city", "state", "latitude", "longitude"]
                 + WEATHER_COLS + POLLUTION_COLS)


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with their city's state (null for a city missing from ``cities``).

    ``cities`` has a fixed, small size, so it is broadcast; ``stations`` is left to the planner,
    which broadcasts it against the feeds only when its measured size allows.
    """
    stations = read_table(spark, data_dir, "stations").select("station_id", "city", "latitude", "longitude")
    cities = read_table(spark, data_dir, "cities").select("city", "state")
    return stations.join(F.broadcast(cities), "city", "left")


def assemble_panel(weather: DataFrame, pollution: DataFrame, stations: DataFrame) -> DataFrame:
    """Join de-duplicated feeds and the station dimension into the panel's column order."""
    wx = weather.select(*KEY, *WEATHER_COLS)
    aq = pollution.select(*KEY, *POLLUTION_COLS)
    joined = wx.join(stations, "station_id", "inner").join(aq, KEY, "left")
    return joined.select(*PANEL_COLUMNS)


def deduplicated_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    weather = earliest_delivery(read_table(spark, data_dir, "weather_hourly"), KEY)
    pollution = earliest_delivery(read_table(spark, data_dir, "air_quality_hourly"), KEY)
    return weather, pollution


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-hour panel: one row per kept weather hour of a known station.

    Each feed keeps its earliest delivery per (station_id, ts); pollution columns come from the
    kept pollution row of the same hour, else null; pollution-only hours are dropped.
    """
    weather, pollution = deduplicated_feeds(spark, data_dir)
    return assemble_panel(weather, pollution, station_dimension(spark, data_dir))


def write_panel(panel: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store the panel ordered by station and hour (range-partitioned, sorted within files)."""
    n = partitions or panel.sparkSession.sparkContext.defaultParallelism
    (panel.repartitionByRange(n, "station_id", "ts")
          .sortWithinPartitions("station_id", "ts")
          .write.mode("overwrite").parquet(path))


def coverage_of(panel: DataFrame, stations: DataFrame) -> DataFrame:
    """Size, time range, coverage and completeness of a panel."""
    n = F.count(F.lit(1))
    stats = panel.agg(
        n.alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct("station_id").alias("stations"),
        F.countDistinct("city").alias("cities"),
        (F.lit(100.0) * F.count("pm2_5") / n).alias("pm2_5_pct"),
        (F.lit(100.0) * F.count("pm10") / n).alias("pm10_pct"),
        (F.lit(100.0) * F.count("us_aqi") / n).alias("us_aqi_pct"),
    )
    covered = panel.select("station_id").distinct()
    failed = stations.join(covered, "station_id", "left_anti").agg(F.count(F.lit(1)).alias("failed_stations"))
    return side_by_side(stats, failed).select(
        "rows", "first_ts", "last_ts", "stations", "cities", "failed_stations",
        "pm2_5_pct", "pm10_pct", "us_aqi_pct",
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the ingested panel."""
    panel = ingest_observations(spark, data_dir)
    stations = read_table(spark, data_dir, "stations").select("station_id")
    return coverage_of(panel, stations)


def failed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that produced no panel row (no weather delivery)."""
    stations = read_table(spark, data_dir, "stations").select("station_id", "city")
    weather = read_table(spark, data_dir, "weather_hourly").select("station_id").distinct()
    return stations.join(weather, "station_id", "left_anti")


def missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations without weather rows ('weather'), or with weather but no pollution ('pollution')."""
    stations = read_table(spark, data_dir, "stations").select("station_id", "city")
    wx = read_table(spark, data_dir, "weather_hourly").select("station_id").distinct()
    aq = read_table(spark, data_dir, "air_quality_hourly").select("station_id").distinct()
    no_weather = stations.join(wx, "station_id", "left_anti").withColumn("missing", F.lit("weather"))
    no_pollution = (stations.join(wx, "station_id", "left_semi")
                            .join(aq, "station_id", "left_anti")
                            .withColumn("missing", F.lit("pollution")))
    return no_weather.unionByName(no_pollution)


def _duplicate_stats(df: DataFrame, feed: str) -> DataFrame:
    # Rows of one station, hour and delivery time are copies of each other.
    deliveries = df.groupBy(*KEY, "fetched_at").agg(F.count(F.lit(1)).alias("c"))
    keys = (deliveries.groupBy(*KEY).agg(F.sum("c").alias("c"), F.sum(F.col("c") - 1).alias("copies"))
                      .agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("c") > 1).alias("repeated_keys"),
                           F.sum("copies").alias("identical_repeats")))
    delay_us = F.expr("timestampdiff(MICROSECOND, ts, fetched_at)")
    late = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(24 * 3600 * 1_000_000)).alias("late_rows"),
        (F.max(delay_us) / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
    )
    return (side_by_side(late, keys)
                .select(F.lit(feed).alias("feed"), "rows", "keys", "repeated_keys",
                        F.coalesce("identical_repeats", F.lit(0)).cast("bigint").alias("identical_repeats"),
                        "late_rows", "max_delay_hours"))


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, identical and late deliveries per landed feed (one-row aggregates per feed)."""
    wx = read_table(spark, data_dir, "weather_hourly")
    aq = read_table(spark, data_dir, "air_quality_hourly")
    return _duplicate_stats(wx, "weather").unionByName(_duplicate_stats(aq, "pollution"))


def location_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known cities and states (sorted by code point) with station counts."""
    cities = read_table(spark, data_dir, "cities").select("city", "state")
    stations = read_table(spark, data_dir, "stations").select("station_id", "city")
    cat = cities.agg(
        F.count(F.lit(1)).alias("city_count"),
        F.array_sort(F.collect_list("city")).alias("cities"),
        F.array_sort(F.collect_set("state")).alias("states"),
    )
    counts = stations.join(F.broadcast(cities.select("city").distinct().withColumn("_known", F.lit(True))),
                           "city", "left").agg(
        F.count(F.lit(1)).alias("station_count"),
        F.count_if(F.col("_known").isNull()).alias("unlisted_station_count"),
    )
    return side_by_side(cat, counts).select("city_count", "cities", "states", "station_count", "unlisted_station_count")


def backfill_plan(spark: SparkSession, data_dir: str, start: str = P.BACKFILL_START,
                  end: str = P.BACKFILL_END) -> DataFrame:
    """Calendar-year request chunks between ``start`` and ``end`` for every station."""
    if start > end:
        raise ValueError("start must not be after end")
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    stations = read_table(spark, data_dir, "stations").select("station_id")
    years = stations.select("station_id", F.explode(F.sequence(F.year(s), F.year(e))).alias("year"))
    return years.select(
        "station_id", "year",
        F.greatest(s, F.make_date("year", F.lit(1), F.lit(1))).alias("chunk_start"),
        F.least(e, F.make_date("year", F.lit(12), F.lit(31))).alias("chunk_end"),
    )


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest job: write the ordered panel, its coverage report and the failed stations."""
    panel = ingest_observations(spark, data_dir)
    write_panel(panel, f"{out_dir}/panel")
    stored = spark.read.parquet(f"{out_dir}/panel")
    stations = read_table(spark, data_dir, "stations").select("station_id")
    coverage_of(stored, stations).write.mode("overwrite").json(f"{out_dir}/coverage")
    failed_stations(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/failed_stations")
    return stored


# Reference SQL (DuckDB) for the panel: earliest delivery per feed hour, joined as above.
OBSERVATION_PANEL_SQL = """
WITH w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at) AS rn FROM weather_hourly)
  WHERE rn = 1
), a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at) AS rn FROM air_quality_hourly)
  WHERE rn = 1
)
SELECT w.station_id, w.ts, s.city, c.state, s.latitude, s.longitude,
       w.temperature_2m, w.relative_humidity_2m, w.dew_point_2m, w.precipitation, w.pressure_msl,
       w.surface_pressure, w.cloud_cover, w.cloud_cover_low, w.cloud_cover_mid, w.cloud_cover_high,
       w.wind_speed_10m, w.wind_gusts_10m, w.wind_direction_10m, w.is_day,
       a.pm2_5, a.pm10, a.carbon_monoxide, a.nitrogen_dioxide, a.sulphur_dioxide, a.ozone, a.dust,
       a.aerosol_optical_depth, a.us_aqi, a.eu_aqi
FROM w
JOIN stations s ON s.station_id = w.station_id
LEFT JOIN cities c ON c.city = s.city
LEFT JOIN a ON a.station_id = w.station_id AND a.ts = w.ts
"""

COVERAGE_REPORT_SQL = f"""
WITH p AS ({OBSERVATION_PANEL_SQL})
SELECT count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT station_id) AS stations, count(DISTINCT city) AS cities,
       (SELECT count(*) FROM stations s WHERE s.station_id NOT IN (SELECT station_id FROM p)) AS failed_stations,
       100.0 * count(pm2_5) / count(*) AS pm2_5_pct,
       100.0 * count(pm10) / count(*) AS pm10_pct,
       100.0 * count(us_aqi) / count(*) AS us_aqi_pct
FROM p
"""

MISSING_STATIONS_SQL = """
SELECT station_id, city, 'weather' AS missing FROM stations
WHERE station_id NOT IN (SELECT station_id FROM weather_hourly)
UNION ALL
SELECT station_id, city, 'pollution' AS missing FROM stations
WHERE station_id IN (SELECT station_id FROM weather_hourly)
  AND station_id NOT IN (SELECT station_id FROM air_quality_hourly)
"""

FEED_DUPLICATE_REPORT_SQL = """
WITH feeds AS (
  SELECT 'weather' AS feed,
    (SELECT count(*) FROM weather_hourly) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT station_id, ts FROM weather_hourly)) AS keys,
    (SELECT count(*) FROM (SELECT station_id, ts FROM weather_hourly GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM weather_hourly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_hourly)) AS identical_repeats,
    (SELECT count(*) FROM weather_hourly WHERE fetched_at - ts > INTERVAL 24 HOUR) AS late_rows,
    (SELECT max(epoch_us(fetched_at) - epoch_us(ts)) / 3600e6 FROM weather_hourly) AS max_delay_hours
  UNION ALL
  SELECT 'pollution',
    (SELECT count(*) FROM air_quality_hourly),
    (SELECT count(*) FROM (SELECT DISTINCT station_id, ts FROM air_quality_hourly)),
    (SELECT count(*) FROM (SELECT station_id, ts FROM air_quality_hourly GROUP BY ALL HAVING count(*) > 1)),
    (SELECT count(*) FROM air_quality_hourly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM air_quality_hourly)),
    (SELECT count(*) FROM air_quality_hourly WHERE fetched_at - ts > INTERVAL 24 HOUR),
    (SELECT max(epoch_us(fetched_at) - epoch_us(ts)) / 3600e6 FROM air_quality_hourly)
)
SELECT * FROM feeds
"""

LOCATION_CATALOGUE_SQL = """
SELECT (SELECT count(*) FROM cities) AS city_count,
       (SELECT list(city ORDER BY city COLLATE "C") FROM cities) AS cities,
       (SELECT list(DISTINCT state ORDER BY state COLLATE "C") FROM cities) AS states,
       (SELECT count(*) FROM stations) AS station_count,
       (SELECT count(*) FROM stations WHERE city NOT IN (SELECT city FROM cities)) AS unlisted_station_count
"""

BACKFILL_PLAN_SQL = """
SELECT s.station_id, y.year::INT AS year,
       greatest(DATE '2022-08-05', make_date(y.year::BIGINT, 1, 1)) AS chunk_start,
       least(DATE '2025-12-09', make_date(y.year::BIGINT, 12, 31)) AS chunk_end
FROM stations s, range(2022, 2026) y(year)
"""
