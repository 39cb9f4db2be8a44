"""Manual what-if requests: validate, fill sparse fields, score with the serving model and floor.

Every step is a projection over the scenario table plus broadcast joins to the fixed-size city
dimension and a per-city station summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import aqi as AQ
from smogcast.functions import bands as B
from smogcast.functions import presets as P
from smogcast.operators.encoding import apply_dictionary
from smogcast.operators.models import finite_or_zero
from smogcast.plans.forecast import Scorer, scorer_and_codes
from smogcast.sources.tables import read_table

FIELDS = [name for name, _, _ in P.SCENARIO_RANGES]
FILLED_COLUMNS = ["scenario_id", "city", "state", "region_class", "pm2_5", "pm10", "co", "no2", "so2", "o3",
                  "dust", "aod", "humidity", "dew_point", "wind_gusts", "precipitation", "pressure",
                  "cloud_cover", "is_raining", "heavy_rain", "is_weekend", "month"]
AS_OF = "2025-12-09 12:00:00"


def distinct_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scenario id (client retries repeat identical records)."""
    return read_table(spark, data_dir, "scenarios").dropDuplicates(["scenario_id"])


def with_reasons(scenarios: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``reasons``: 'city' when not an exact known city, then each out-of-range field in order."""
    known = cities.select(F.col("city").alias("_known")).distinct()
    df = scenarios.join(F.broadcast(known), scenarios["city"] == known["_known"], "left")
    checks = [F.when(F.col("_known").isNull(), F.lit("city"))]
    for name, lo, hi in P.SCENARIO_RANGES:
        checks.append(F.when(F.col(name).isNotNull() & ~F.col(name).between(lo, hi), F.lit(name)))
    return df.withColumn("reasons", F.array_compact(F.array(*checks))).drop("_known")


def validate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = with_reasons(distinct_scenarios(spark, data_dir), read_table(spark, data_dir, "cities"))
    return checked.select("scenario_id", (F.size("reasons") == 0).alias("valid"), "reasons")


def write_validated(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Valid and rejected requests to separate tables (rejected ones keep their reasons)."""
    checked = with_reasons(distinct_scenarios(spark, data_dir), read_table(spark, data_dir, "cities")).cache()
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/valid")
    checked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    checked.unpersist()


def filled_of(valid: DataFrame, cities: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Nulls take defaults (zeros are kept); month and weekend default from ``as_of``."""
    ref = F.to_timestamp_ntz(F.lit(as_of))
    fills = {k: F.coalesce(F.col(k), F.lit(v)) for k, v in P.SCENARIO_DEFAULTS.items()}
    fills["is_raining"] = fills["is_raining"].cast("int")
    fills["heavy_rain"] = fills["heavy_rain"].cast("int")
    fills["month"] = F.coalesce(F.col("month"), F.month(ref)).cast("int")
    fills["is_weekend"] = F.coalesce(F.col("is_weekend"), F.when(F.weekday(ref) >= 5, 1).otherwise(0)).cast("int")
    ctx = cities.select("city", "state", "region_class")
    return valid.withColumns(fills).join(F.broadcast(ctx), "city", "left").select(*FILLED_COLUMNS)


def fill_sparse_scenarios(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    cities = read_table(spark, data_dir, "cities")
    checked = with_reasons(distinct_scenarios(spark, data_dir), cities)
    return filled_of(checked.filter(F.size("reasons") == 0).drop("reasons"), cities, as_of)


def scored_scenarios(filled: DataFrame, stations: DataFrame, dictionary: DataFrame, scorer: Scorer) -> DataFrame:
    """Model prediction floored at the Indian index of the scenario's PM readings, always."""
    coords = stations.groupBy("city").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    df = filled.join(coords, "city", "left")
    df = apply_dictionary(apply_dictionary(df, dictionary, "city"), dictionary, "state")
    feed = df.withColumnsRenamed({k: v for k, v in P.SCENARIO_TO_FEED.items() if k != v})
    numeric = [c for c in P.SERVING_FEATURES if c in feed.columns]
    feed = feed.withColumns({c: finite_or_zero(c) for c in numeric})
    for c in P.SERVING_FEATURES:
        if c not in feed.columns:
            feed = feed.withColumn(c, F.lit(0.0))
    scored = scorer(feed)
    aqi = AQ.unconditional_floor(F.col("prediction"), F.col("pm2_5"), F.col("pm10"))
    scored = scored.withColumn("_aqi", aqi)
    cat = B.indian_category(F.col("_aqi"))
    return scored.select("scenario_id", AQ.round1(F.col("_aqi")).alias("aqi"), cat["category"].alias("category"),
                         cat["emoji"].alias("emoji"), cat["color"].alias("color"),
                         (F.col("_aqi") > F.col("prediction")).alias("physics_floor_applied"))


def whatif_scores(spark: SparkSession, data_dir: str, scorer: Scorer | None = None) -> DataFrame:
    filled = fill_sparse_scenarios(spark, data_dir)
    scorer, dictionary = scorer_and_codes(spark, data_dir, scorer)
    return scored_scenarios(filled, read_table(spark, data_dir, "stations"), dictionary, scorer)


def _oracle_sql():
    checks = ["CASE WHEN c.city IS NULL THEN 'city' END"] + [
        f"CASE WHEN s.{n} IS NOT NULL AND NOT (s.{n} BETWEEN {lo} AND {hi}) THEN '{n}' END"
        for n, lo, hi in P.SCENARIO_RANGES]
    reasons = f"list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)"
    base = "(SELECT DISTINCT ON (scenario_id) * FROM scenarios ORDER BY scenario_id)"
    validate = f"""
SELECT s.scenario_id, len({reasons}) = 0 AS valid, {reasons} AS reasons
FROM {base} s LEFT JOIN cities c ON c.city = s.city"""
    fills = ", ".join(
        f"coalesce(s.{k}, {v})::{'INT' if isinstance(v, int) else 'DOUBLE'} AS {k}"
        for k, v in P.SCENARIO_DEFAULTS.items())
    fill = f"""
SELECT s.scenario_id, s.city, c.state, c.region_class, {fills},
  coalesce(s.is_weekend, CASE WHEN isodow(TIMESTAMP '{AS_OF}') >= 6 THEN 1 ELSE 0 END)::INT AS is_weekend,
  coalesce(s.month, month(TIMESTAMP '{AS_OF}'))::INT AS month
FROM {base} s JOIN cities c ON c.city = s.city
WHERE len({reasons}) = 0"""
    cols = ", ".join(FILLED_COLUMNS)
    return validate, f"SELECT {cols} FROM ({fill})"


# Reference SQL (DuckDB) for scenario validation and filling.
VALIDATE_SCENARIOS_SQL, FILL_SCENARIOS_SQL = _oracle_sql()
