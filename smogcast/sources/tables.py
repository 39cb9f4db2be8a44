"""Fixed schemas of the landed tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, which fails on unknown or missing columns
instead of silently widening the plan, and hands Catalyst a plain Parquet scan so projections and
filters reach the files (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.functions import presets as P

D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "cities": _struct(
        ("city", S), ("state", S), ("region_class", S), ("agri_burning_zone", T.BooleanType()),
        ("population_thousands", L),
    ),
    "stations": _struct(
        ("station_id", L), ("station_name", S), ("city", S), ("latitude", D), ("longitude", D),
        ("elevation_m", D), ("commissioned_on", T.DateType()),
    ),
    "weather_hourly": _struct(
        ("station_id", L), ("ts", TS), ("fetched_at", TS),
        *[(c, D) for c in P.WEATHER_DOUBLES], ("is_day", I),
    ),
    "air_quality_hourly": _struct(
        ("station_id", L), ("ts", TS), ("fetched_at", TS),
        *[(c, D) for c in P.POLLUTANTS], ("us_aqi", D), ("eu_aqi", D),
    ),
    "forecast_payloads": _struct(
        ("request_id", L), ("station_id", L), ("requested_at", TS), ("forecast_days", I),
        ("weather_json", S), ("air_quality_json", S),
    ),
    "load_files": _struct(("file_id", L), ("region", S), ("content", S)),
    "scenarios": _struct(
        ("scenario_id", L), ("submitted_at", TS), ("city", S),
        *[(c, D) for c in ("pm2_5", "pm10", "co", "no2", "so2", "o3", "dust", "aod", "humidity",
                           "dew_point", "wind_gusts", "precipitation", "pressure", "cloud_cover")],
        ("is_raining", I), ("heavy_rain", I), ("is_weekend", I), ("month", I),
    ),
    "load_readings": _struct(("region", S), ("ts", TS), ("load_mw", D)),
    "aqi_predictions": _struct(
        ("prediction_id", L), ("station_id", L), ("ts", TS), ("model", S), ("split", S),
        ("actual", D), ("predicted", D),
    ),
    "load_forecasts": _struct(
        ("region", S), ("horizon", S), ("origin", TS), ("step", I), ("actual", D), ("predicted", D),
    ),
}
# Requests kept after they were served hold the same bodies.
SCHEMAS["archived_payloads"] = SCHEMAS["forecast_payloads"]


class SchemaMismatch(ValueError):
    """A landed table does not have the columns its fixed schema names."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream, in batches of so many files or, when given, of about so many bytes.

    Streams read folders, so a single file is picked from its own.
    """
    path = table_path(data_dir, name)
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    unknown = sorted(set(got) - set(want))
    missing = sorted(set(want) - set(got))
    if unknown or missing:
        raise SchemaMismatch(f"{name}: unknown columns {unknown}, missing columns {missing}")
    wrong = sorted(n for n in want if got[n] != want[n])
    if wrong:
        raise SchemaMismatch(f"{name}: columns with unexpected types {wrong}")


_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table under its fixed schema, failing on unknown columns.

    The footer check costs one metadata read per path and process; the scan itself always uses
    the fixed schema, so Catalyst prunes columns and pushes filters into it.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    if (path, name) not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, schema, name)
        _CHECKED.add((path, name))
    return spark.read.schema(schema).parquet(path)


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A tag that changes whenever one of the table's files is added, removed or rewritten."""
    file = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    files = read_table(spark, data_dir, name).select(F.xxhash64(*file).alias("file")).distinct()
    n, total = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{n}-{total or 0}"
