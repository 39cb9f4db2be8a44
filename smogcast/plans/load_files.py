"""Raw regional load files: reading them into one clean series, and replaying past forecasts on it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.plans.load_model import CALENDAR_INPUTS, forecast_windows, solve_load_model, window_sums
from smogcast.session import cut_lineage, state_dir
from smogcast.sources.tables import read_table, table_path

TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

HISTORY_DAYS = 14
FORECAST_DAYS = 30
ORIGINS = 6
#: Months before an origin on which the strength of the regularisation is chosen.
VALIDATION_MONTHS = 3


def _field(fields: Column, i: int) -> Column:
    """A field without the spaces and tabs around it, then without one pair of quotes."""
    return F.regexp_replace(F.btrim(F.get(fields, F.lit(i)), F.lit(" \t")), r'(?s)^"(.*)"\z', "$1")


def file_lines(files: DataFrame) -> DataFrame:
    """``file_id, region, line, text, ts, load_mw`` for each line below a file's header that isn't blank.

    ``line`` counts from 1. ``ts`` is null where the first field is no existing time, ``load_mw`` where the
    second is no plain number.
    """
    # The first line that isn't blank is the header, so it follows the line ends of the leading blanks.
    header = F.regexp_count(F.regexp_extract("content", r"^[ \t\r\n]*", 0), F.lit("\n"))
    # Both are worked out before the lines are spread, so once per file.
    texts = files.select("file_id", "region", header.alias("header"), F.split("content", r"\r?\n").alias("texts"))
    lines = texts.select("file_id", "region", "header", F.posexplode("texts").alias("at", "text"))
    fields = F.split("text", ",")
    time, load = _field(fields, 0), _field(fields, 1)
    return lines.where((F.col("at") > F.col("header")) & (F.btrim("text", F.lit(" \t\r")) != "")).select(
        "file_id", "region", (F.col("at") + 1).alias("line"), "text",
        F.when(time.rlike(TIME), time.try_cast("timestamp_ntz")).alias("ts"),
        F.when(load.rlike(NUMBER), load.try_cast("double")).alias("load_mw"))


def ingest_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load per region and hour out of all load files.

    The job's state folder gets the series, the same as a ``load_readings`` table on which the other load
    jobs can run, and the lines set aside because they hold no time.
    """
    return ingest_files(read_table(spark, data_dir, "load_files"), state_dir(spark, "load-files"))


def ingest_files(files: DataFrame, folder: str) -> DataFrame:
    """Write the tables of :func:`ingest_load_files` to ``folder`` and return the series."""
    spark, lines = files.sparkSession, file_lines(files)
    lines.where("ts is null").select("file_id", "line", "text").write.parquet(f"{folder}/rejected_lines")
    series = lines.where("ts is not null").groupBy("region", "ts").agg(F.sum("load_mw").alias("load_mw"), F.count("*").alias("lines"))
    series.write.parquet(f"{folder}/series")
    stored = spark.read.parquet(f"{folder}/series")
    stored.drop("lines").write.parquet(table_path(folder, "load_readings"))
    return stored


def month_ends(last: datetime, count: int) -> list[datetime]:
    """The latest ``count`` month ends, at 23:00, that are not after ``last``, in order of time."""
    found, first = [], last.replace(day=1, hour=0, minute=0, second=0, microsecond=0) + timedelta(days=32)
    while len(found) < count and first.year > 1:
        first = first.replace(day=1)
        end = first - timedelta(hours=1)
        if end <= last:
            found.append(end)
        first -= timedelta(days=1)
    return found[::-1]


def daily_windows(series: DataFrame, last_day: datetime) -> DataFrame:
    """``region, input_end, history, targets, learnable`` for every day of every region up to ``last_day``.

    ``history`` holds the loads of the days up to the window's end, ``targets`` those of the days after it.
    An hour without a load takes the one before, never a later one, so a window knows nothing of what came
    after it. The hours before a region's first load count as that load. Windows whose last target day has
    no load are not ``learnable``.
    """
    hourly = series.where("load_mw is not null").groupBy("region", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("ts")) \
                   .agg(F.max_by("load_mw", "ts").alias("load_mw"))
    spans = hourly.groupBy("region").agg(F.min("ts").alias("first"), F.min_by("load_mw", "ts").alias("first_load"))
    start = F.date_trunc("day", F.col("first") - F.expr(f"interval {HISTORY_DAYS - 1} days")).cast("timestamp_ntz")
    end = F.lit(last_day.replace(hour=23)).cast("timestamp_ntz")
    grid = spans.where(F.col("first") <= end).select("region", "first_load", F.explode(F.sequence(start, end, F.expr("interval 1 hour"))).alias("ts"))
    so_far = Window.partitionBy("region").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(hourly, ["region", "ts"], "left").withColumn("known", F.col("load_mw").isNotNull()) \
                 .withColumn("load_mw", F.coalesce(F.last("load_mw", True).over(so_far), "first_load"))
    # Kept by day, as the windows repeat each load for every model.
    days = cut_lineage(filled.groupBy("region", F.to_date("ts").alias("day")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ts", "load_mw"))), lambda h: h["load_mw"]).alias("loads"),
        F.max("known").alias("known"), F.max("ts").alias("input_end")))
    by_day = Window.partitionBy("region").orderBy("day")
    wide = days.select(
        "region", "input_end",
        F.flatten(F.collect_list("loads").over(by_day.rowsBetween(1 - HISTORY_DAYS, 0))).alias("history"),
        F.flatten(F.collect_list("loads").over(by_day.rowsBetween(1, FORECAST_DAYS))).alias("targets"),
        F.coalesce(F.lead("known", FORECAST_DAYS).over(by_day), F.lit(False)).alias("learnable"))
    return wide.where(F.size("history") == 24 * HISTORY_DAYS)


def backtest(series: DataFrame, origins: int = ORIGINS) -> DataFrame:
    """Month-ahead forecasts at the latest month ends that all their hours can be checked for.

    A model is fitted for each origin, on windows that end before it. The windows are read once: their sums
    are kept by month, and each model adds up the months that it may know.
    """
    spark, steps = series.sparkSession, 24 * FORECAST_DAYS
    last = series.agg(F.max("ts")).first()[0]
    columns = "region string, origin timestamp_ntz, step int, target_ts timestamp_ntz, actual double, naive double, predicted double"
    if last is None:
        return spark.createDataFrame([], columns)
    ends = month_ends(last - timedelta(hours=steps), origins + VALIDATION_MONTHS)
    chosen = ends[-origins:]
    if not chosen:
        return spark.createDataFrame([], columns)
    windows = daily_windows(series, chosen[-1])
    # Number of the first month end at which all targets of a window are known.
    known_at = sum(((F.col("input_end") + F.make_dt_interval(F.lit(FORECAST_DAYS)) > F.lit(e)).cast("int") for e in ends), F.lit(0))
    lookback = 24 * HISTORY_DAYS + 1
    sums = window_sums(windows.where("learnable").withColumn("split", known_at.cast("string")), lookback - 1 + CALENDAR_INPUTS, steps)
    predicted = None
    for origin in chosen:
        k = ends.index(origin)
        older, recent = (sum((sums[str(i)] for i in part if str(i) in sums), 0 * next(iter(sums.values()))) if sums else None
                         for part in (range(k + 1 - VALIDATION_MONTHS), range(max(k + 1 - VALIDATION_MONTHS, 0), k + 1)))
        ridge = solve_load_model(older, recent, "monthly", lookback, steps).ridge or 1.0
        model = solve_load_model(None if older is None else older + recent, None, "monthly", lookback, steps, ridge)
        part = forecast_windows(windows.where(F.col("input_end") == F.lit(origin)).select("region", "input_end", "history"), model)
        predicted = part if predicted is None else predicted.unionByName(part)
    predicted = predicted.select("region", F.col("input_end").alias("origin"), "predicted")

    at = F.explode(F.filter(F.array(*[F.lit(o).cast("timestamp_ntz") for o in chosen]), lambda o: o >= F.col("ts"))).alias("origin")
    before = series.select("region", "ts", "load_mw", at)
    served = before.groupBy("region", "origin").agg(F.count("*").alias("rows")).where(F.col("rows") >= 24 * HISTORY_DAYS).drop("rows")
    weekly = before.where("load_mw is not null").groupBy("region", "origin", F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour")) \
                   .agg(F.max_by("load_mw", "ts").alias("naive"))
    hours = served.join(predicted, ["region", "origin"], "left").select(
        "region", "origin", "predicted", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    hours = hours.select("region", "origin", "step", (F.col("origin") + F.make_dt_interval(hours=F.col("step"))).alias("target_ts"),
                         F.get("predicted", F.col("step") - 1).alias("predicted"))
    hours = hours.withColumns({"weekday": F.weekday("target_ts"), "hour": F.hour("target_ts")})
    actual = series.select("region", F.col("ts").alias("target_ts"), F.col("load_mw").alias("actual"))
    return hours.join(weekly, ["region", "origin", "weekday", "hour"], "left").join(actual, ["region", "target_ts"], "left").select(
        "region", "origin", "step", "target_ts", "actual", "naive", "predicted")


def backtest_by_lead_day(rows: DataFrame) -> DataFrame:
    """``lead_day, count`` and the errors of the forecast and of the same hour a week before."""
    errors = {c: F.col(c) - F.col("actual") for c in ("predicted", "naive")}
    aggs = [a for name, e in errors.items() for a in (F.avg(F.abs(e)).alias(f"{name}_mae"), F.sqrt(F.avg(e * e)).alias(f"{name}_rmse"))]
    day = F.ceil(F.col("step") / 24).cast("int").alias("lead_day")
    return rows.where("actual is not null").groupBy(day).agg(F.count("*").alias("count"), *aggs)


def load_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-ahead forecasts at past month ends beside what came, stored with a report by lead day."""
    folder = state_dir(spark, "load-backtest")
    backtest(ingest_load_files(spark, data_dir)).write.parquet(f"{folder}/forecasts")
    stored = spark.read.parquet(f"{folder}/forecasts")
    backtest_by_lead_day(stored).coalesce(1).write.json(f"{folder}/by_lead_day")
    return stored


# Reference SQL (DuckDB) for the series that the load files hold.
LOAD_FILE_SERIES_SQL = r"""
WITH l AS (SELECT file_id, region, unnest(string_split_regex(content, '\r?\n')) AS text, generate_subscripts(string_split_regex(content, '\r?\n'), 1) AS line
           FROM load_files),
n AS (SELECT *, row_number() OVER (PARTITION BY file_id, region ORDER BY line) AS nth FROM l WHERE trim(text, E' \t\r') <> ''),
f AS (SELECT region, regexp_replace(trim(split_part(text, ',', 1), E' \t'), '^"(.*)"$', '\1') AS t,
        regexp_replace(trim(split_part(text, ',', 2), E' \t'), '^"(.*)"$', '\1') AS v FROM n WHERE nth > 1),
p AS (SELECT region, try_cast(t AS TIMESTAMP) AS ts, CASE WHEN regexp_full_match(v, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(v AS DOUBLE) END AS load_mw
      FROM f WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT region, ts, sum(load_mw) AS load_mw, count(*) AS lines FROM p WHERE ts IS NOT NULL GROUP BY region, ts"""
