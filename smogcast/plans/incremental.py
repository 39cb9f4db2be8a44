"""Incremental upkeep of the observation panel from newly delivered feed rows.

State is kept as plain Parquet tables partitioned by month of the reading hour:

* ``weather`` and ``pollution`` - the earliest delivery per (station_id, ts) seen so far, including
  pollution hours that have no weather row yet, so a late weather row can pick them up;
* ``panel`` - the observation panel derived from the two.

A merge touches only the months of the new rows: affected months are rebuilt from state plus new
rows in a staging folder, then swapped in with dynamic partition overwrite. A swap that was stopped
part-way is finished from its staged copy by the next merge. Because the earliest delivery wins,
merging the same rows again changes nothing, so a stopped run can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.operators.dedup import earliest_delivery
from smogcast.plans.panel import KEY, POLLUTION_COLS, WEATHER_COLS, assemble_panel, station_dimension
from smogcast.session import is_complete, state_dir
from smogcast.sources.tables import SCHEMAS, read_table

PART = "month"


def _month(ts: str = "ts"):
    return F.date_format(F.col(ts), "yyyy-MM")


def _files(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and ``path`` for it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _folders(spark: SparkSession, path: str) -> list[str]:
    files, p = _files(spark, path)
    return [f.getPath().getName() for f in files.listStatus(p) if f.isDirectory()] if files.exists(p) else []


def _months_of(spark: SparkSession, path: str, feed: str, months: list[str]) -> DataFrame:
    """The stored rows of some months; other months are not read."""
    if _folders(spark, path):
        return spark.read.parquet(path).where(F.col(PART).isin(months)).drop(PART)
    return spark.createDataFrame([], SCHEMAS["weather_hourly" if feed == "weather" else "air_quality_hourly"])


def _swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Replace exactly the staged months of ``path``, then mark the staged copy as done with."""
    if _folders(spark, staging):
        (spark.read.parquet(staging).hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(PART).parquet(path))
    files, marker = _files(spark, f"{staging}/_SWAPPED")
    files.createNewFile(marker)


def finish_swaps(spark: SparkSession, state: str) -> None:
    """Swap in the months that a stopped run had staged whole."""
    for run in _folders(spark, f"{state}/_staging"):
        for table in _folders(spark, f"{state}/_staging/{run}"):
            staging = f"{state}/_staging/{run}/{table}"
            files, marker = _files(spark, f"{staging}/_SWAPPED")
            if is_complete(spark, staging) and not files.exists(marker):
                _swap_in(spark, staging, f"{state}/{table}")


def _overwrite_months(df: DataFrame, path: str, staging: str) -> None:
    # Months are gathered before the write, else every task leaves a small file in each of them.
    df.withColumn(PART, _month()).hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(staging)
    _swap_in(df.sparkSession, staging, path)


def merge_feed_rows(spark: SparkSession, data_dir: str, state: str, weather_new: DataFrame,
                    pollution_new: DataFrame) -> None:
    """Merge newly delivered rows of both feeds into the state tables and the panel.

    Only months holding new rows are read back and rewritten; within them every key keeps its
    earliest delivery.
    """
    finish_swaps(spark, state)
    staging = f"{state}/_staging/{uuid.uuid4().hex[:12]}"
    cols = {"weather": ["station_id", "ts", "fetched_at"] + WEATHER_COLS,
            "pollution": ["station_id", "ts", "fetched_at"] + POLLUTION_COLS}
    new = {"weather": weather_new.select(*cols["weather"]), "pollution": pollution_new.select(*cols["pollution"])}
    months = new["weather"].select(_month().alias(PART)).union(new["pollution"].select(_month().alias(PART))).distinct()
    # As many as the new rows' time span has months; as literals they keep the other months from being read.
    touched = [r[PART] for r in months.collect()]
    for feed in ("weather", "pollution"):
        old = _months_of(spark, f"{state}/{feed}", feed, touched).select(*cols[feed])
        merged = earliest_delivery(old.unionByName(new[feed]), KEY, keep_order_col=True).select(*cols[feed])
        _overwrite_months(merged, f"{state}/{feed}", f"{staging}/{feed}")
    wx, aq = (_months_of(spark, f"{state}/{feed}", feed, touched) for feed in ("weather", "pollution"))
    _overwrite_months(assemble_panel(wx, aq, station_dimension(spark, data_dir)), f"{state}/panel", f"{staging}/panel")
    files, staged = _files(spark, staging)
    files.delete(staged, True)


def read_panel(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/panel").drop(PART)


def merge_late_readings(spark: SparkSession, data_dir: str, cutoff: str = "2025-06-01 00:00:00",
                        state: str | None = None) -> DataFrame:
    """Build the panel from rows delivered before ``cutoff``, then merge the later deliveries.

    Returns the merged panel, which equals a full ingest over all rows.
    """
    state = state or state_dir(spark, "merge_late_readings")
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    wx = read_table(spark, data_dir, "weather_hourly")
    aq = read_table(spark, data_dir, "air_quality_hourly")
    merge_feed_rows(spark, data_dir, state, wx.filter(F.col("fetched_at") < cut), aq.filter(F.col("fetched_at") < cut))
    merge_feed_rows(spark, data_dir, state, wx.filter(F.col("fetched_at") >= cut), aq.filter(F.col("fetched_at") >= cut))
    return read_panel(spark, state)
