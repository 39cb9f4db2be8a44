"""Continuous panel upkeep: both landed feeds read as one stream, merged per micro-batch.

The two feed streams are unioned into one stream (a ``feed`` tag plus both column sets), so a
single query with a single checkpoint drives the merge. Each micro-batch is merged with
:func:`smogcast.plans.incremental.merge_feed_rows`, which is idempotent: Structured Streaming
replays an unfinished batch after a restart, and replaying it leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.plans.incremental import merge_feed_rows, read_panel
from smogcast.plans.panel import POLLUTION_COLS, WEATHER_COLS
from smogcast.sources.tables import stream_table

# Most bytes of each feed's files in one batch. A merge rewrites every month that a batch touches, so few large batches cost least.
BATCH_BYTES = 1 << 30
ALL_COLS = ["station_id", "ts", "fetched_at"] + WEATHER_COLS + POLLUTION_COLS


def feed_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Both feeds as one stream of tagged rows, each read with its fixed schema."""
    streams = []
    for feed, table in (("weather", "weather_hourly"), ("pollution", "air_quality_hourly")):
        s = stream_table(spark, data_dir, table, max_bytes_per_trigger=batch_bytes)
        streams.append(s.withColumn("feed", F.lit(feed)))
    return streams[0].unionByName(streams[1], allowMissingColumns=True).select("feed", *ALL_COLS)


def merge_batch(spark: SparkSession, data_dir: str, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        wx = rows.filter(F.col("feed") == "weather").select("station_id", "ts", "fetched_at", *WEATHER_COLS)
        aq = rows.filter(F.col("feed") == "pollution").select("station_id", "ts", "fetched_at", *POLLUTION_COLS)
        merge_feed_rows(spark, data_dir, state, wx, aq)
        rows.unpersist()
    return handle


def start_ingest_stream(spark: SparkSession, data_dir: str, state: str, available_now: bool = True,
                        batch_bytes: int = BATCH_BYTES):
    """Start the merge stream; its checkpoint lives beside the tables it maintains."""
    writer = (feed_stream(spark, data_dir, batch_bytes).writeStream
              .foreachBatch(merge_batch(spark, data_dir, state))
              .option("checkpointLocation", f"{state}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_readings(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Run the ingest stream over everything landed so far and return the maintained panel."""
    from smogcast.session import state_dir

    state = state or state_dir(spark, "stream_ingest_readings")
    query = start_ingest_stream(spark, data_dir, state, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_panel(spark, state)
