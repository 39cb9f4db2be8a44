import os
import shutil

import pytest

from smogcast.plans import incremental, panel
from smogcast.sources.tables import read_table
from smogcast.streaming import ingest_stream
from tests.oracle import assert_matches, duck

KEY = ["station_id", "ts"]


def test_merge_equals_full_build(spark, sf01, tmp_path):
    state = str(tmp_path / "state")
    merged = incremental.merge_late_readings(spark, sf01, state=state)
    assert_matches(merged, duck(panel.OBSERVATION_PANEL_SQL, sf01), KEY)
    # Merging the same late rows again changes nothing.
    again = incremental.merge_late_readings(spark, sf01, state=state)
    assert_matches(again, duck(panel.OBSERVATION_PANEL_SQL, sf01), KEY)


def test_merge_stopped_between_delete_and_move(spark, sf01, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    swap = incremental._swap_in

    def stop(spark, staging, path):
        # The replaced months are gone and the new files not there yet when the second merge ends.
        if os.path.isdir(path):
            for month in os.listdir(staging):
                if month.startswith("month="):
                    shutil.rmtree(os.path.join(path, month), ignore_errors=True)
            raise KeyboardInterrupt
        swap(spark, staging, path)

    monkeypatch.setattr(incremental, "_swap_in", stop)
    with pytest.raises(KeyboardInterrupt):
        incremental.merge_late_readings(spark, sf01, state=state)
    monkeypatch.undo()
    late = [read_table(spark, sf01, t).where("fetched_at >= timestamp_ntz'2025-06-01 00:00:00'") for t in ("weather_hourly", "air_quality_hourly")]
    incremental.merge_feed_rows(spark, sf01, state, *late)
    assert_matches(incremental.read_panel(spark, state), duck(panel.OBSERVATION_PANEL_SQL, sf01), KEY)


def test_merge_odd_rows(spark, odd, tmp_path):
    merged = incremental.merge_late_readings(spark, odd, cutoff="2024-01-01 00:00:00", state=str(tmp_path / "s"))
    assert_matches(merged, duck(panel.OBSERVATION_PANEL_SQL, odd), KEY)


def test_stream_equals_full_build_across_restart(spark, sf01, tmp_path):
    # Land the feeds as several files so the stream sees several micro-batches.
    landing = tmp_path / "landing"
    for table in ("weather_hourly", "air_quality_hourly"):
        df = spark.read.parquet(os.path.join(sf01, f"{table}.parquet")).orderBy("fetched_at")
        df.repartitionByRange(4, "fetched_at").write.parquet(str(landing / f"{table}.parquet"))
    for table in ("stations", "cities"):
        shutil.copytree(os.path.join(sf01, f"{table}.parquet"), str(landing / f"{table}.parquet")) \
            if os.path.isdir(os.path.join(sf01, f"{table}.parquet")) else \
            shutil.copy(os.path.join(sf01, f"{table}.parquet"), str(landing / f"{table}.parquet"))
    state = str(tmp_path / "stream")
    first = ingest_stream.start_ingest_stream(spark, str(landing), state, batch_bytes=1)
    first.awaitTermination()
    # A restart with nothing new neither loses nor repeats rows.
    out = ingest_stream.stream_ingest_readings(spark, str(landing), state=state)
    assert_matches(out, duck(panel.OBSERVATION_PANEL_SQL, sf01), KEY)


def test_small_files_are_merged_together(spark, sf001, tmp_path):
    for table in ("weather_hourly", "air_quality_hourly", "stations", "cities"):
        read_table(spark, sf001, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    stream = ingest_stream.start_ingest_stream(spark, str(tmp_path), str(tmp_path / "state"))
    stream.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in stream.recentProgress) == 1
    assert_matches(incremental.read_panel(spark, str(tmp_path / "state")), duck(panel.OBSERVATION_PANEL_SQL, sf001), KEY)
