"""The table that models are trained and judged on: labelled panel hours with their features and part."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from smogcast.plans.features import engineer_features
from smogcast.plans.splits import split_panel
from smogcast.session import saved_once
from smogcast.sources.tables import table_version

KEY = ["station_id", "ts"]
FEEDS = ["weather_hourly", "air_quality_hourly", "stations", "cities"]


def feed_version(spark: SparkSession, data_dir: str) -> str:
    """A tag that changes with any file of the panel's source tables."""
    return hashlib.sha1(" ".join(table_version(spark, data_dir, t) for t in FEEDS).encode()).hexdigest()[:12]


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of every panel hour, saved once for each state of the feeds."""
    return saved_once(spark, f"feature-table-{feed_version(spark, data_dir)}", lambda: engineer_features(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled panel hour with its ``split`` and features, saved once as well.

    Cleaning may have found a label impossible; such a row stays, with a null label.
    """
    return saved_once(spark, f"model-table-{feed_version(spark, data_dir)}",
                      lambda: split_panel(spark, data_dir).join(feature_table(spark, data_dir), KEY))
