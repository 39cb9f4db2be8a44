"""Helpers shared by the corpus jobs."""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.session import state_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_uri(path: str) -> str:
    """``path`` as pyarrow's file systems want it: Spark also takes bare paths and ``file:/``."""
    if path.startswith("/"):
        return "file://" + path
    return re.sub(r"^file:/(?!/)", "file:///", path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    spark = df.sparkSession
    path = state_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int):
    """Hand Python tasks ``rows`` rows at a time, for rows that are large; holds for jobs run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def same_row(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition on ``keys`` that also matches null with null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond
