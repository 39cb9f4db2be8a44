"""Alphabetical code dictionaries for categorical columns (fit once, apply by broadcast join)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col, value, code)``: distinct non-null values, code = 0-based code-point order.

    The distinct step is a shuffle aggregate; numbering runs on the distinct values only, whose
    count is the number of categories, not the number of rows.
    """
    parts = [df.select(F.lit(c).alias("col"), F.col(c).cast("string").alias("value"))
               .filter(F.col("value").isNotNull()).distinct() for c in columns]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    w = Window.partitionBy("col").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_dictionary(df: DataFrame, dictionary: DataFrame, column: str, out: str | None = None,
                     unknown: int = -1) -> DataFrame:
    """Add ``<column>_encoded``: the value's code, or ``unknown`` for null or unseen values.

    The dictionary holds one row per category, so it is broadcast.
    """
    out = out or f"{column}_encoded"
    d = dictionary.filter(F.col("col") == column).select(
        F.col("value").alias(f"_{column}_value"), F.col("code").alias(f"_{column}_code"))
    joined = df.join(F.broadcast(d), df[column] == d[f"_{column}_value"], "left")
    return joined.withColumn(out, F.coalesce(F.col(f"_{column}_code"), F.lit(unknown)).cast("int")) \
                 .drop(f"_{column}_value", f"_{column}_code")
