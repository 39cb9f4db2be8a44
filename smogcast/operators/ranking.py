"""Rankings over small score tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fractional_rank(df: DataFrame, score: str, out: str = "rank", partition: Sequence[str] = (),
                    ascending: bool = False) -> DataFrame:
    """Rank by ``score`` (descending by default) from 1; ties share the mean of their positions.

    A null score gets a null rank and does not take a position. Meant for score tables (one row
    per feature or model), so the window's partition is small.
    """
    order = F.col(score).asc() if ascending else F.col(score).desc()
    scored = df.filter(F.col(score).isNotNull())
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    tie = Window.partitionBy(*partition, score) if partition else Window.partitionBy(score)
    ranked = scored.withColumn(out, (F.rank().over(w) + (F.count(F.lit(1)).over(tie) - 1) / 2.0).cast("double"))
    nulls = df.filter(F.col(score).isNull()).withColumn(out, F.lit(None).cast("double"))
    return ranked.unionByName(nulls)


def dense_position(order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    """``row_number`` over the given order (ties already broken by the caller's keys)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w)
