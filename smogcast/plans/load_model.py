"""Multi-horizon load forecasting: one linear model per horizon maps an input window to all its future loads.

A window's inputs are the loads that the lag columns of its rows hold (all of the window but its last hour)
and the calendar position of its end. Loads count relative to the window's mean, so one model serves regions
of any size. Fitting needs only sums of products of inputs and targets: each Spark task adds up its windows,
the sums are added by row, and the driver solves a system whose size the preset fixes. The ridge strength is
the one with the smallest error on the validation windows.

Models are saved under the shared checkpoint folder and used again while the load table's files stay the same.
A series too short for training windows is forecast at the mean of its last window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.plans import load_series as LS
from smogcast.plans.load_reports import by_lead_day_of, by_step_of, pooled_metrics_of
from smogcast.session import cut_lineage, is_complete, state_dir
from smogcast.sources.tables import table_version

COMBINED = "combined"
RIDGES = [10.0**k for k in range(-6, 3)]
CALENDAR_INPUTS = 24 + 7 + 2


@dataclass
class LoadModel:
    """Weights of one horizon, for inputs scaled by ``input_mean`` and ``input_scale``; the first is the constant."""

    horizon: str
    lookback: int
    steps: int
    ridge: float
    train_windows: int
    input_mean: list[float]
    input_scale: list[float]
    weights: list[list[float]]


def combined_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total load as one gap-filled series."""
    total = LS.combined_load_series(spark, data_dir)
    return LS.filled_of(total.select(F.lit(COMBINED).alias("region"), "ts", F.col("total_mw").alias("load_mw")))


def samples_of(filled: DataFrame, lookback: int, horizon: int, fit_windows: int | None = None) -> DataFrame:
    """Windows with their ``history``, ``targets`` and ``split``.

    ``fit_windows`` bounds what a model is fitted on: the latest windows of the training part. Validation
    and test windows all stay.
    """
    windows = LS.split_of(LS.windows_of(filled, lookback, horizon))
    if fit_windows is not None:
        last = F.max(F.when(F.col("split") == "train", F.col("sample"))).over(Window.partitionBy(*LS.KEY))
        windows = windows.withColumn("_last", last).filter(
            (F.col("split") != "train") | (F.col("sample") > F.col("_last") - fit_windows)).drop("_last")
    before = Window.partitionBy(*LS.KEY).orderBy("ts").rowsBetween(-(lookback - 1), -1)
    history = filled.select(*LS.KEY, F.col("ts").alias("input_end"), F.col("load_mw").alias("last_load"),
                            F.transform(F.collect_list(F.struct("load_mw")).over(before), lambda s: s["load_mw"]).alias("history"))
    return windows.join(history, [*LS.KEY, "input_end"])


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)


def _inputs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each window's mean load and its input row."""
    history = _matrix(batch, "history")
    level = history.mean(1, keepdims=True)
    level[level == 0] = 1
    end = pd.DatetimeIndex(batch.column("input_end").to_pandas())
    season = 2 * np.pi * end.dayofyear.to_numpy() / 365.25
    return level, np.c_[history / level, np.eye(24)[end.hour], np.eye(7)[end.weekday], np.sin(season), np.cos(season)]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split, the products of inputs with inputs and targets, and in the last row the squared targets."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            level, x = _inputs(batch)
            x, y = np.c_[np.ones(len(x)), x], _matrix(batch, "targets") / level
            split = np.array(batch.column("split").to_pylist())
            for name in np.unique(split):
                rows = (split == name) & np.isfinite(x).all(1) & np.isfinite(y).all(1)
                a, b = x[rows], y[rows]
                part = np.r_[a.T @ np.c_[a, b], [np.r_[np.zeros(a.shape[1]), (b * b).sum(0)]]]
                sums[name] = sums.get(name, 0) + part
    for name, total in sums.items():
        yield pa.RecordBatch.from_pydict({"split": [name] * len(total), "row": pa.array(range(len(total)), pa.int32()), "sums": total.tolist()})


def _add(parts: pd.DataFrame) -> pd.DataFrame:
    return parts.iloc[:1].assign(sums=[np.sum(np.stack(parts["sums"]), axis=0)])


def window_sums(samples: DataFrame, inputs: int, steps: int) -> dict[str, np.ndarray]:
    """For each ``split`` of the windows, the sums that fitting needs."""
    schema = "split string, row int, sums array<double>"
    rows = samples.select("history", "targets", "input_end", "split")
    sums: dict[str, np.ndarray] = {}
    for r in rows.mapInArrow(_sums, schema).groupBy("split", "row").applyInPandas(_add, schema).toLocalIterator():
        sums.setdefault(r.split, np.zeros((inputs + 2, inputs + 1 + steps)))[r.row] = r.sums
    return sums


def fit_load_model(samples: DataFrame, name: str, lookback: int, steps: int) -> LoadModel:
    """Ridge regression of all ``steps`` targets at once on the training windows."""
    size = lookback - 1 + CALENDAR_INPUTS
    sums = window_sums(samples.filter("split <> 'test'"), size, steps)
    return solve_load_model(sums.get("train"), sums.get("validation"), name, lookback, steps)


def solve_load_model(train: np.ndarray | None, validation: np.ndarray | None, name: str, lookback: int, steps: int,
                     ridge: float | None = None) -> LoadModel:
    """The model that the windows' sums give; without a ``ridge``, the one that suits the validation windows."""
    size = lookback - 1 + CALENDAR_INPUTS
    nothing = np.zeros((size + 2, size + 1 + steps))
    train, seen = (nothing if s is None else s for s in (train, validation))
    n = int(train[0, 0])
    if n == 0:
        flat = np.r_[np.ones((1, steps)), np.zeros((size, steps))]
        return LoadModel(name, lookback, steps, 0.0, 0, [0.0] * size, [1.0] * size, flat.tolist())
    mean, target = train[0, 1 : size + 1] / n, train[0, size + 1 :] / n
    spread = train[1:-1, 1 : size + 1] / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    scale[scale < 1e-6] = 1
    values, vectors = np.linalg.eigh(spread / np.outer(scale, scale))
    shared = vectors.T @ ((train[1:-1, size + 1 :] / n - np.outer(mean, target)) / scale[:, None])

    def solved(ridge: float) -> np.ndarray:
        return np.r_[[target], vectors @ (shared / (np.maximum(values, 0) + ridge)[:, None])]

    def error(ridge: float) -> float:
        """Squared error on the validation windows, from their sums."""
        scaled = solved(ridge)
        w = np.r_[scaled[:1] - (mean / scale) @ scaled[1:], scaled[1:] / scale[:, None]]
        return float(seen[-1, size + 1 :].sum() - 2 * (w * seen[:-1, size + 1 :]).sum() + (w * (seen[:-1, : size + 1] @ w)).sum())

    if ridge is None:
        ridge = min(RIDGES, key=error) if seen[0, 0] else 1.0
    return LoadModel(name, lookback, steps, ridge, n, mean.tolist(), scale.tolist(), solved(ridge).tolist())


def forecast_windows(windows: DataFrame, model: LoadModel) -> DataFrame:
    """``windows`` (with ``history`` and ``input_end``) plus ``predicted``: the loads of the next hours."""
    mean, scale, weights = np.array(model.input_mean), np.array(model.input_scale), np.array(model.weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                level, x = _inputs(batch)
                loads = (weights[0] + (x - mean) / scale @ weights[1:]) * level
                loads = pa.array(loads.ravel(), from_pandas=True)
                offsets = pa.array(np.arange(batch.num_rows + 1) * model.steps, pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, loads)], names=[*batch.schema.names, "predicted"])

    return windows.mapInArrow(predict, ", ".join(f"`{n}` {t}" for n, t in windows.dtypes) + ", predicted array<double>")


def saved_load_models(spark: SparkSession, data_dir: str) -> list[LoadModel]:
    """The model of each horizon: loaded if saved for these load readings, else fitted and saved."""
    path = state_dir(spark, f"load-models-{table_version(spark, data_dir, 'load_readings')}", fresh=False)
    if not is_complete(spark, path):
        filled = cut_lineage(combined_filled(spark, data_dir))
        models = [fit_load_model(samples_of(filled, lookback, steps, fit_windows), name, lookback, steps)
                  for name, lookback, steps, fit_windows in P.LOAD_PRESETS]
        spark.createDataFrame(pa.Table.from_pylist([asdict(m) for m in models])).write.mode("append").parquet(path)
    found = {r.horizon: LoadModel(**r.asDict()) for r in spark.read.parquet(path).collect()}
    return [found[name] for name, *_ in P.LOAD_PRESETS]


def multi_horizon_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions per horizon, origin (last input hour) and step."""
    models = saved_load_models(spark, data_dir)
    filled = cut_lineage(combined_filled(spark, data_dir))
    out = None
    for m in models:
        test = samples_of(filled, m.lookback, m.steps).filter("split = 'test'").select("input_end", "history", "targets")
        steps = forecast_windows(test, m).select("input_end", F.posexplode(F.arrays_zip("targets", "predicted")).alias("pos", "v"))
        part = steps.select(F.lit(m.horizon).alias("horizon"), F.col("input_end").alias("origin"), (F.col("pos") + 1).alias("step"),
                            F.col("v.targets").alias("actual"), F.col("v.predicted").alias("predicted"))
        out = part if out is None else out.unionByName(part)
    return out


def load_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics per horizon.

    Stores the test predictions, and beside them the metrics and the errors by step and by lead day as JSON.
    """
    folder = state_dir(spark, "load-forecast-training")
    multi_horizon_load_model(spark, data_dir).write.partitionBy("horizon").parquet(f"{folder}/predictions")
    stored = spark.read.parquet(f"{folder}/predictions").filter("actual is not null")
    metrics = pooled_metrics_of(stored)
    for name, report in (("metrics", metrics), ("by_step", by_step_of(stored)), ("by_lead_day", by_lead_day_of(stored))):
        report.coalesce(1).write.json(f"{folder}/{name}")
    return metrics


def forecast_latest(filled: DataFrame, models: list[LoadModel]) -> DataFrame:
    """The next hours of every region that has a whole window; nothing older than the window counts."""
    out = None
    for m in models:
        rows = F.sort_array(F.collect_list(F.struct("ts", "load_mw")))
        latest = LS.latest_rows_of(filled, m.lookback).groupBy("region").agg(rows.alias("rows")).filter(F.size("rows") == m.lookback)
        windows = latest.select("region", F.element_at("rows", -1)["ts"].alias("input_end"),
                                F.transform(F.slice("rows", 1, m.lookback - 1), lambda r: r["load_mw"]).alias("history"))
        steps = forecast_windows(windows, m).select("region", "input_end", F.posexplode("predicted").alias("pos", "predicted"))
        part = steps.select("region", F.lit(m.horizon).alias("horizon"), (F.col("pos") + 1).alias("step"),
                            (F.col("input_end") + F.make_interval(hours=F.col("pos") + 1)).alias("target_ts"), "predicted")
        out = part if out is None else out.unionByName(part)
    return out


def load_forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every region from its latest window, by each horizon's saved model."""
    return forecast_latest(LS.fill_load_gaps(spark, data_dir), saved_load_models(spark, data_dir))
