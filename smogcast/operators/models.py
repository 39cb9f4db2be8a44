"""Model helpers: feature assembly, regressors, scoring and saved model bundles.

A *bundle* is a saved model plus the ordered feature list, settings and metrics (JSON) and
optionally code dictionaries (Parquet), so scoring jobs reload everything from one folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.operators.boosting import BoostedTrees
from smogcast.session import complete_tables, is_complete, state_dir

MODEL_CLASSES = {
    "DecisionTreeRegressionModel": DecisionTreeRegressionModel,
    "RandomForestRegressionModel": RandomForestRegressionModel,
    "GBTRegressionModel": GBTRegressionModel,
    "BoostedTrees": BoostedTrees,
}


def finite_or_zero(c) -> Any:
    """Null, NaN and infinities count as 0."""
    x = F.col(c).cast("double") if isinstance(c, str) else c.cast("double")
    return F.when(x.isNull() | F.isnan(x) | x.isin(float("inf"), float("-inf")), F.lit(0.0)).otherwise(x)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features", narrow: bool = True) -> DataFrame:
    """Add a dense feature vector in the given column order; missing values count as 0.

    ``narrow`` rounds every value through single precision first, as the models were trained.
    """
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    cols = {f"_f_{i}": (finite_or_zero(f).cast("float").cast("double") if narrow else finite_or_zero(f))
            for i, f in enumerate(features)}
    staged = df.withColumns(cols)
    vec = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(staged)
    return vec.drop(*cols)


def _loaded(spark: SparkSession, name: str, path: str) -> Any:
    model_class = MODEL_CLASSES[name]
    return model_class.load(spark, f"{path}/model") if model_class is BoostedTrees else model_class.load(f"{path}/model")


@dataclass
class Bundle:
    """A fitted model with everything scoring needs."""

    model: Any
    features: list[str]
    settings: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, Any] = field(default_factory=dict)
    dictionary: DataFrame | None = None

    def score(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add ``out``: the model's prediction on features taken by name in the saved order."""
        if isinstance(self.model, BoostedTrees):
            return self.model.predict(df, self.features, out)
        vec = assemble(df, self.features, out="_features")
        model = self.model.copy()
        model.setFeaturesCol("_features").setPredictionCol(out)
        return model.transform(vec).drop("_features")

    def save(self, spark: SparkSession, path: str, judge: Callable[[Bundle], dict[str, Any]] | None = None) -> None:
        if isinstance(self.model, BoostedTrees):
            self.model.save(f"{path}/model")
        else:
            self.model.write().save(f"{path}/model")
        if self.dictionary is not None:
            self.dictionary.write.parquet(f"{path}/dictionary")
        if judge is not None:
            self.metrics = judge(replace(self, model=_loaded(spark, type(self.model).__name__, path)))
        # Written last: a bundle counts as saved once this part is there.
        meta = {"features": self.features, "settings": self.settings, "metrics": self.metrics,
                "model_class": type(self.model).__name__}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        model = _loaded(spark, meta["model_class"], path)
        saved = f"{path}/dictionary"
        dictionary = spark.read.parquet(saved) if is_complete(spark, saved) else None
        return cls(model, meta["features"], meta["settings"], meta["metrics"], dictionary)


class BundleStore:
    """Versions of a named bundle, and which of them is in service.

    Versions and decisions are only ever added. A version counts once its last part is written, and the last
    complete decision holds. So readers see whole bundles, a switch takes effect at once, and it can be
    undone by deciding for the former version.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = state_dir(spark, f"bundles/{name}", fresh=False)

    def save(self, bundle: Bundle, judge: Callable[[Bundle, str], dict[str, Any]] | None = None) -> str:
        """Save a new version and return its id; it isn't in service yet.

        ``judge`` gets the bundle with its model as read back, and the id; what it returns is saved as the metrics.
        """
        version = uuid.uuid4().hex
        bundle.save(self.spark, f"{self.folder}/versions/{version}", judge and (lambda saved: judge(saved, version)))
        return version

    def put_in_service(self, version: str) -> None:
        if not is_complete(self.spark, f"{self.folder}/versions/{version}/meta"):
            raise ValueError(f"no complete version {version}")
        decisions = complete_tables(self.spark, f"{self.folder}/decisions")
        number = int(decisions[-1][:8]) + 1 if decisions else 0
        decision = self.spark.createDataFrame([(version,)], "version string").coalesce(1)
        decision.write.text(f"{self.folder}/decisions/{number:08d}-{uuid.uuid4().hex[:8]}")

    def in_service(self) -> str | None:
        decisions = complete_tables(self.spark, f"{self.folder}/decisions")
        return self.spark.read.text(f"{self.folder}/decisions/{decisions[-1]}").first()[0] if decisions else None

    def load(self, version: str | None = None) -> Bundle:
        """A version, by default the one in service."""
        version = version or self.in_service()
        if version is None:
            raise LookupError(f"no bundle in service in {self.folder}")
        return Bundle.load(self.spark, f"{self.folder}/versions/{version}")


def importances_table(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """``(feature, importance)`` from a tree model's normalised importances."""
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")
