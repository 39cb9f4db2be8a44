"""Training jobs: regressors of the air-quality index, their comparison, and saved bundles for scoring."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import reduce

from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators import metrics as M
from smogcast.operators.boosting import Settings, fit_with_patience, training_set
from smogcast.operators.encoding import apply_dictionary, fit_dictionary
from smogcast.operators.models import Bundle, BundleStore, assemble
from smogcast.plans.evaluation import rank_of
from smogcast.plans.features import label_encode
from smogcast.plans.model_table import KEY, feed_version, model_table
from smogcast.plans.selection import selected_features
from smogcast.session import cut_lineage, saved_once, state_dir

log = logging.getLogger(__name__)

# Each row's place in a tree is kept from level to level; otherwise every level would walk all rows down from the root again.
TREE = {"maxDepth": 15, "minInstancesPerNode": 10, "cacheNodeIds": True}
FOREST = {"numTrees": 100, "maxDepth": 15, "minInstancesPerNode": 5, "featureSubsetStrategy": "sqrt", "maxMemoryInMB": 1024, "cacheNodeIds": True}
BOOSTED = Settings()
SERVING = Settings(rounds=600, depth=10, rate=0.08)


def labelled_part(table: DataFrame, split: str) -> DataFrame:
    return table.where((F.col("split") == split) & F.col(P.TARGET).isNotNull())


def _fit_trees(estimator, table: DataFrame, features: list[str]):
    data = assemble(labelled_part(table, "train"), features).select("features", F.col(P.TARGET).cast("double").alias("y"))
    return estimator.setFeaturesCol("features").setLabelCol("y").setSeed(P.SEED).fit(cut_lineage(data))


def fit_decision_tree(table: DataFrame, features: list[str]) -> Bundle:
    return Bundle(_fit_trees(DecisionTreeRegressor(**TREE), table, features), features, TREE)


def fit_random_forest(table: DataFrame, features: list[str]) -> Bundle:
    return Bundle(_fit_trees(RandomForestRegressor(**FOREST), table, features), features, FOREST)


def fit_extra_trees(table: DataFrame, features: list[str]) -> Bundle:
    """Trees that all see every row and differ by the features tried at each split."""
    settings = FOREST | {"bootstrap": False}
    return Bundle(_fit_trees(RandomForestRegressor(**settings), table, features), features, settings)


def fit_boosted_trees(table: DataFrame, features: list[str], settings: Settings = BOOSTED) -> Bundle:
    data = training_set(labelled_part(table, "train"), features, P.TARGET, KEY, settings.seed)
    return Bundle(data.fit(settings), features, asdict(settings))


def fit_boosted_with_patience(table: DataFrame, features: list[str], settings: Settings = BOOSTED) -> Bundle:
    """Boosting that ends once 50 rounds in a row bring no lower validation error."""
    data = training_set(labelled_part(table, "train"), features, P.TARGET, KEY, settings.seed)
    model, best = fit_with_patience(data, labelled_part(table, "validation"), features, P.TARGET, settings)
    return Bundle(model, features, asdict(settings) | {"best_rounds": best})


LEARNERS: dict[str, Callable[[DataFrame, list[str]], Bundle]] = {
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "extra_trees": fit_extra_trees,
    "boosted_trees": fit_boosted_trees,
    "boosted_early_stop": fit_boosted_with_patience,
}


def scored(bundle: Bundle, table: DataFrame) -> DataFrame:
    """``station_id, ts, split, actual, predicted`` for every row."""
    rows = table.select(*KEY, "split", F.col(P.TARGET).cast("double").alias("actual"), *(f for f in bundle.features if f not in KEY))
    return bundle.score(rows, "predicted").select(*KEY, "split", "actual", "predicted")


def trained(spark: SparkSession, data_dir: str, learner: Callable[[DataFrame, list[str]], Bundle]) -> tuple[Bundle, DataFrame]:
    """A model fitted on the selected features, with its predictions for every labelled panel hour."""
    table = model_table(spark, data_dir)
    bundle = learner(table, selected_features(spark, data_dir))
    return bundle, scored(bundle, table)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained(spark, data_dir, fit_decision_tree)[1].drop("actual")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained(spark, data_dir, fit_random_forest)[1].drop("actual")


def train_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained(spark, data_dir, fit_extra_trees)[1].drop("actual")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained(spark, data_dir, fit_boosted_trees)[1].drop("actual")


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of boosting that stops by validation error, with the number of rounds it kept."""
    bundle, rows = trained(spark, data_dir, fit_boosted_with_patience)
    return rows.drop("actual").withColumn("best_rounds", F.lit(bundle.settings["best_rounds"]))


def learning_curve_of(bundle: Bundle, table: DataFrame) -> DataFrame:
    """``round, train_rmse, validation_rmse, best``: the errors of the model cut off after each round."""
    watched = table.where(F.col("split").isin("train", "validation"))
    errors = bundle.model.errors_by_round(watched, bundle.features, P.TARGET, "split").where("round > 0")
    wide = errors.groupBy("round").agg(*(F.max(F.when(F.col("split") == s, F.col("rmse"))).alias(f"{s}_rmse") for s in ("train", "validation")))
    first = F.min(F.struct("validation_rmse", "round")).over(Window.partitionBy())
    return wide.select("round", "train_rmse", "validation_rmse", (F.col("round") == first["round"]).alias("best"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation error of the boosted trees after every round."""
    table = model_table(spark, data_dir)
    return learning_curve_of(fit_boosted_trees(table, selected_features(spark, data_dir)), table)


def part_metrics(rows: DataFrame) -> dict[str, dict[str, float]]:
    """Metrics by part of scored rows that have an actual value."""
    return {r["split"]: r.asDict() for r in M.regression_metrics(rows.where("actual is not null"), ["split"]).collect()}


def compared_models(table: DataFrame, features: list[str], learners: dict[str, Callable] = LEARNERS) -> DataFrame:
    """Each model's metrics on every part, its training time, and its rank by validation r2.

    The models are trained side by side and saved as bundles of their names. One that fails is left out, with a warning.
    """
    spark = table.sparkSession

    def train(name: str) -> tuple[str, float, Bundle] | None:
        start = time.perf_counter()
        try:
            bundle = learners[name](table, features)
            return name, time.perf_counter() - start, bundle
        except Exception:
            log.warning("%s could not be trained and is left out", name, exc_info=True)

    with ThreadPoolExecutor(len(learners)) as pool:
        fitted = [f for f in pool.map(train, learners) if f]
    if not fitted:
        raise RuntimeError("no model could be trained")
    rows = None
    for name, _, bundle in fitted:
        BundleStore(spark, name).save(bundle)
        one = scored(bundle, table).withColumn("model", F.lit(name))
        rows = one if rows is None else rows.unionByName(one)
    metrics = cut_lineage(M.regression_metrics(rows.where("actual is not null"), ["model", "split"]))
    times = spark.createDataFrame([f[:2] for f in fitted], "model string, train_seconds double")
    return metrics.join(times, "model").join(rank_of(metrics).select("model", "rank"), "model").select(
        "model", "split", "n", "rmse", "mae", "r2", "mape", "within_25", "train_seconds", "rank")


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five regressors trained on the same rows and features, ranked by validation r2; saved as CSV with a header."""
    table = model_table(spark, data_dir)
    compared = cut_lineage(compared_models(table, selected_features(spark, data_dir)))
    compared.orderBy("rank", "split").coalesce(1).write.option("header", True).csv(state_dir(spark, "model-comparison"))
    return compared


def fit_serving_bundle(spark: SparkSession, data_dir: str, table: DataFrame, settings: Settings = SERVING) -> Bundle:
    """The model for forecasts and what-if requests, with its codes of cities and states."""
    bundle = fit_boosted_trees(table, list(P.SERVING_FEATURES), settings)
    bundle.dictionary = label_encode(spark, data_dir)
    return bundle


def kept_scores(bundle: Bundle, version: str, table: DataFrame) -> DataFrame:
    """A saved version's predictions for ``table``, the rows it is judged on, which are scored only once."""
    return saved_once(table.sparkSession, f"scores/{version}", lambda: scored(bundle, table))


def save_judged(store: BundleStore, bundle: Bundle, table: DataFrame) -> str:
    """Save a new version with its metrics on every part of ``table``."""
    return store.save(bundle, lambda saved, version: part_metrics(kept_scores(saved, version, table)))


def serving_bundle(spark: SparkSession, data_dir: str, name: str | None = None) -> Bundle:
    """The bundle in service under ``name``, fitting nothing.

    Without a name it is the one of these feeds, which the first call trains and puts into service.
    """
    store = BundleStore(spark, name or f"serving-{feed_version(spark, data_dir)}")
    if name is None and store.in_service() is None:
        table = model_table(spark, data_dir)
        store.put_in_service(save_judged(store, fit_serving_bundle(spark, data_dir, table), table))
    return store.load()


def serving_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the reloaded serving bundle for every labelled panel hour."""
    serving_bundle(spark, data_dir)
    store = BundleStore(spark, f"serving-{feed_version(spark, data_dir)}")
    version = store.in_service()
    return kept_scores(store.load(version), version, model_table(spark, data_dir)).drop("actual")


def promoted(serving: dict, candidate: dict, loss: float = 0.02) -> bool:
    """Whether the candidate goes into service: unless its r2 is clearly lower, or one of them has none."""
    return None not in (serving["r2"], candidate["r2"]) and serving["r2"] - candidate["r2"] <= loss


def retrain_and_promote(spark: SparkSession, data_dir: str, store: BundleStore | None = None) -> DataFrame:
    """Compare the model in service with one that also learned from the validation part, and switch if that is no worse.

    Both score the test part. The former version stays in ``store``, so the switch can be undone. Without a store the
    round is played on a copy of the serving bundle, and the jobs that use that one notice nothing.
    """
    table = model_table(spark, data_dir)
    grown = table.withColumn("split", F.when(F.col("split") == "validation", "train").otherwise(F.col("split")))
    with ThreadPoolExecutor(1) as pool:
        # If there is no serving bundle yet, both models are trained side by side.
        fitted = pool.submit(fit_serving_bundle, spark, data_dir, grown)
        if store is None:
            store = BundleStore(spark, f"retraining-{uuid.uuid4().hex}")
            store.put_in_service(store.save(serving_bundle(spark, data_dir)))
        serving, candidate = store.load(), fitted.result()
    version = save_judged(store, candidate, grown)

    sizes = {name: labelled_part(rows, "train").count() for name, rows in (("serving", table), ("candidate", grown))}
    # The candidate was judged on the same test rows when it was saved.
    metrics = {"serving": part_metrics(scored(serving, labelled_part(table, "test")))["test"], "candidate": candidate.metrics["test"]}
    switch = promoted(metrics["serving"], metrics["candidate"])
    rows = [(name, sizes[name], m["n"], m["rmse"], m["mae"], m["r2"], m["within_25"], switch == (name == "candidate")) for name, m in metrics.items()]
    report = spark.createDataFrame(rows, "model string, train_n long, test_n long, rmse double, mae double, r2 double, within_25 double, promoted boolean")
    report.coalesce(1).write.json(state_dir(spark, "retraining-report"))
    if switch:
        store.put_in_service(version)
    return report


def unseen_city_evaluation(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Per city the test errors of a model that never saw it, beside those of the serving model.

    Cities are dealt to groups by a seeded hash, and each group is scored by a model of all other cities, whose
    codes of cities and states come from its own rows.
    """
    table = model_table(spark, data_dir).withColumn("grp", F.pmod(F.xxhash64(F.lit(P.SEED), "city"), F.lit(groups)))

    def score(group: int) -> DataFrame | None:
        others = labelled_part(table, "train").where(F.col("grp") != group)
        own = labelled_part(table, "test").where(F.col("grp") == group)
        if others.isEmpty() or own.isEmpty():
            return None
        codes = cut_lineage(fit_dictionary(others, ["city", "state"]))
        others, own = (apply_dictionary(apply_dictionary(rows, codes, "city"), codes, "state") for rows in (others, own))
        return scored(fit_boosted_trees(others, list(P.SERVING_FEATURES), SERVING), own).select(*KEY, F.col("predicted").alias("unseen"))

    with ThreadPoolExecutor(groups) as pool:
        parts = [rows for rows in pool.map(score, range(groups)) if rows is not None]
    test = labelled_part(table, "test")
    known = scored(serving_bundle(spark, data_dir), test).select(*KEY, "actual", F.col("predicted").alias("known"))
    rows = test.select(*KEY, "city").join(known, KEY)
    unseen = reduce(DataFrame.unionByName, parts) if parts else rows.select(*KEY, F.lit(None).cast("double").alias("unseen"))
    errors = rows.join(unseen, KEY, "left").select("city", *((F.col(c) - F.col("actual")).alias(c) for c in ("unseen", "known")))
    return errors.groupBy("city").agg(F.count("*").alias("n"), *(
        a.alias(f"{c}_{name}") for c in ("unseen", "known") for name, a in (("rmse", F.sqrt(F.avg(F.col(c) ** 2))), ("mae", F.avg(F.abs(c))))))


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions before a bundle is saved and after it is loaded in a new session."""
    table = model_table(spark, data_dir)
    bundle = fit_boosted_trees(table, selected_features(spark, data_dir))
    rows = cut_lineage(scored(bundle, table))
    bundle.metrics, bundle.dictionary = part_metrics(rows), label_encode(spark, data_dir)
    store = BundleStore(spark, "roundtrip")
    version = store.save(bundle)
    again = BundleStore(spark.newSession(), "roundtrip").load(version)
    test = table.where("split = 'test'")
    before = rows.where("split = 'test'").select(*KEY, F.col("predicted").alias("before"))
    after = scored(again, test).select(*KEY, F.col("predicted").alias("after"))
    return before.join(after, KEY).select(*KEY, "before", "after", F.col("before").eqNullSafe(F.col("after")).alias("same"))
