"""Feature selection over the model feature table: five scores for each feature, and the features to train on.

Candidates are the numeric columns of the feature table other than the label, the extra index and
the station key; rows are those with a label.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators.boosting import Settings, split_gains, training_set
from smogcast.operators.models import assemble, importances_table
from smogcast.operators.ranking import fractional_rank
from smogcast.plans.features import correlation_table
from smogcast.plans.model_table import KEY, feature_table, feed_version
from smogcast.session import cut_lineage, saved_once, state_dir

EXCLUDED = {P.TARGET, "eu_aqi", "station_id"}
NUMERIC = {"int", "bigint", "float", "double", "smallint", "tinyint"}
MI_BINS = 20


def candidates(table: DataFrame) -> list[str]:
    return [n for n, t in table.dtypes if t in NUMERIC and n not in EXCLUDED]


def labelled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The feature table's labelled rows and its candidates. Scores need no split, so none is made for them."""
    table = feature_table(spark, data_dir).filter(" and ".join(f"{c} is not null" for c in [P.TARGET, *KEY]))
    table = table.select(*KEY, *(c for c in table.columns if c not in KEY))
    return table, candidates(table)


def tree_importance_of(table: DataFrame, features: list[str], max_depth: int = 15, min_leaf: int = 50,
                       seed: int = P.SEED) -> DataFrame:
    """Impurity importance of each candidate from one regression tree, with fractional ranks."""
    spark = table.sparkSession
    data = cut_lineage(assemble(table, features).select("features", F.col(P.TARGET).cast("double").alias("y")))
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="y", maxDepth=max_depth,
                                 minInstancesPerNode=min_leaf, seed=seed, cacheNodeIds=True).fit(data)
    return fractional_rank(importances_table(spark, tree, features), "importance", "rank")


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    table, feats = labelled_features(spark, data_dir)
    return tree_importance_of(table, feats).select("feature", "importance", "rank")


def mutual_info_of(table: DataFrame, features: list[str], bins: int = MI_BINS) -> DataFrame:
    """Binned mutual information (nats) of each candidate with the label.

    Each column is cut into ``bins`` equal-width bins over its range; joint and marginal counts are
    grouped aggregates over the long ``(feature, x_bin, y_bin)`` table, so the estimate needs two
    passes whatever the table size. Rows with a missing feature value are left out of that
    feature's estimate.
    """
    y = F.col(P.TARGET).cast("double")
    bounds = table.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(features)],
                       *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(features)],
                       F.min(y).alias("ylo"), F.max(y).alias("yhi")).first()

    def bin_of(col, lo, hi):
        if lo is None or hi is None or hi == lo:
            return F.when(col.isNotNull(), F.lit(0))
        return F.least(F.floor((col - F.lit(lo)) / F.lit((hi - lo) / bins)), F.lit(bins - 1)).cast("int")

    yb = bin_of(y, bounds["ylo"], bounds["yhi"])
    long = table.select(yb.alias("yb"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 bin_of(F.col(c).cast("double"), bounds[f"lo_{i}"], bounds[f"hi_{i}"]).alias("xb"))
        for i, c in enumerate(features)])).alias("kv")).select("kv.feature", "kv.xb", "yb") \
        .filter(F.col("xb").isNotNull() & F.col("yb").isNotNull())
    joint = long.groupBy("feature", "xb", "yb").agg(F.count(F.lit(1)).alias("nxy"))
    w_f = Window.partitionBy("feature")
    joint = joint.withColumn("n", F.sum("nxy").over(w_f)) \
                 .withColumn("nx", F.sum("nxy").over(Window.partitionBy("feature", "xb"))) \
                 .withColumn("ny", F.sum("nxy").over(Window.partitionBy("feature", "yb")))
    term = (F.col("nxy") / F.col("n")) * F.log((F.col("nxy") * F.col("n")) / (F.col("nx") * F.col("ny")))
    mi = joint.groupBy("feature").agg(F.sum(term).alias("mutual_info"))
    names = table.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(mi, "feature", "left").select(
        "feature", F.coalesce("mutual_info", F.lit(0.0)).alias("mutual_info"))


def mutual_info_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of every candidate with the label, ranked with fractional ties."""
    table, feats = labelled_features(spark, data_dir)
    return fractional_rank(mutual_info_of(table, feats), "mutual_info", "rank")


GAIN_ENSEMBLE = Settings(rounds=300, depth=6, rate=0.05, row_fraction=0.8, column_fraction=0.9)


def gain_importances_of(table: DataFrame, features: list[str], settings: Settings = GAIN_ENSEMBLE) -> DataFrame:
    """``feature, total_gain, mean_gain``: the squared error that splits on a feature save.

    The sum comes from one boosted ensemble, the mean per split from another with its own seed; means add up to 1.
    """
    data = training_set(table, features, P.TARGET, KEY)
    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(data.fit, (settings, replace(settings, seed=settings.seed + 1)))
    total = split_gains(first, features).select("feature", "total_gain")
    mean = split_gains(second, features).select("feature", "mean_gain")
    whole = F.sum("mean_gain").over(Window.partitionBy())
    return total.join(mean.withColumn("mean_gain", F.coalesce(F.try_divide("mean_gain", whole), F.lit(0.0))), "feature")


def boosted_gain_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean split gain of every candidate feature."""
    return gain_importances_of(*labelled_features(spark, data_dir))


def feature_scores(table: DataFrame, features: list[str]) -> dict[str, DataFrame]:
    """``feature, score`` by each of the five methods. They run side by side, and each reads the table's rows only once."""
    methods = (gain_importances_of, tree_importance_of, mutual_info_of, correlation_table)
    with ThreadPoolExecutor(len(methods)) as pool:
        gains, tree, information, correlation = pool.map(lambda method: cut_lineage(method(table, features)), methods)
    return {
        "correlation": correlation,
        "mutual_info": information.withColumnRenamed("mutual_info", "score"),
        "tree_importance": tree.select("feature", F.col("importance").alias("score")),
        "total_gain": gains.select("feature", F.col("total_gain").alias("score")),
        "mean_gain": gains.select("feature", F.col("mean_gain").alias("score")),
    }


def merged_scores(scores: dict[str, DataFrame]) -> DataFrame:
    """One row per feature: a column for each method's score, and ``mean_rank`` over the methods that score it."""
    ranked = None
    for method, table in scores.items():
        one = fractional_rank(table.select("feature", "score"), "score").withColumn("method", F.lit(method))
        ranked = one if ranked is None else ranked.unionByName(one)
    return ranked.groupBy("feature").agg(
        *(F.max(F.when(F.col("method") == m, F.col("score"))).alias(m) for m in scores), F.avg("rank").alias("mean_rank"))


def chosen_features(merged: DataFrame, best: int = P.TOP_FEATURES, required: list[str] = P.REQUIRED_FEATURES) -> DataFrame:
    """``merged`` with ``selected``, for the ``best`` features by mean rank and the required ones, and their ``position``.

    Equal ranks go by name; a feature that no method scores comes last. The table has one row per feature.
    """
    order = [F.col("mean_rank").asc_nulls_last(), F.col("feature")]
    place = F.row_number().over(Window.orderBy(*order))
    chosen = merged.withColumn("selected", (place <= best) | F.col("feature").isin(required))
    position = F.row_number().over(Window.partitionBy("selected").orderBy(*order))
    return chosen.withColumn("position", F.when(F.col("selected"), position).cast("int"))


def write_selection(scores: dict[str, DataFrame], folder: str) -> DataFrame:
    """Save each method's scores and the merged table, both with a header, and the list of selected features in order."""
    for method, table in scores.items():
        table.orderBy(F.desc_nulls_last("score"), "feature").coalesce(1).write.option("header", True).csv(f"{folder}/scores/{method}")
    chosen = cut_lineage(chosen_features(merged_scores(scores)))
    chosen.orderBy("mean_rank", "feature").coalesce(1).write.option("header", True).csv(f"{folder}/merged")
    chosen.where("selected").orderBy("position").select("feature").coalesce(1).write.text(f"{folder}/selected")
    return chosen


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with their mean rank over five methods, and which of them models are trained on."""

    def build() -> DataFrame:
        chosen = write_selection(feature_scores(*labelled_features(spark, data_dir)), state_dir(spark, "feature-selection"))
        return chosen.select("feature", "correlation", "mean_rank", "selected", "position")

    return saved_once(spark, f"selected-features-{feed_version(spark, data_dir)}", build)


def selected_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the features to train on, best first."""
    return [r["feature"] for r in select_features(spark, data_dir).where("selected").orderBy("position").collect()]
