"""Feature selection, training jobs and the serving bundle; small settings keep the fits short."""

import math
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from smogcast.functions import presets as P
from smogcast.operators.boosting import Settings
from smogcast.operators.metrics import regression_metrics
from smogcast.plans import  selection, training
from smogcast.plans import model_table as model_tables
from smogcast.plans.model_table import model_table
from smogcast.plans.splits import split_panel

SHORT = Settings(rounds=30, depth=4, rate=0.2)


def test_ranks_skip_missing_scores_and_share_ties(spark):
    def scores(**by_feature):
        return spark.createDataFrame(list(by_feature.items()), "feature string, score double")

    merged = selection.merged_scores({"one": scores(a=3.0, b=3.0, c=1.0, d=None, e=None), "two": scores(a=1.0, b=2.0, c=None, d=5.0, e=None)})
    chosen = {r.feature: (r.one, r.two, r.mean_rank, r.selected, r.position) for r in selection.chosen_features(merged, 2, ["c", "absent"]).collect()}
    assert chosen == {
        "a": (3.0, 1.0, 2.25, False, None), "b": (3.0, 2.0, 1.75, True, 2), "c": (1.0, None, 3.0, True, 3),
        "d": (None, 5.0, 1.0, True, 1), "e": (None, None, None, False, None)}


def test_features_are_scored_without_a_split(spark, sf001, monkeypatch):
    read, kept = [], model_tables.saved_once
    monkeypatch.setattr(model_tables, "saved_once", lambda spark, name, build: read.append(name) or kept(spark, name, build))
    rows, features = selection.labelled_features(spark, sf001)
    assert len(read) == 1 and read[0].startswith("feature-table")
    labelled = model_table(spark, sf001).drop("split").where("us_aqi is not null")
    assert rows.columns == labelled.columns and rows.count() == labelled.count() and rows.exceptAll(labelled).isEmpty()


def test_scores_are_worked_out_once(spark, sf001):
    scores = selection.feature_scores(*selection.labelled_features(spark, sf001))
    # Scores that still have to be worked out would read the feature table's files each time.
    assert len(scores) == 5 and not any(table.inputFiles() for table in scores.values())


def test_trees_keep_the_place_of_each_row(spark, sf001):
    table = model_table(spark, sf001)
    for fit in (training.fit_decision_tree, training.fit_random_forest, training.fit_extra_trees):
        assert fit(table, ["pm2_5", "pm10"]).model.getCacheNodeIds()


def test_selected_features(spark, sf001):
    rows = {r.feature: r for r in selection.select_features(spark, sf001).collect()}
    chosen = sorted((r for r in rows.values() if r.selected), key=lambda r: r.position)
    assert set(rows) == set(selection.candidates(model_table(spark, sf001)))
    assert [r.position for r in chosen] == list(range(1, len(chosen) + 1)) and len(chosen) >= P.TOP_FEATURES
    assert all(rows[f].selected for f in P.REQUIRED_FEATURES)
    assert [(r.mean_rank, r.feature) for r in chosen] == sorted((r.mean_rank, r.feature) for r in chosen)
    assert selection.selected_features(spark, sf001) == [r.feature for r in chosen]
    gains = selection.boosted_gain_importances(spark, sf001).collect()
    assert math.isclose(sum(r.mean_gain for r in gains), 1.0) and min(r.total_gain for r in gains) >= 0


@pytest.mark.parametrize("train", [training.train_decision_tree, training.train_random_forest, training.train_extra_trees,
                                   training.train_boosted_trees, training.boosted_early_stopping, training.serving_model_bundle])
def test_models_beat_the_training_mean(spark, sf001, train):
    rows = train(spark, sf001).cache()
    parts = split_panel(spark, sf001)
    assert rows.count() == parts.count() and rows.select("station_id", "ts", "split").exceptAll(parts).count() == 0
    labels = model_table(spark, sf001).select("station_id", "ts", F.col(P.TARGET).cast("double").alias("actual"))
    mean = labels.join(rows.where("split = 'train'"), ["station_id", "ts"]).agg(F.avg("actual")).first()[0]
    both = rows.where("split = 'validation'").join(labels.where("actual is not null"), ["station_id", "ts"])
    ours, theirs = both.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2), F.avg((F.col("actual") - mean) ** 2)).first()
    assert ours < theirs


def test_a_roundtrip_scores_with_each_bundle_once(spark, sf001, monkeypatch):
    calls, score = [], training.scored
    monkeypatch.setattr(training, "scored", lambda bundle, rows: calls.append(bundle) or score(bundle, rows))
    assert training.model_bundle_roundtrip(spark, sf001).where("same").count() > 0
    assert len(calls) == 2


def test_a_failing_model_is_left_out(spark, sf001):
    def fails(table, features):
        raise ArithmeticError("made up for the test")

    table = model_table(spark, sf001)
    learners = {"decision_tree": training.fit_decision_tree, "boosted_trees": training.fit_boosted_trees, "broken": fails}
    rows = training.compared_models(table, ["pm2_5", "pm10", "ozone"], learners).collect()
    assert {(r.model, r.split) for r in rows} == {(m, s) for m in ("decision_tree", "boosted_trees") for s in ("train", "validation", "test")}
    best = max((r for r in rows if r.split == "validation"), key=lambda r: r.r2)
    assert {r.rank for r in rows if r.model == best.model} == {1}
    tree = training.scored(training.fit_decision_tree(table, ["pm2_5", "pm10", "ozone"]), table).where("actual is not null")
    expected = {r.split: r.rmse for r in regression_metrics(tree, ["split"]).collect()}
    assert {r.split: r.rmse for r in rows if r.model == "decision_tree"} == pytest.approx(expected)


def test_the_panel_is_scored_once_for_metrics_and_predictions(spark, sf001, monkeypatch):
    bundle = training.serving_bundle(spark, sf001)
    monkeypatch.setattr(training, "scored", None)
    rows = training.serving_model_bundle(spark, sf001)
    assert rows.columns == ["station_id", "ts", "split", "predicted"]
    monkeypatch.undo()
    table = model_table(spark, sf001)
    again = training.scored(bundle, table).drop("actual")
    assert rows.count() == table.count() and rows.exceptAll(again).isEmpty()
    expected = training.part_metrics(training.scored(bundle, table))
    assert {k: m["rmse"] for k, m in bundle.metrics.items()} == pytest.approx({k: m["rmse"] for k, m in expected.items()})


def test_a_retrained_model_is_promoted_unless_worse(spark, sf001):
    serving, candidate = training.retrain_and_promote(spark, sf001).orderBy(F.desc("model")).collect()
    assert (serving.model, candidate.model) == ("serving", "candidate")
    parts = {r.split: r["count"] for r in model_table(spark, sf001).where("us_aqi is not null").groupBy("split").count().collect()}
    assert serving.train_n == parts["train"] and candidate.train_n == parts["train"] + parts["validation"]
    assert serving.test_n == candidate.test_n == parts["test"]
    assert candidate.promoted == (serving.r2 - candidate.r2 <= 0.02) and serving.promoted != candidate.promoted
    assert training.promoted({"r2": 0.5}, {"r2": 0.49}) and not training.promoted({"r2": 0.5}, {"r2": 0.4})
    assert not training.promoted({"r2": None}, {"r2": 0.4})


def test_serving_model_and_candidate_are_trained_side_by_side(spark, sf001, monkeypatch):
    both, fit = Barrier(2), training.fit_serving_bundle

    def waits(*args):
        both.wait(timeout=120)
        return fit(*args)

    monkeypatch.setattr(training, "feed_version", lambda *_: "side-by-side")
    monkeypatch.setattr(training, "fit_serving_bundle", waits)
    assert training.retrain_and_promote(spark, sf001).where("promoted").count() == 1


def test_cities_are_scored_by_models_that_never_saw_them(spark, sf001, monkeypatch):
    seen, fit = [], training.fit_boosted_trees

    def watched(rows, features, settings=SHORT):
        seen.append({r.city for r in rows.select("city").distinct().collect()})
        return fit(rows, features, settings)

    training.serving_bundle(spark, sf001)
    monkeypatch.setattr(training, "fit_boosted_trees", watched)
    rows = training.unseen_city_evaluation(spark, sf001, groups=2).collect()
    test = model_table(spark, sf001).where("split = 'test' and us_aqi is not null")
    assert sum(r.n for r in rows) == test.count() and {r.city for r in rows} == {r.city for r in test.select("city").distinct().collect()}
    assert all(any(r.city not in cities for cities in seen) for r in rows if r.unseen_rmse is not None)
    assert all(r.known_rmse >= r.known_mae for r in rows)
