"""Boosted trees on small made-up tables, where splits and errors can be counted by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.operators import boosting
from smogcast.operators.boosting import Settings, fit_with_patience, split_gains, training_set
from smogcast.operators.models import Bundle, BundleStore

ONE_TREE = Settings(rounds=1, depth=2, rate=1.0, row_fraction=1.0, column_fraction=1.0, min_leaf=1)


def table(spark, n=400, seed=1, noise=0.1):
    draw = np.random.default_rng(seed)
    a, b, c = draw.normal(size=(3, n))
    y = 3 * a + np.where(b > 0, 5, 0) + noise * draw.normal(size=n)
    rows = [(i, float(p), float(q) if i % 7 else None, float(r), float(v)) for i, (p, q, r, v) in enumerate(zip(a, b, c, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y double")


def rmse(df):
    return df.agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]


def test_tree_and_gains_equal_a_hand_count(spark):
    rows = [(1, 0.0, 7.0, 10.0), (2, 0.0, 7.0, 12.0), (3, 1.0, 7.0, 20.0), (4, 2.0, 7.0, 30.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, y double")
    model = training_set(df, ["a", "b"], "y", ["id"]).fit(ONE_TREE)
    # The mean is 18 with squared error 248. a <= 0 leaves 2 and 50; then 20 and 30 part. 10 and 12 can't be told apart.
    gains = {r.feature: (r.total_gain, r.mean_gain) for r in split_gains(model, ["a", "b"]).collect()}
    assert gains == {"a": (pytest.approx(246.0), pytest.approx(123.0)), "b": (0.0, 0.0)}
    assert {r.id: r.prediction for r in model.predict(df, ["a", "b"]).collect()} == {1: 11.0, 2: 11.0, 3: 20.0, 4: 30.0}


def test_curve_ends_at_the_models_error_and_falls(spark):
    df = table(spark).withColumn("part", F.when(F.col("id") < 300, "train").otherwise("rest"))
    model = training_set(df.where("part = 'train'"), ["a", "b", "c"], "y", ["id"]).fit(Settings(rounds=40, depth=4, rate=0.2, row_fraction=1.0, min_leaf=5))
    curve = {(r.part, r["round"]): r.rmse for r in model.errors_by_round(df, ["a", "b", "c"], "y", "part").collect()}
    for part in ("train", "rest"):
        assert curve[part, 40] == pytest.approx(rmse(model.predict(df.where(F.col("part") == part), ["a", "b", "c"])))
        assert curve[part, 7] == pytest.approx(rmse(model.first_rounds(7).predict(df.where(F.col("part") == part), ["a", "b", "c"])))
    train = [curve["train", r] for r in range(41)]
    assert all(a >= b - 1e-12 for a, b in zip(train, train[1:])) and curve["rest", 40] < 0.5 * curve["rest", 0]


def test_order_of_rows_and_columns_changes_nothing(spark):
    df, s = table(spark), Settings(rounds=10, depth=4)
    # Small shards: a prediction is the mean of several ensembles.
    first = training_set(df, ["a", "b", "c"], "y", ["id"], shard_rows=150).fit(s)
    again = training_set(df.orderBy(F.desc("id")).repartition(3), ["a", "b", "c"], "y", ["id"], shard_rows=150).fit(s)
    assert first.trees.select("shard").distinct().count() == 3
    one = {r.id: r.prediction for r in first.predict(df, ["a", "b", "c"]).collect()}
    other = {r.id: r.prediction for r in again.predict(df.select("y", "c", "b", "id", "a").orderBy("c"), ["a", "b", "c"]).collect()}
    assert one == other
    with pytest.raises(ValueError, match="missing feature columns"):
        first.predict(df.drop("b"), ["a", "b", "c"])


def test_each_shard_is_boosted_by_a_task_of_its_own(spark):
    model = training_set(table(spark), ["a", "b", "c"], "y", ["id"], shard_rows=34).fit(Settings(rounds=2, depth=2))
    # A task writes one file.
    assert len(model.trees.inputFiles()) == model.trees.select("shard").distinct().count() == 12


def test_later_stages_equal_one_long_fit(spark):
    data = training_set(table(spark), ["a", "b", "c"], "y", ["id"])
    whole, half = data.fit(Settings(rounds=12, depth=3)), data.fit(Settings(rounds=6, depth=3))
    staged = data.fit(Settings(rounds=6, depth=3), after=half)
    df = table(spark)
    a, b = ({r.id: r.prediction for r in m.predict(df, ["a", "b", "c"]).collect()} for m in (whole, staged))
    assert a == pytest.approx(b, abs=1e-9)


def test_patience_stops_on_noise(spark):
    draw = np.random.default_rng(4)
    noise = spark.createDataFrame([(i, float(draw.normal()), float(draw.normal())) for i in range(600)], "id long, a double, y double")
    data = training_set(noise.where("id < 300"), ["a"], "y", ["id"])
    model, best = fit_with_patience(data, noise.where("id >= 300"), ["a"], "y", Settings(rounds=200, depth=4, rate=0.3), patience=10, stage=20)
    curve = [r.rmse for r in data.fit(Settings(rounds=best + 10, depth=4, rate=0.3)).errors_by_round(
        noise.where("id >= 300").withColumn("p", F.lit("x")), ["a"], "y", "p").orderBy("round").collect()]
    assert best < 100 and model.ensemble.rounds == best
    assert min(curve[1:]) == pytest.approx(curve[best])


def test_bundles_are_whole_and_switched_at_once(spark):
    df = table(spark)
    data = training_set(df, ["a", "b", "c"], "y", ["id"])
    codes = spark.createDataFrame([("city", "Here", 0)], "col string, value string, code int")
    old, new = (Bundle(data.fit(Settings(rounds=n, depth=3)), ["a", "b", "c"], {"rounds": n}, {"r2": 0.5}, codes) for n in (2, 5))
    store = BundleStore(spark, "a-test")
    with pytest.raises(LookupError):
        store.load()
    first = store.save(old)
    store.put_in_service(first)
    second = store.save(new)
    assert store.load().settings == {"rounds": 2}
    store.put_in_service(second)
    loaded = store.load()
    assert loaded.settings == {"rounds": 5} and loaded.metrics == {"r2": 0.5} and loaded.dictionary.collect() == codes.collect()
    assert sorted(loaded.score(df).select("id", "prediction").collect()) == sorted(new.score(df).select("id", "prediction").collect())
    store.put_in_service(first)
    assert store.load().settings == {"rounds": 2}
    with pytest.raises(ValueError):
        store.put_in_service("unfinished")


def test_nodes_taken_together_do_not_change_a_tree(monkeypatch):
    draw = np.random.default_rng(3)
    binned, residual = draw.integers(0, 16, size=(3000, 4)).astype(np.uint8), draw.normal(size=3000)
    settings = boosting.Settings(depth=8, min_leaf=5, bins=16)
    trees = []
    for nodes in (1, 7, 1000):
        monkeypatch.setattr(boosting, "NODES_AT_ONCE", nodes)
        trees.append(boosting.grow_tree(binned, residual, np.arange(3000), np.arange(4), settings))
    for tree, leaf in trees[1:]:
        assert all((tree[k] == trees[0][0][k]).all() for k in tree) and (leaf == trees[0][1]).all()


def test_scores_do_not_depend_on_the_rows_beside():
    x = np.random.default_rng(4).normal(size=(5000, 3)).astype(np.float32)
    cuts = [np.linspace(-2, 2, 15).astype(np.float32).astype(float)] * 3
    table = boosting._boost(0, x, x[:, 0].astype(float), cuts, boosting.Settings(rounds=5, depth=4, bins=16), None)
    model = boosting.Ensemble({c: table.column(c).to_numpy() for c in table.column_names})
    assert (model.predict(x)[2040:2060] == np.concatenate([model.predict(x[i : i + 1]) for i in range(2040, 2060)])).all()
    assert np.corrcoef(model.predict(x), x[:, 0])[0, 1] > 0.9


def test_rows_are_compared_once_with_each_cut_and_reach_their_leaves():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 3)).astype(np.float32)
    cuts = [np.linspace(-2, 2, 15).astype(np.float32).astype(float)] * 3
    table = boosting._boost(0, x, x[:, 0] * x[:, 1] + draw.normal(size=3000), cuts, boosting.Settings(rounds=30, depth=9, min_leaf=1, bins=16), None)
    model = boosting.Ensemble({c: table.column(c).to_numpy() for c in table.column_names})
    # Thirty trees have thousands of splits.
    assert len(model.cuts) <= 3 * 15 < sum(f >= 0 for f in table.column("feature").to_pylist()) / 20

    trees = {}
    for node in table.to_pylist():
        trees.setdefault(node["round"], []).append(node)

    def walked(row):
        total = 0.0
        for nodes in trees.values():
            node = nodes[0]
            while node["feature"] >= 0:
                node = nodes[node["below"] + int(row[node["feature"]] > node["threshold"])]
            total += node["value"]
        return total

    assert model.predict(x[:99]).tolist() == [walked(row) for row in x[:99]]
