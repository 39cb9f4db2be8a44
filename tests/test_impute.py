import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from smogcast.operators.impute import IMPUTE_COLUMNS, _near_cells, knn_cells, knn_cells_in_blocks


def brute_force_cells(pdf, key, columns, k=5):
    """All-pairs reference over a pandas frame."""
    x = pdf[list(columns)].to_numpy(dtype=float)
    p = x.shape[1]
    present = ~np.isnan(x)
    means = np.nanmean(x, axis=0)
    order_key = list(zip(*[pdf[c].to_numpy() for c in key]))
    out = {}
    for r in range(len(x)):
        for c in np.where(~present[r])[0]:
            both = present[r] & present
            m = both.sum(axis=1)
            diff = np.where(both, x - np.nan_to_num(x[r]), 0.0)
            with np.errstate(divide="ignore", invalid="ignore"):
                d = np.sqrt(p / m * (diff * diff).sum(axis=1))
            ok = (m > 0) & present[:, c]
            ok[r] = False
            idx = sorted(np.where(ok)[0], key=lambda i: (d[i], order_key[i]))[:k]
            if not idx:
                val = means[c]
            elif any(d[i] == 0 for i in idx):
                val = float(np.mean([x[i, c] for i in idx if d[i] == 0]))
            else:
                wts = [1.0 / d[i] for i in idx]
                val = float(sum(w * x[i, c] for w, i in zip(wts, idx)) / sum(wts))
            out[(order_key[r], columns[c])] = val
    return out


def _compare(got_df, expected, key):
    got = {(tuple(r[c] for c in key), r.col): r.value for r in got_df.collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-6 * max(1.0, abs(v)), (k, got[k], v)


def test_worked_example(spark):
    rows = [(1, 1.0, 10.0), (2, 4.0, 40.0), (3, 9.0, 90.0), (4, 2.0, None)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    got = knn_cells(df, ["id"], ["x", "y"], k=2).collect()
    assert len(got) == 1 and abs(got[0].value - 20.0) < 1e-9


def test_ties_zero_distance_and_no_donor(spark):
    # Made-up rows: a duplicate donor at distance 0, ties in distance, and a column with one value.
    rows = [(1, 0.0, 1.0, None), (2, 0.0, 1.0, 5.0), (3, 2.0, None, None), (4, -2.0, 3.0, None),
            (5, 4.0, 1.0, None), (6, None, None, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    pdf = df.toPandas()
    expected = brute_force_cells(pdf, ["id"], ["a", "b", "c"], k=2)
    _compare(knn_cells(df, ["id"], ["a", "b", "c"], k=2), expected, ["id"])


def test_matches_brute_force_on_random_rows(spark):
    # Made-up readings with scattered gaps, repeated rows and a constant column.
    rng = np.random.default_rng(7)
    n = 60
    data = rng.normal(100, 30, size=(n, 4)).round(0)
    data[:, 3] = 5.0
    data[10] = data[11]
    mask = rng.random((n, 4)) < 0.15
    data[mask] = np.nan
    pdf = pd.DataFrame(data, columns=["a", "b", "c", "d"])
    pdf.insert(0, "id", range(n))
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "id long, a double, b double, c double, d double")
    expected = brute_force_cells(pdf, ["id"], ["a", "b", "c", "d"])
    _compare(knn_cells(df, ["id"], ["a", "b", "c", "d"]), expected, ["id"])


def test_clean_and_feature_tables(spark, sf001):
    from smogcast.plans import cleaning, features

    cleaned = cleaning.clean_observations(spark, sf001).cache()
    panel_rows = cleaning.ingest_observations(spark, sf001).count()
    assert 0 < cleaned.count() <= panel_rows
    assert "eu_aqi" not in cleaned.columns
    for c in IMPUTE_COLUMNS:
        assert cleaned.filter(F.col(c).isNull()).count() == 0, c
    table = features.engineer_features(spark, sf001)
    types = dict(table.dtypes)
    assert types["month"] == "int" and types["pm2_5"] == "float" and types["city_encoded"] == "int"
    assert table.count() == cleaned.count()


def blocks_by_brute_force(pdf, key, columns, k=5):
    """Each block on its own, its distances to six decimals; cells without a near row take the mean."""
    out, whole = {}, pdf[columns].mean()
    for _, block in pdf.groupby("block", dropna=False):
        x, keys = block[columns].to_numpy(dtype=float), list(zip(*[block[c] for c in key]))
        for r in range(len(x)):
            for c in np.flatnonzero(np.isnan(x[r])):
                near = []
                for i in range(len(x)):
                    both = ~np.isnan(x[i]) & ~np.isnan(x[r])
                    if i != r and both.any() and not np.isnan(x[i, c]):
                        d = np.sqrt(len(columns) / both.sum() * ((x[i] - x[r])[both] ** 2).sum())
                        near.append((round(d, 6), keys[i], d, x[i, c]))
                near = sorted(near)[:k]
                same = [v for _, _, d, v in near if d == 0]
                if same:
                    value = np.mean(same)
                elif near:
                    value = sum(v / d for *_, d, v in near) / sum(1 / d for *_, d, _ in near)
                else:
                    mean = block[columns[c]].mean()
                    value = whole.iloc[c] if np.isnan(mean) else mean
                if not np.isnan(value):
                    out[keys[r], columns[c]] = value
    return out


def test_blocks_equal_brute_force(spark):
    # Made-up readings with many ties, equal rows, a block of one row, one without a block, and an empty column.
    rng = np.random.default_rng(11)
    data = rng.integers(0, 4, size=(90, 5)).astype(float)
    data[rng.random(data.shape) < 0.25] = np.nan
    data[:, 4] = np.nan
    data[:30, 3] = np.nan
    pdf = pd.DataFrame(data, columns=list("abcde"))
    pdf.insert(0, "block", ["x"] * 30 + ["y"] * 55 + ["z"] + [None] * 4)
    pdf.insert(0, "h", rng.permutation(90))
    pdf.insert(0, "id", np.arange(90) // 3)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "id long, h int, block string, a double, b double, c double, d double, e double")
    expected = blocks_by_brute_force(pdf, ["id", "h"], list("abcde"))
    for tile in (4096, 16):
        _compare(knn_cells_in_blocks(df, ["id", "h"], ["block"], list("abcde"), tile=tile), expected, ["id", "h"])
    assert knn_cells_in_blocks(df.limit(0), ["id", "h"], ["block"], list("abcde")).count() == 0


def test_short_lists_find_the_nearest_rows():
    # Made-up readings: half the rows are copies, one column is nearly empty and one has no value.
    rng = np.random.default_rng(5)
    x = rng.integers(0, 50, size=(300, 6)).astype(float)
    x[:150] = x[0]
    x[rng.random(x.shape) < 0.1] = np.nan
    x[10:, 4], x[:, 5] = np.nan, np.nan
    rows = [{"_row": i, "id": i, "x": [None if np.isnan(v) else v for v in r], "has_gap": gap} for gap in (False, True) for i, r in enumerate(x)]
    table = pa.Table.from_pylist(rows)
    short, whole = (_near_cells(table, ["id"], 5, shortlist=n) for n in (6, 300))
    assert short.equals(whole)
    # One row for each gap that some other row can fill.
    assert short.num_rows == np.isnan(x[:, :5]).sum()


def test_filled_panel_is_saved(spark, sf001, tmp_path):
    from smogcast.plans import cleaning

    cells = cleaning.knn_impute_blocked(spark, sf001, str(tmp_path))
    panel = spark.read.parquet(str(tmp_path / "panel"))
    gaps = cleaning.capped_panel(spark, sf001).agg(*(F.count_if(F.col(c).isNull()) for c in IMPUTE_COLUMNS)).first()
    assert cells.count() == sum(gaps)
    assert panel.where(" or ".join(f"{c} is null" for c in IMPUTE_COLUMNS)).count() == 0
    one = cells.where("col = 'pm10'").first()
    assert panel.where((F.col("station_id") == one.station_id) & (F.col("ts") == one.ts)).first().pm10 == one.value


def test_the_panel_is_made_once_for_caps_and_rows(spark, sf001, monkeypatch):
    from smogcast.plans import cleaning

    read, caps = [], cleaning.C.winsor_caps
    monkeypatch.setattr(cleaning.C, "winsor_caps", lambda rows: read.extend(rows.inputFiles()) or caps(rows))
    assert cleaning.clean_observations(spark, sf001).count() > 0
    assert not read
