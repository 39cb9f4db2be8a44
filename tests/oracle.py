"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_matches(spark_df, expected: pd.DataFrame, key, tol: float = 1e-9):
    """Same columns, same rows by key, values equal within a relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    key = list(key) if key else list(got.columns)

    def sort_key(df):
        return df.assign(_k=df[key].astype(str).agg("|".join, axis=1)).sort_values("_k").drop(columns="_k")

    g = sort_key(got).reset_index(drop=True)
    e = sort_key(expected).reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i in range(len(g)):
            if not _same(g.at[i, col], e.at[i, col], tol):
                bad.append((col, i, g.at[i, col], e.at[i, col]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
