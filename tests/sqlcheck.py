"""Compare a Spark result with the same computation written in DuckDB SQL."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["samples", "holdout", "svm_lines", "datasets", "feature_views", "run_configs",
          "documents", "labels", "embeddings", "lineitem"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        if df[c].dtype.kind in "iub":
            df[c] = df[c].astype(float)
    return df.sort_values(key + [c for c in df.columns if c not in key]).reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert set(expected.columns) <= set(got.columns), (list(got.columns), list(expected.columns))
    got = got[list(expected.columns)]
    assert len(got) == len(expected), (len(got), len(expected))
    key = [c for c in expected.columns if got[c].dtype.kind != "f" and expected[c].dtype.kind != "f"]
    a, b = _norm(got, key or list(expected.columns)), _norm(expected, key or list(expected.columns))
    for c in expected.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiub" and y.dtype.kind in "fiub":
            same = np.isclose(x.astype(float), y.astype(float), rtol=1e-7, atol=1e-9, equal_nan=True)
        else:
            same = np.asarray((x == y) | (x.isna() & y.isna()))
        assert same.all(), f"column {c} differs in {int((~same).sum())} rows"
