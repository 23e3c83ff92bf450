"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "assays", "ligand_descriptor_values", "member_predictions", "attributions",
    "training_curves", "importance_scores", "learner_settings",
)


def duck(data_dir: str, sql: str, views: dict | None = None) -> pd.DataFrame:
    """Run SQL over the tables of ``data_dir`` and extra Parquet ``views`` (name -> folder)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, folder in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (float, int, str)):
        values = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(values, list):
            return tuple(_norm(x) for x in values)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.6g}")
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame) -> list:
    out = [tuple(_norm(v) for v in r) for r in df.astype(object).where(df.notna(), None).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, views: dict | None = None) -> None:
    """Same columns, same row count and the same rows in any order (floats to
    about six significant digits, since summation order differs)."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql, views)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
