"""Comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "post_export", "post_vectors", "search_requests", "lookup_requests",
    "agent_replies", "post_removals", "embedding_models", "vector_cells",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).df()


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo else ts
    return v


def rows(df: pd.DataFrame) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.itertuples(index=False)), key=repr)


def assert_same(spark_df, root: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck(root, sql)[list(got.columns)]
    a, b = rows(got), rows(want)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    diff = [x for x, y in zip(a, b) if x != y]
    assert a == b, f"first differing rows: {diff[:2]}"
