"""Run SQL on DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import json
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

TABLES = [
    "payments",
    "payment_messages",
    "score_requests",
    "prediction_log",
    "confirmations",
    "drift_drops",
    "drift_baseline",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) if pd.Timestamp(a).tzinfo is None or pd.Timestamp(b).tzinfo is None else pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[list]:
    return [[_norm(v) for v in row] for row in pdf[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return [(0, "") if v is None else (1, json.dumps(v, default=str, sort_keys=True)) if not isinstance(v, (int, float)) else (1, f"{float(v):+.9e}") for v in row]


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = rows_of(got, cols)
    b = rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        assert all(_close(u, v, rel) for u, v in zip(x, y)), f"\n got {x}\nwant {y}"
