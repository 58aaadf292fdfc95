"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table roots."""
    return os.environ["TEST_DATA_DIR"]


def table_root(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, np.generic):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9) -> None:
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    order = key or cols
    idx = [cols.index(k) for k in order]
    a = sorted(rows(actual, cols), key=lambda r: _key([r[i] for i in idx]))
    e = sorted(rows(expected, cols), key=lambda r: _key([r[i] for i in idx]))
    bad = 0
    first = None
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if not _same(va, ve, rel):
                bad += 1
                if first is None:
                    first = (c, ra, re_)
    assert bad == 0, f"{bad} differing cells; first: {first}"
