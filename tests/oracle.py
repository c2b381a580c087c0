"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _rows(df: pd.DataFrame):
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r))


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9):
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for rg, rw in zip(g, w):
        assert all(_close(a, b, rel) for a, b in zip(rg, rw)), (rg, rw)
