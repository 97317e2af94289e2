"""Helpers that compare a job's rows with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()], cols


def rows_of_sql(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [tuple(_norm(v) for v in r) for r in res.fetchall()], cols


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree (columns by position), else a short description."""
    a, ca = rows_of_spark(spark_df)
    b, cb = rows_of_sql(con, sql)
    if len(ca) != len(cb):
        return f"columns differ: {ca} vs {cb}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if sa == sb:
        return None
    from collections import Counter

    ma, mb = Counter(a), Counter(b)
    only_a = list((ma - mb).elements())[:limit]
    only_b = list((mb - ma).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in SQL: {only_b}"
