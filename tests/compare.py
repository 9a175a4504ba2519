"""Comparison of a Spark result with a DuckDB restatement: same rows (as a multiset), floats within a
relative tolerance, decimals compared as numbers, arrays and structs compared element-wise."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _round_floats(row, places=6):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(round(x, places))
        elif isinstance(x, tuple):
            out.append(_round_floats(x, places))
        else:
            out.append(x)
    return tuple(out)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-6):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert len(spark_df.columns) == len(rel_.columns), (spark_df.columns, rel_.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=lambda r: _key(_round_floats(r)))
    want.sort(key=lambda r: _key(_round_floats(r)))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
