"""Order-insensitive comparison of a DataFrame with rows from DuckDB, with a float tolerance."""

import datetime
import glob
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((str(type(x)), round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def close(a, b, tol=1e-7):
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, query: str, tol: float = 1e-7):
    cols = df.columns
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)
    cur = con.execute(query)
    ecols = [d[0] for d in cur.description]
    assert sorted(cols) == sorted(ecols), (cols, ecols)
    idx = [ecols.index(c) for c in cols]
    exp = sorted((tuple(norm(r[i]) for i in idx) for r in cur.fetchall()), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert close(g, e, tol), (g, e)
