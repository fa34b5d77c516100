"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return "|".join("" if x is None else str(norm(x, digits)) for x in v)
    if isinstance(v, dict):
        return "|".join(f"{k}={norm(x, digits)}" for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    return v


def key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def compare(df, folder: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Assert the Spark DataFrame and the SQL return the same multiset of rows and columns."""
    s_rows, s_cols = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((tuple(norm(x, digits) for x in r) for r in s_rows), key=key)
    b = sorted((tuple(norm(x, digits) for x in r) for r in d_rows), key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = []
    for x, y in zip(a, b):
        if x != y and not _close(x, y, rel):
            bad.append((x, y))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close(x, y, rel):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u == v:
            continue
        if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
            continue
        return False
    return True
