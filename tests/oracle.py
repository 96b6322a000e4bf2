"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["reviews", "holdout_reviews", "review_lines", "recommend_requests", "query_requests"]


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6))
    if v is None:
        return ("", "")
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat()[:19])
    return (type(v).__name__, v)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None) if hasattr(a, "tzinfo") else a == b
    return a == b


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert the same columns and the same multiset of rows; returns the row count."""
    cols, expected = duckdb_result(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
    exp_sorted = sorted(expected, key=lambda r: tuple(_norm(v) for v in r))
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
    return len(got)
