"""Compare a DataFrame with SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, 3)
        out.append((v is None, str(type(v)), str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalise(rows) -> Counter:
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')"
            )
    return con.execute(sql).fetchall()


def assert_same_rows(df, folder: str, sql: str) -> None:
    """The DataFrame and the SQL (on DuckDB over ``folder``) hold the same multiset of rows.

    Rows are sorted the same way on both sides and compared pairwise; doubles may differ
    by summation order, so they are compared with a relative tolerance.
    """
    got = sorted((tuple(r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(r) for r in duckdb_rows(folder, sql)), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"got {g}, expected {w}"
