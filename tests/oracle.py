"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("applications", "bureau_credits", "bureau_months", "prior_applications", "pos_cash_months",
          "card_months", "installments", "application_intake")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (int,)):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_matches(df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, columns=None):
    """Rows of ``df`` and of ``sql`` agree as multisets (floats within tolerance)."""
    cols, expected = rows_of_sql(data_dir, sql)
    columns = columns or df.columns
    got = [r.asDict() for r in df.select(*columns).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"

    def key(r):
        return tuple((0, "") if r[c] is None else (1, str(_norm(r[c], 6))) for c in columns)

    got.sort(key=key)
    expected.sort(key=key)
    for g, e in zip(got, expected):
        for c in columns:
            assert _close(_norm(g[c], 12), _norm(e[c], 12), rel, abs_tol), f"{c}: {g} != {e}"
