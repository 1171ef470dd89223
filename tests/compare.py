"""Comparing a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("policies", "claims", "policy_changes", "claim_rules", "rate_card", "renewals", "orders", "lineitem")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float, Decimal)) else float(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(df, sql: str, data_dir: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Asserts the Spark DataFrame and the SQL give the same columns and rows.

    Rows are compared as bags unless ``ordered``; floats and decimals within
    a relative tolerance. Returns the row count.
    """
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} vs {len(expected)}"
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        for c, x, y in zip(cols, a, e):
            assert _close(x, y, rel), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n{a}\n{e}"
    return len(actual)
