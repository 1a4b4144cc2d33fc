"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from decimal import Decimal

import duckdb

from darkstore.sources.tables import RAW_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, (int, Decimal)) and not isinstance(v, bool):
            out.append((1, f"{float(v):030.6f}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def normalise(rows: Iterable) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_rows_equal(actual: Iterable, expected: Iterable, tol: float = 1e-9) -> None:
    got, want = normalise(actual), normalise(expected)
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _same(a, b, tol), f"row {i} col {j}: {g} != {w}"


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    assert_rows_equal(df.collect(), expected, tol)
