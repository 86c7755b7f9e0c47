"""Helpers that compare a Spark job's rows with a DuckDB statement's rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("tournaments", "scores", "matches", "tabvp", "changes", "ledger")


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the archive's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def norm(v):
    """A value in a form that compares equal across the two engines."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def rows_of(values) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(norm(v) for v in r) for r in values)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return rows_of(con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    """A short description of how two multisets differ."""
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in the first, e.g. {list(only_a)[:limit]}; "
            f"{sum(only_b.values())} only in the second, e.g. {list(only_b)[:limit]}")
