"""Result comparison helpers: multisets of rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def canon(value):
    """A comparable, hashable form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "item"):
        return canon(value.item())
    return value


def _element_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 1) + 0.0:.1f}")
    return (2, str(v))


def _sort_key(row):
    return tuple(_element_key(v) for v in row)


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_row(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(actual_rows, expected_rows, label: str = "") -> None:
    """Equal as multisets: exact on non-float values, close on floats."""
    a, e = canon_rows(actual_rows), canon_rows(expected_rows)
    if len(a) == len(e) and all(same_row(x, y) for x, y in zip(a, e)):
        return
    unmatched = list(e)
    extra = []
    for row in a:
        hit = next((i for i, r in enumerate(unmatched) if same_row(row, r)), None)
        if hit is None:
            extra.append(row)
        else:
            unmatched.pop(hit)
    if not extra and not unmatched:
        return
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected\n"
        f"  unexpected: {extra[:5]}\n  missing: {unmatched[:5]}"
    )
