"""Comparison helpers: Spark and DuckDB results as sorted lists of plain Python values."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "listing_cells", "host_cells", "school_cells", "house_cells",
    "friend_lines", "link_lines", "kv_lines", "corpus_lines", "member_lines",
)


def _plain(v, digits: int):
    if isinstance(v, dict):
        return tuple(_plain(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return sorted((_plain(tuple(r), digits) for r in df.collect()), key=_key)


def duck_rows(folder: str, sql: str, digits: int = 9) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((_plain(tuple(r), digits) for r in rows), key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a!r} != {e!r}"
