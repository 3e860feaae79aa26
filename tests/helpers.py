"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb


def norm(v, places: int = 3):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def row_set(rows, places: int = 3):
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in Path(folder).glob("*.parquet"):
        con.sql(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).fetchall()


def assert_same_rows(got, want, places: int = 3):
    g, w = row_set(got, places), row_set(want, places)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, (set(g) - set(w), set(w) - set(g))
