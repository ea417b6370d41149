"""Shared helpers: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def _norm(v, places):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    return v


def as_bag(rows, places: int = 9) -> list:
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows, places: int = 9) -> None:
    a, b = as_bag(spark_rows, places), as_bag(duck_rows, places)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
