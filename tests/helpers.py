"""Comparison helpers for tests: DataFrames against DuckDB results, as row multisets."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["txn_raw", "txn_identity", "txn_updates", "txn_feed", "txn_files"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return f
        return round(f, places)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, places: int = 6, ordered: bool = False) -> None:
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if ordered:
        for a, b in zip(left, right):
            assert tuple(_norm(v, places) for v in a) == tuple(_norm(v, places) for v in b), (a, b)
        return
    l, r = normalise(left, places), normalise(right, places)
    only_left = l - r
    only_right = r - l
    assert not only_left and not only_right, (
        f"only in Spark: {list(only_left.items())[:5]}\nonly in DuckDB: {list(only_right.items())[:5]}"
    )
