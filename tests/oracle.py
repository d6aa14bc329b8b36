"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{data_dir}/{f}'")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(df, data_dir: str, sql: str, digits: int = 9, ordered: bool = False) -> None:
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(data_dir, sql)
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == [tuple(_norm(v, digits) for v in r) for r in want]
    a, b = normalise(got, digits), normalise(want, digits)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; only in Spark {only_a}; only expected {only_b}")
