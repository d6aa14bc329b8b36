"""Bringing reduced results to the caller, with a hard bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class ResultTooLarge(RuntimeError):
    """Raised instead of returning a truncated result."""


def collect_bounded(df: DataFrame, cap: int) -> list[Row]:
    """All rows of ``df`` as local rows, or an error if there are more than ``cap``.

    At most ``cap + 1`` rows are fetched, so an unexpectedly large result cannot exhaust the
    driver's memory, and a result is never silently cut short.
    """
    rows = df.limit(cap + 1).collect()
    if len(rows) > cap:
        raise ResultTooLarge(f"result has more than {cap} rows; refusing to return a truncated copy")
    return rows


def to_pandas_bounded(df: DataFrame, cap: int):
    """All rows of ``df`` as a local pandas frame (Arrow transfer), or an error above ``cap`` rows;
    at most ``cap + 1`` rows ever leave the executors."""
    local = df.limit(cap + 1).toPandas()
    if len(local) > cap:
        raise ResultTooLarge(f"result has more than {cap} rows; refusing to return a truncated copy")
    return local
