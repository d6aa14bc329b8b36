"""Missing-value profiling and handling, each in a single pass over the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.names import quoted


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with, per column, the number of rows where it is NULL (NaN is not NULL here)."""
    cols = cols or df.columns
    return df.agg(*[F.count_if(F.col(quoted(c)).isNull()).alias(c) for c in cols])


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Names of the columns holding at least one NULL: one scan for all columns, not one per
    column; no rows when nothing is missing."""
    counts = null_counts(df)
    long = counts.unpivot([], df.columns, "column_name", "_nulls")
    return long.filter(F.col("_nulls") > 0).select("column_name")


def any_null(cols: list[str]) -> Column:
    """True when any listed column is NULL; an empty list is never true."""
    return reduce(lambda a, b: a | b, (F.col(quoted(c)).isNull() for c in cols), F.lit(False))


def rows_with_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with a NULL in any of ``cols`` (all columns by default; none for an empty list)."""
    cols = df.columns if cols is None else cols
    return df.filter(any_null(cols))


def present_count(cols: list[str]) -> Column:
    """Number of non-NULL values among ``cols`` in a row."""
    return reduce(lambda a, b: a + b, (F.col(quoted(c)).isNotNull().cast("int") for c in cols), F.lit(0))


def keep_at_least_present(df: DataFrame, n: int, cols: list[str] | None = None) -> DataFrame:
    """Rows with at least ``n`` non-NULL values among ``cols`` (all columns by default);
    ``n`` of 0 or less keeps every row, ``n`` above the width keeps none."""
    cols = cols or df.columns
    return df.filter(present_count(cols) >= n)
