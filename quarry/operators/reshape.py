"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, key: str, pivot_col: str, value_col: str, values: list) -> DataFrame:
    """One row per ``key`` and one summed column per listed pivot value; empty cells are NULL.

    The value list is required: without it Spark runs an extra distinct job and the output
    width would depend on the data.
    """
    return df.groupBy(key).pivot(pivot_col, list(values)).agg(F.sum(value_col))


def unpivot_keep_nulls(df: DataFrame, ids: list[str], value_cols: list[str], name_col: str,
                       value_col: str) -> DataFrame:
    """Wide to long: one row per (input row, listed column), NULL cells kept as rows."""
    return df.unpivot(ids, value_cols, name_col, value_col)
