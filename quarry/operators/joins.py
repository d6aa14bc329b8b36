"""Joining a table that is usually small but may not be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_small(rows: DataFrame, most: int = 100_000) -> DataFrame:
    """Mark ``rows`` for broadcast if a count finds no more than ``most``.

    A larger table is left to Spark, which joins it by shuffle and splits hot keys. Counting runs the plan of ``rows``, so it
    should be a checkpoint or cheap to compute.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
