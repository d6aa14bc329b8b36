"""Partition inspection without moving rows to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows held by each partition of ``df``: (partition, rows). Empty partitions are absent.

    Counting happens inside each task; only one small row per partition leaves the executors.
    """
    return (df.select(F.spark_partition_id().alias("partition"))
            .groupBy("partition").agg(F.count(F.lit(1)).alias("rows")))
