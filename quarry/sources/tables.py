"""Reading the landed parquet tables, and registering them in the catalog without copying."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table (a parquet file or folder named ``<name>.parquet``) as a DataFrame.

    Filters and projections applied later reach the parquet scan (pushed filters, pruned
    read schema), so callers never need to pre-select columns by hand.
    """
    return spark.read.parquet(table_path(data_dir, name))


def register_external(spark: SparkSession, table: str, data_dir: str, name: str) -> str:
    """Register a landed parquet table in the catalog in place (no data copy).

    Stored views must refer to catalog tables, not session views; an external table over the
    existing files gives them one at no cost, whatever the table's size.
    """
    location = table_path(data_dir, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
    return table


def landed_table_name(data_dir: str, name: str) -> str:
    """A catalog name for a landed table that is the same for every call on the same folder, so
    registering it again reuses the entry instead of adding one."""
    digest = hashlib.sha1(table_path(data_dir, name).encode("utf-8")).hexdigest()[:10]
    return f"landed_{name}_{digest}"
