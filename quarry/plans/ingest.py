"""Ingestion jobs over landed files: CSV parts of the airline data, tab-separated exports, raw
file previews and inventories, and CSV members of zip archives.

Each job takes the landing location as an argument; reading, typing and counting all run on
the executors.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import lenient_double
from quarry.plans.taxi import save_new_table
from quarry.session import unique_name
from quarry.sources.csv import infer_schema, read_csv_parts, read_positional_text, schema_report, stack_parts_by_position
from quarry.sources.files import file_heads, list_files
from quarry.sources.zips import zip_csv_table, zip_members

log = logging.getLogger(__name__)


def flight_parts(spark: SparkSession, folder: str, sample_path: str) -> DataFrame:
    """Airline CSV parts read with the schema inferred from one sample part (every part starts
    with a header line, which is skipped), plus the arrival and departure delays as numbers.
    Delay text that is not a number gives NULL, never an error."""
    schema = infer_schema(spark, sample_path)
    parts = read_csv_parts(spark, folder, schema)
    return parts.withColumns({"ArrDelayDouble": lenient_double("ArrDelay"),
                              "DepDelayDouble": lenient_double("DepDelay")})


def count_rows(df: DataFrame, label: str) -> int:
    """Count rows (an aggregation on the executors) and report the figure in the log."""
    n = df.count()
    log.info("%s: %d rows", label, n)
    return n


def sample_schema_report(spark: SparkSession, sample_path: str) -> DataFrame:
    """Column names and simple type names inferred from one CSV part with a header."""
    return schema_report(spark, infer_schema(spark, sample_path))


def raw_file_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every data file in ``folder``."""
    return file_heads(spark, folder, n)


def stacked_year_month_sum(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Stack CSV files by position (later files' header lines dropped and relabelled with the
    first file's names), then sum Month per Year through the pandas API on Spark."""
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")  # the pandas API on Spark expects it set
    import pyspark.pandas as ps

    stacked = stack_parts_by_position(spark, paths)
    with ps.option_context("compute.default_index_type", "distributed"):
        psdf = stacked.select("Year", "Month").pandas_api()
        summed = psdf.groupby("Year", dropna=False).sum().reset_index()
        return summed.to_spark().select(F.col("Year").cast("int"), F.col("Month").cast("long"))


def landing_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Data files under a folder or glob, searched recursively, with sizes and times."""
    return list_files(spark, path, recursive=True)


def positional_text_folder(spark: SparkSession, folder: str, sep: str = "\t") -> DataFrame:
    """Headerless delimited files as positional text columns."""
    return read_positional_text(spark, folder, sep)


def zip_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every zip archive in ``folder``."""
    return zip_members(spark, folder)


def zip_csv_ingest(spark: SparkSession, folder: str, member: str, names: list[str],
                   table: str | None = None) -> DataFrame:
    """Extract the CSV member named ``member`` from the archives in ``folder`` (matched on base
    name), read it as headerless text typed from its content, name the columns, save it as a
    new table (failing if the name exists) and report its row count."""
    log.info("members: %s", [row.member for row in zip_members(spark, folder).toLocalIterator()])
    df = zip_csv_table(spark, folder, member, names)
    saved = save_new_table(df, table or unique_name("seasons"))
    count_rows(saved, member)
    return saved
