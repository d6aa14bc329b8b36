"""Delimited text sources: CSV parts with shared schemas, headerless and tab-separated folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def infer_schema(spark: SparkSession, sample_path: str, sep: str = ",", header: bool = True) -> StructType:
    """Column names and types inferred from one sample file (one extra pass over that file only)."""
    return spark.read.options(header=header, sep=sep, inferSchema=True).csv(sample_path).schema


def schema_report(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per column in file order: (position from 1, name, simple type name)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, data_type string")


def read_csv_parts(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """All parts under a folder or glob read with one known schema.

    With ``header`` the first line of *every* part is skipped; its names are not checked, the
    schema applies by position. Values that do not fit their column's type become NULL instead
    of failing the read.
    """
    return (spark.read.schema(schema).options(header=header, sep=sep, mode="PERMISSIVE")
            .csv(path))


def read_csv_header_first(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """CSV parts of which only the first (by path order) starts with a header line, as exports
    split after the fact often are. The first part is read skipping its header, the others in
    full, all with one schema by position."""
    from quarry.sources.files import list_files

    paths = sorted(r["path"] for r in list_files(spark, path).select("path").collect())
    if not paths:
        return spark.createDataFrame([], schema)
    first = read_csv_parts(spark, paths[0], schema, sep, header=True)
    rest = read_csv_parts(spark, paths[1:], schema, sep, header=False) if len(paths) > 1 else None
    return first if rest is None else first.union(rest)


def stack_parts_by_position(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """Stack CSV files whose header lines may differ: the first file's header names and
    inferred types apply to every file by position, and every file's own header line is
    dropped. All rows are kept."""
    schema = infer_schema(spark, paths[0], sep)
    return read_csv_parts(spark, paths, schema, sep)


def read_positional_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Headerless delimited files as positional string columns ``_c0, _c1, ...`` with no type
    inference; white space is kept and an empty field reads as NULL."""
    return spark.read.options(header=False, sep=sep, inferSchema=False).csv(path)


# Candidate types tried in order when typing text columns.
_CANDIDATES = ["int", "bigint", "double"]


def infer_and_cast(df: DataFrame, cols: list[str]) -> DataFrame:
    """Type text columns from their content in one aggregation: the narrowest of int, bigint
    and double that every non-NULL value parses as, else string (also for all-NULL columns).
    Only one row of flags reaches the driver."""
    checks = []
    for c in cols:
        v = F.col(c)
        checks.append(F.count(v).alias(f"{c}__n"))
        checks += [F.bool_and(v.isNull() | v.try_cast(t).isNotNull()).alias(f"{c}__{t}") for t in _CANDIDATES]
    flags = df.agg(*checks).first()
    out = []
    for c in cols:
        chosen = next((t for t in _CANDIDATES if flags[f"{c}__n"] and flags[f"{c}__{t}"]), "string")
        out.append(F.col(c).try_cast(chosen).alias(c) if chosen != "string" else F.col(c))
    return df.select(*out, *[c for c in df.columns if c not in cols])
