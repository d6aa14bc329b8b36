"""Column statistics with typed results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.names import quoted
from pyspark.sql.types import NumericType


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every column, in one scan.

    Unlike ``DataFrame.describe`` the count, mean and deviation stay numeric; minimum and
    maximum are text so that one column can hold numbers and labels (text columns have no mean
    or deviation, and compare by code point).
    """
    cols = cols or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, c in enumerate(cols):
        numeric = isinstance(types[c], NumericType)
        col = F.col(quoted(c))
        aggs += [F.count(col).alias(f"c{i}"),
                 (F.avg(col) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
                 (F.stddev_samp(col) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
                 F.min(col).cast("string").alias(f"lo{i}"), F.max(col).cast("string").alias(f"hi{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                             F.col(f"m{i}").cast("double").alias("mean"),
                             F.col(f"s{i}").cast("double").alias("stddev"),
                             F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
