"""Binning a column at edges derived from its own mean and standard deviation."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DegenerateEdges(ValueError):
    """The bin edges are not strictly increasing (zero deviation or a non-positive mean)."""


def spread_edges(df: DataFrame, col: str) -> list[float]:
    """Edges max(M - S, 0), M, M + S from the mean M and sample deviation S of ``col``.

    Only the two aggregates reach the driver (one row), to configure the bucketizer.
    """
    row = df.agg(F.avg(F.col(col).cast("double")).alias("m"),
                 F.stddev_samp(F.col(col).cast("double")).alias("s")).first()
    m, s = row["m"], row["s"]
    if m is None or s is None:
        raise DegenerateEdges(f"{col} has fewer than two values; no spread to bin by")
    edges = [max(m - s, 0.0), m, m + s]
    if not all(a < b for a, b in zip(edges, edges[1:])):
        raise DegenerateEdges(f"bin edges {edges} are not strictly increasing (mean {m}, sd {s})")
    return edges


def bucketize_by_spread(df: DataFrame, col: str, out_col: str = "Bin") -> DataFrame:
    """Bin ``col`` at the spread edges: -1 below the first edge, then 0, 1 and 2 for the
    ranges starting at each edge (the last catches high outliers); NULL stays NULL.

    A leading minus-infinity edge keeps values below the first edge from failing the
    bucketizer; its bin is reported as -1 so that bins 0 to 2 keep their meaning.
    """
    edges = spread_edges(df, col)
    splits = [float("-inf"), *edges, float("inf")]
    value = "_q_bin_in"
    staged = df.withColumn(value, F.col(col).cast("double"))
    binned = Bucketizer(splits=splits, inputCol=value, outputCol="_q_bin", handleInvalid="keep").transform(staged)
    label = F.when(F.col(value).isNull() | F.isnan(value), F.lit(None)).otherwise(F.col("_q_bin") - 1)
    return binned.withColumn(out_col, label.cast("double")).drop(value, "_q_bin")
