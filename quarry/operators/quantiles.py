"""Quantiles that stay distributed.

Exact quantiles are computed from a value-count table: an aggregation (with partial
aggregation before the shuffle) turns the rows into one row per distinct value and group, and
the order statistics are read from cumulative counts. Memory then depends on the number of
distinct values, never on the number of rows, and no group is collected into a single array.
Approximate quantiles use Spark's mergeable quantile sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_sum_by_ranges


def value_counts(df: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """One row per (group, non-NULL value) with its count ``_cnt`` (partial aggregation first)."""
    return (df.filter(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt")))


def with_cumulative(vc: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """Add, per group, the cumulative count ``_cum`` in ascending value order and the group size
    ``_n``. With groups, each group's distinct values are ordered in one task; without, the
    values are cut into ranges so that no single task orders them all."""
    if not group_cols:
        out = running_sum_by_ranges(vc, value_col, "_cnt", "_cum")
        total = vc.select(F.sum("_cnt")).scalar()
        return out.withColumn("_n", total)
    part = Window.partitionBy(*group_cols)
    ordered = part.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return vc.withColumn("_cum", F.sum("_cnt").over(ordered)).withColumn("_n", F.sum("_cnt").over(part))


def lower_quantile(df: DataFrame, value_col: str, p: float, group_cols: list[str] | None = None,
                   out_col: str = "quantile") -> DataFrame:
    """Exact discrete quantile: the smallest value v with at least ``p`` of the group's non-NULL
    values less than or equal to v (for p = 0.5, the lower median). NULL for an empty group."""
    group_cols = group_cols or []
    vc = with_cumulative(value_counts(df, value_col, group_cols), value_col, group_cols)
    pick = F.min(F.when(F.col("_cum") >= F.col("_n") * F.lit(p), F.col(value_col)))
    if group_cols:
        return vc.groupBy(*group_cols).agg(pick.alias(out_col))
    # A global aggregate returns one row (NULL) even when there are no values.
    return vc.agg(pick.alias(out_col))


def _value_at(index: Column, value_col: str, part: Window) -> Column:
    """Window aggregate over a whole group: the value at 0-based ``index`` of the sorted group
    (the smallest value whose cumulative count exceeds the index)."""
    return F.min(F.when(F.col("_cum") > index, F.col(value_col))).over(part)


def boxplot_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Box-plot statistics per group: n, q1, median, q3 (linear interpolation at position
    (n - 1) p, counted from 0), the whiskers at the most extreme values within 1.5 IQR of the
    quartiles, and the number of values beyond them.

    One scan and one shuffle: after the value counts, every step is a window aggregate over the
    same group partitioning, and the final per-group aggregate reuses it.
    """
    v = F.col(value_col)
    part = Window.partitionBy(group_col)
    vc = with_cumulative(value_counts(df, value_col, [group_col]), value_col, [group_col])
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("_n") - 1) * F.lit(p)
        k = F.floor(pos)
        lo, hi = _value_at(k, value_col, part), _value_at(k + 1, value_col, part)
        vc = vc.withColumn(name, F.when(pos > k, lo + (hi - lo) * (pos - k)).otherwise(lo).cast("double"))
    iqr = F.col("q3") - F.col("q1")
    vc = (vc.withColumn("whisker_low", F.min(F.when(v >= F.col("q1") - 1.5 * iqr, v)).over(part))
            .withColumn("whisker_high", F.max(F.when(v <= F.col("q3") + 1.5 * iqr, v)).over(part)))
    beyond = F.when((v < F.col("whisker_low")) | (v > F.col("whisker_high")), F.col("_cnt")).otherwise(0)
    return vc.groupBy(group_col).agg(
        F.first("_n").cast("long").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("whisker_low").alias("whisker_low"),
        F.first("whisker_high").alias("whisker_high"), F.sum(beyond).cast("long").alias("outliers"))


def approx_quantile_accuracy(eps: float) -> int:
    """Sketch accuracy parameter that keeps the rank error within ``eps``.

    Spark documents a relative error of 1 / accuracy, but its rank arithmetic can land one rank
    outside that bound on small groups; a tenfold margin keeps results inside ``eps`` while the
    sketch stays small (its size grows with accuracy, not with the number of rows).
    """
    return int(math.ceil(10.0 / eps))


def approx_quantile(value_col: str, p, eps: float) -> Column:
    """Aggregate: a data value whose rank is within ``eps`` of ``p`` (list of p gives an array)."""
    return F.percentile_approx(value_col, p, approx_quantile_accuracy(eps))
