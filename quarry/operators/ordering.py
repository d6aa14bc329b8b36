"""Order-dependent operators that must not funnel a whole table through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` sends every row to a single task. That is
fine after an aggregation has shrunk the data to a bounded size (days of a month, a few hundred
groups), and wrong on raw facts. The operators here split the global order into ordered buckets,
work inside each bucket in parallel, and join in a small per-bucket carry (the last value of the
previous bucket, or the row count of all earlier buckets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_top(df: DataFrame, value_col: str, k: int, rank_col: str = "ranking",
                   descending: bool = True) -> DataFrame:
    """Rows whose value is among the ``k`` best distinct values (ties share a rank, so more than
    ``k`` rows can come back), ordered by rank.

    The ranking window is global, so ``df`` must already be aggregated to a bounded size; Spark
    pushes the rank filter below the window (WindowGroupLimit) so only the top ranks are sorted.
    """
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    ranked = df.withColumn(rank_col, F.dense_rank().over(Window.orderBy(order)).cast("int"))
    return ranked.filter(F.col(rank_col) <= k).orderBy(rank_col)


def previous_distinct_value(values: DataFrame, col: str, bucket: Column, out_col: str,
                            source: DataFrame | None = None) -> DataFrame:
    """For a frame with one row per distinct value of ``col``, add ``out_col``: the next smaller
    value in the whole frame (NULL for the smallest; NULLs sort first). Other columns pass through.

    ``bucket`` must be a monotone function of ``col`` (for example the hour of a timestamp);
    each bucket is ordered in its own task and the first row of a bucket takes the largest value
    of the previous non-empty bucket from a one-row-per-bucket summary. The summary is built from
    ``source`` when given (any frame holding the same values, such as the raw rows): a cheap
    partial aggregation that spares a second shuffle of ``values``.
    """
    b = "_q_bucket"
    keyed = values.withColumn(b, bucket)
    in_bucket = Window.partitionBy(b).orderBy(F.col(col).asc_nulls_first())
    local = (keyed.withColumn("_q_prev", F.lag(col).over(in_bucket))
             .withColumn("_q_rn", F.row_number().over(in_bucket)))
    # One row per non-empty bucket: bounded by the span of the data, not by its row count.
    base = (source if source is not None else values).select(col).withColumn(b, bucket)
    summary = base.groupBy(b).agg(F.max(col).alias("_q_last"))
    carry = summary.withColumn(
        "_q_carry", F.lag("_q_last").over(Window.orderBy(F.col(b).asc_nulls_first()))
    ).select(F.col(b).alias("_q_carry_bucket"), "_q_carry")
    out = local.join(carry, local[b].eqNullSafe(carry["_q_carry_bucket"]), "left")
    prev = F.when(F.col("_q_rn") == 1, F.col("_q_carry")).otherwise(F.col("_q_prev"))
    return out.withColumn(out_col, prev).drop(b, "_q_prev", "_q_rn", "_q_carry_bucket", "_q_carry")


def file_row_id(alias: str = "_q_row_id") -> Column:
    """A row identity that survives re-execution of the plan (after a lost executor, or when
    two branches of one plan read the same input): the source file and the row's position in
    it. Valid on a DataFrame that reads files directly (before any shuffle)."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(alias)


def with_saved_row_id(df: DataFrame, name: str = "_q_row_id") -> DataFrame:
    """Number the rows once and save them with a reliable checkpoint in the shared checkpoint
    folder, so every branch of a later plan sees the same ids. For inputs that are not plain
    file scans; the checkpoint also cuts the lineage."""
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


def global_lag(df: DataFrame, order_col: str, out_col: str, bucket: Column, row_id: str | None = None) -> DataFrame:
    """Add ``out_col``: the value of ``order_col`` on the row just before, in ascending order of
    ``order_col`` over the whole frame. The first row gets NULL.

    Among m rows sharing a value t, one row gets the previous distinct value and m - 1 rows get
    t itself, which is what a global ``lag`` produces whatever the tie order. Built for skew:

    * distinct values come from an aggregation (partial aggregation collapses repeats before
      the shuffle), and the previous distinct value is found per ordered bucket;
    * the row that takes the previous value is the one with the smallest ``row_id`` among its
      ties, found by the same aggregation, so tied rows are never gathered in one task; the
      final join on the value is an ordinary shuffle join that adaptive execution splits when
      one value is hot.

    ``row_id`` must name a unique column that is stable under re-execution (see
    ``file_row_id``); without it the rows are numbered and checkpointed first.
    """
    added = row_id is None
    if added:
        row_id = "_q_row_id"
        df = with_saved_row_id(df, row_id)
    groups = df.groupBy(order_col).agg(F.min(row_id).alias("_q_first_id"))
    info = previous_distinct_value(groups, order_col, bucket, "_q_prev_value", source=df)
    info = info.withColumnRenamed(order_col, "_q_key")
    joined = df.join(info, df[order_col].eqNullSafe(info["_q_key"]))
    lag = F.when(F.col(row_id) == F.col("_q_first_id"), F.col("_q_prev_value")).otherwise(F.col(order_col))
    out = joined.withColumn(out_col, lag).drop("_q_key", "_q_first_id", "_q_prev_value")
    return out.drop(row_id) if added else out


def quantile_boundaries(df: DataFrame, col: str, buckets: int, rel_error: float = 0.001) -> list:
    """``buckets - 1`` increasing split points of ``col`` from an approximate quantile sketch.

    The sketch is merged from per-partition summaries; only the split points (bounded by
    ``buckets``) reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    points = df.approxQuantile(col, probs, rel_error) if probs else []
    return sorted(set(p for p in points if p is not None))


def bucket_of(col: str, boundaries: list) -> Column:
    """Index of the range ``col`` falls in: the number of boundaries not greater than it."""
    if not boundaries:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(arr, lambda b: b <= F.col(col)))


def global_row_position(df: DataFrame, order_col: str, out_col: str = "position", row_id: str | None = None,
                        buckets: int = 64, salts: int = 16) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in ascending ``order_col`` order over the
    whole frame (NULLs first; rows with equal values take consecutive positions in arbitrary order).

    Nothing is numbered in one task: each value's block starts after the row count of all smaller
    values (prefix sums over the distinct values, cut into ranges), and the rows of a value are
    numbered in ``salts`` sub-blocks keyed by a hash of their row identity, so a value holding a
    third of all rows is still spread over many tasks. Offsets of the sub-blocks come from a
    table with at most ``salts`` rows per distinct value.

    ``row_id`` must name a unique column that is stable under re-execution: a unique key, or
    ``file_row_id``; without it the rows are numbered and checkpointed first.
    """
    added = row_id is None
    if added:
        row_id = "_q_row_id"
        df = with_saved_row_id(df, row_id)
    key, salt = "_q_key", "_q_salt"
    keyed = df.withColumn(salt, F.pmod(F.xxhash64(F.col(row_id)), F.lit(salts)))
    sub = keyed.groupBy(F.col(order_col).alias(key), F.col(salt)).agg(F.count(F.lit(1)).alias("_q_sub_n"))
    counts = sub.groupBy(key).agg(F.sum("_q_sub_n").alias("_q_cnt"))
    starts = (running_sum_by_ranges(counts, key, "_q_cnt", "_q_cum", buckets)
              .select(F.col(key).alias("_q_skey"), (F.col("_q_cum") - F.col("_q_cnt")).alias("_q_start")))
    before = Window.partitionBy(key).orderBy(salt).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sub.withColumn("_q_sub_off", F.coalesce(F.sum("_q_sub_n").over(before), F.lit(0)))
    offsets = offsets.join(starts, offsets[key].eqNullSafe(starts["_q_skey"])).select(
        F.col(key).alias("_q_okey"), F.col(salt).alias("_q_osalt"),
        (F.col("_q_start") + F.col("_q_sub_off")).alias("_q_offset"))
    numbered = keyed.withColumn("_q_rn", F.row_number().over(Window.partitionBy(order_col, salt).orderBy(row_id)))
    cond = numbered[order_col].eqNullSafe(offsets["_q_okey"]) & (numbered[salt] == offsets["_q_osalt"])
    out = numbered.join(offsets, cond).withColumn(out_col, (F.col("_q_offset") + F.col("_q_rn")).cast("long"))
    out = out.drop(salt, "_q_rn", "_q_okey", "_q_osalt", "_q_offset")
    return out.drop(row_id) if added else out


def running_sum_by_ranges(df: DataFrame, order_col: str, value_col: str, out_col: str,
                          buckets: int = 64) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows up to and including this one in
    ascending ``order_col`` order over the whole frame; ``order_col`` must be unique (for example
    one row per distinct value). Rows are cut into value ranges at approximate quantiles, summed
    per range in parallel, and offset by the totals of all earlier ranges (at most ``buckets``
    rows)."""
    b = "_q_range"
    cuts = quantile_boundaries(df, order_col, buckets)
    ranged = df.withColumn(b, bucket_of(order_col, cuts))
    totals = ranged.groupBy(b).agg(F.sum(value_col).alias("_q_total"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(b, F.coalesce(F.sum("_q_total").over(before), F.lit(0)).alias("_q_offset"))
    in_range = Window.partitionBy(b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("_q_local", F.sum(value_col).over(in_range))
    # At most len(cuts) + 1 rows by construction, so broadcasting it is always safe.
    out = summed.join(F.broadcast(offsets), b).withColumn(out_col, F.col("_q_offset") + F.col("_q_local"))
    return out.drop(b, "_q_local", "_q_offset")
