"""Row changes (update, delete, merge) as pure DataFrame transforms.

Parquet tables reject ``UPDATE``, ``DELETE`` and ``MERGE``, so each change is expressed as a
transform of the current rows; ``quarry.sources.saved.SavedTable`` saves the result as the table's
new state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateMergeKey(ValueError):
    """Several source rows would update the same target row."""


def update_rows(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set the assigned columns on rows where ``predicate`` is true (NULL counts as false).

    Every assignment is evaluated against the old row, as in SQL ``UPDATE``.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (rows equal in key and order are
    copies, so which copy is kept does not matter; a NULL order counts as the smallest). ``max_by`` aggregates partially before the
    shuffle, so a key with many changes is reduced inside each task."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(F.col(order_col).isNotNull(), order_col)).alias("_q_row"))
    return picked.select(key, *[F.col("_q_row")[c].alias(c) for c in others])


def _check_unique_keys(source: DataFrame, key: str) -> None:
    dup = (source.filter(F.col(key).isNotNull()).groupBy(key).count()
           .filter(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateMergeKey(f"several source rows share {key} = {dup[0][key]!r}")


def merge_upsert(target: DataFrame, source: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """``MERGE``: target rows whose key matches a source row take the source's values (NULLs
    included); unmatched source rows are inserted; other target rows stay as they are.

    A NULL key never matches, so such a source row is inserted. Presence markers, not
    ``coalesce``, decide which side a value comes from, so a source NULL can overwrite a value.
    One plan serves every size: Spark broadcasts the source if its bytes allow, else joins by shuffle.
    """
    columns = columns or target.columns
    _check_unique_keys(source, key)
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_s_hit", F.lit(True))

    def take(c: str) -> Column:
        return F.when(F.col("_s_hit").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)

    kept = target.select(*columns).join(src, F.col(key) == F.col(f"_s_{key}"), "left").select(*[take(c) for c in columns])
    present = target.select(F.col(key).alias("_t_key"))
    inserted = src.join(present, F.col(f"_s_{key}") == F.col("_t_key"), "left_anti")
    return kept.unionByName(inserted.select(*[F.col(f"_s_{c}").alias(c) for c in columns]))
