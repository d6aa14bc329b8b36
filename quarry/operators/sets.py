"""Set operations on bags (duplicates count) that stay spread out when one row has many copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies of one row that a single task generates at a time.
CHUNK_ROWS = 100_000


def repeat_rows(rows: DataFrame, times: str, chunk_rows: int = CHUNK_ROWS, partitions: int | None = None) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    The copies of a row are cut into chunks of at most ``chunk_rows``, which are spread over ``partitions`` tasks (the
    session's shuffle partitions by default; an explicit count, so adaptive execution does not merge the small chunk
    rows back into one task) before the copies are generated.
    """
    cols = [c for c in rows.columns if c != times]
    parts = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(chunk_rows).cast("long"))
    chunks = rows.where(F.col(times) > 0).withColumn("_q_start", F.explode(starts)).repartition(parts, "_q_start", *cols)
    last = F.least(F.col("_q_start") + chunk_rows, F.col(times)) - 1
    return chunks.select(*cols, F.explode(F.sequence("_q_start", last)).alias("_q_copy")).drop("_q_copy")


def except_all(left: DataFrame, right: DataFrame, chunk_rows: int = CHUNK_ROWS,
               partitions: int | None = None) -> DataFrame:
    """Bag difference: each distinct row of ``left`` keeps max(m - n, 0) of its m copies, n being
    its number of copies in ``right`` (NULLs compare equal), like ``DataFrame.exceptAll``.

    Rows of both sides are stacked with a tag of +1 or -1 and the tags summed per distinct row; what
    is left of a row is made anew by ``repeat_rows``.
    """
    cols = left.columns
    tagged = left.withColumn("_q_tag", F.lit(1)).union(right.toDF(*cols).withColumn("_q_tag", F.lit(-1)))
    keep = tagged.groupBy(*cols).agg(F.sum("_q_tag").alias("_q_keep"))
    return repeat_rows(keep, "_q_keep", chunk_rows, partitions)
