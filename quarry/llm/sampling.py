"""Drawing training documents from their labels, before any text is read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir

STEPS = 1 << 30


def labelled_sample(labels: DataFrame, label: str, rows: int, each: bool = True) -> DataFrame:
    """About ``rows`` rows of ``labels`` (``doc_id`` and ``label``) for each value of ``label``, or all if there are fewer.

    A row is drawn if a hash of its id lies below a cut, so the choice is the same on every run and each task decides alone.
    ``drawn`` is the share of the value's rows that was drawn. Rows without an id or label are never drawn.
    ``label`` must have few values, such as grades. Without ``each`` the sample has ``rows`` rows in all and keeps the
    shares of the values.
    """
    named = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    if each:
        share = F.lit(None).cast("double")
        for value, n in named.groupBy(label).count().collect():
            share = F.when(F.col(label) == value, F.lit(min(1.0, rows / n))).otherwise(share)
    else:
        share = F.lit(min(1.0, rows / max(named.count(), 1)))
    place = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(STEPS))
    return named.withColumn("drawn", share).where(place < F.col("drawn") * STEPS)


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, each: bool = True) -> DataFrame:
    """Texts of a labelled sample: ``text``, ``text_id`` (a hash of it), ``label`` and ``drawn``. Equal texts with one label come once.

    Only the sample's ids are broadcast, about ``rows`` (for each label, with ``each``), and no text is moved between tasks.
    """
    shared_dir(docs.sparkSession)
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    found = texts.join(F.broadcast(labelled_sample(labels, label, rows, each)), "doc_id")
    first = found.groupBy("text_id", label).agg(F.min("doc_id").alias("doc_id"), F.max("drawn").alias("drawn")).checkpoint()
    return texts.join(F.broadcast(first), ["doc_id", "text_id"]).select("text", "text_id", label, "drawn")


def to_driver(rows: DataFrame) -> pa.Table:
    """A bounded table of features (``text_id`` and more), always in the same order."""
    table = rows.toArrow()
    return table.sort_by([(c, "ascending") for c in table.column_names if not pa.types.is_list(table.schema.field(c).type)])


def end_to_end(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the offsets of the lists."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
