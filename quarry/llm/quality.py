"""Quality classifier: ordinal regression of graded ratings on hashed words.

One weight per hashed word is shared by all grades; ordered thresholds cut the sum of weights into grades
(a cumulative-link model). It gives the expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.sampling import end_to_end, sample_texts, to_driver
from quarry.llm.tokens import NOT_ALPHANUMERIC, mix, slices, sums, text_buffer, word_hashes

BUCKET_BITS = 18
SHAPE_STEPS = 16


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words and of its shape, end to end, and their offsets.

    The shape is how much of the text is capitals, digits and signs, and how often its words repeat, each
    as one of a few steps.
    """
    data, offsets = text_buffer(column)
    words, ends = word_hashes(data, offsets, NOT_ALPHANUMERIC)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    pairs = np.unique(rows << BUCKET_BITS | (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    length, n = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(ends), 1)
    distinct = np.bincount(pairs >> BUCKET_BITS, minlength=len(length))
    capital = (data >= ord("A")) & (data <= ord("Z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    sign = NOT_ALPHANUMERIC[data] & (data > 0x20)
    shares = [np.sqrt(sums(x.astype(np.int64), offsets) / length) for x in (capital, digit, sign)]
    shares += [distinct / n, np.minimum(np.log2(n) / 16, 1)]
    for k, share in enumerate(shares):
        step = (share * (SHAPE_STEPS - 1)).astype(np.uint64) + np.uint64(k * 100 + 1)
        bucket = (mix(step) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        pairs = np.concatenate([pairs, np.arange(len(length)) << BUCKET_BITS | bucket])
    pairs.sort()
    return pairs & (1 << BUCKET_BITS) - 1, np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(length) + 1))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, column: pa.Array) -> np.ndarray:
        """For each text, the probability of grade 1 or better, of 2 or better, and so on."""
        bucket, offsets = features(column)
        return _logistic(sums(self.weights[bucket], offsets)[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        bucket, offsets = features(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bucket, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), batch.column("grade"), lists], ["text_id", "grade", "buckets"])


def fit(docs: DataFrame, ratings: DataFrame, sample_rows: int = 8000, rounds: int = 200, shrink: float = 2e-4) -> GradeModel:
    """Fit on about ``sample_rows`` rated documents, each whole; equal texts with one grade count once.

    ``docs`` needs ``doc_id`` and ``text``, ``ratings`` needs ``doc_id`` and ``grade`` (from 0 up). The sample is drawn by a hash of
    the id. Texts become features where they lie, so what reaches the driver is bounded however large the corpus is.
    ``shrink`` is an L1 penalty that leaves words without a clear leaning at weight 0.
    """
    texts = sample_texts(docs, ratings, "grade", sample_rows, each=False)
    sample = to_driver(texts.select("text", "text_id", F.col("grade").cast("int")).mapInArrow(
        _sample_features, "text_id long, grade int, buckets array<int>"))
    own = sample["grade"].to_numpy().astype(np.int64)
    top = int(own.max()) if len(own) else 0
    if top < 1:
        return GradeModel(np.zeros(1 << BUCKET_BITS), np.full(max(top, 1), -40.0))
    bucket, offsets = end_to_end(sample["buckets"])
    row = np.repeat(np.arange(len(own)), np.diff(offsets))
    reached = own[:, None] >= np.arange(1, top + 1)
    base = np.clip(reached.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds, weights = np.log(1 / base - 1), np.zeros(1 << BUCKET_BITS)
    first, second = np.zeros((2, len(weights)))
    for t in range(1, rounds + 1):  # Adam steps on the likelihood, each followed by the shrinkage
        below = _logistic(sums(weights[bucket], offsets)[:, None] - thresholds)
        # With F_j = P(grade >= j): the likelihood of grade g is F_g - F_(g+1).
        edges = np.hstack([np.ones((len(below), 1)), below, np.zeros((len(below), 1))])
        slope = edges * (1 - edges)
        at = np.arange(len(own))
        likelihood = np.maximum(edges[at, own] - edges[at, own + 1], 1e-9)
        pull = (slope[at, own] - slope[at, own + 1]) / likelihood
        gradient = -np.bincount(bucket, pull[row], len(weights)) / len(own)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        step = 0.05 / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-4)
        weights = weights - step * first / (1 - 0.9 ** t)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * shrink, 0)
        move = np.zeros((len(own), top + 2))
        move[at, own] += slope[at, own] / likelihood
        move[at, own + 1] -= slope[at, own + 1] / likelihood
        thresholds = np.maximum.accumulate(thresholds - 0.5 * move[:, 1:-1].mean(axis=0))
    return GradeModel(weights, thresholds)


def grades(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Each document's ``expected_grade`` and ``p_top``, the probability of the best grade (``doc_id``, ``text`` needed).

    A NULL text counts as empty; an empty text is graded by its shape alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tails = sent.value.tails(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(tails.sum(axis=1)),
                                              pa.array(tails[:, -1])], ["doc_id", "expected_grade", "p_top"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, expected_grade double, p_top double")


def keep_good(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The documents that reach the best grade with probability ``least`` or more, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(sent.value.tails(batch.column("text"))[:, -1] >= least))

    return docs.mapInArrow(run, T.StructType(docs.schema.fields))


def grades_of(labels: DataFrame) -> DataFrame:
    """A grade for each labelled document: 0 toxic, 1 poor, 2 good; one without a clear label has none."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))
