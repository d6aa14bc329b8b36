"""Language identification: averaged hashed subword embeddings under a linear softmax.

The model is trained by stochastic gradient descent in NumPy on a bounded sample, then folded into one
score per subword and language, so a prediction is a mean of table look-ups over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import end_to_end, sample_texts, to_driver
from quarry.llm.tokens import NOT_ALPHANUMERIC, mix, slices, sums, text_buffer

BUCKET_BITS = 15
DIMENSIONS = 12
SUBWORD_BYTES = (2, 3, 4)

#: Each byte as the model sees it: lower case, with one space for everything between words and for digits.
_SEEN = np.array([0x20 if NOT_ALPHANUMERIC[i] or chr(i).isdigit() and i < 128 else ord(chr(i).lower()) if i < 128 else i
                  for i in range(256)], np.uint32)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length: a bucket for every position, and the positions that don't count."""
    seen = np.concatenate([_SEEN[data], np.full(max(SUBWORD_BYTES), 0x20, np.uint32)])
    last = np.zeros(len(data), bool)  # the last bytes of a text, whose subwords would reach into the next one
    code, length = seen[:len(data)].copy(), 1
    blank = seen == 0x20
    for size in SUBWORD_BYTES:
        while length < size:
            ends = offsets[1:] - length
            last[ends[ends >= offsets[:-1]]] = True
            code = code * np.uint32(0x01000193) + seen[length:length + len(data)]
            length += 1
        bucket = (code * np.uint32(0x9E3779B1) + np.uint32(size * 0x05EBCA6B)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - BUCKET_BITS)
        yield bucket, last | blank[:len(data)] & blank[1:len(data) + 1]


@dataclass
class LanguageModel:
    """``table`` holds a score per subword bucket and language; ``temperature`` makes scores true to held-out accuracy."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(column)
        total, n = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for bucket, skipped in subwords(data, offsets):
            n += np.diff(offsets) - sums(skipped.astype(np.int64), offsets)
            bucket[skipped] = 1 << BUCKET_BITS  # a row of zeros
            for k in range(len(self.languages)):
                total[:, k] += sums(self.table[k, bucket].astype(np.float64), offsets)
        return _softmax((total / np.maximum(n, 1)[:, None] + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subwords of each text (``text_id``, ``text``, ``lang``) and how often it has them."""
    for batch in slices(batches, "text"):
        data, offsets = text_buffer(batch.column("text"))
        found = [(bucket, skipped) for bucket, skipped in subwords(data, offsets)]
        counted = [np.unique(np.concatenate([b[begin:end][~s[begin:end]] for b, s in found]), return_counts=True)
                   for begin, end in zip(offsets[:-1], offsets[1:], strict=True)]
        lists = [pa.array([x[i].astype(np.int32) for x in counted], pa.list_(pa.int32())) for i in range(2)]
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), batch.column("lang"), *lists], ["text_id", "lang", "buckets", "counts"])


def fit(labelled: DataFrame, sample_rows: int = 4000, epochs: int = 6, accepted_accuracy: float = 0.99, seed: int = 1) -> LanguageModel:
    """Train on about ``sample_rows`` labelled documents (``doc_id``, ``text``, ``lang``), drawn by a hash of the id.

    Each text is used whole; equal texts with one language count once. Texts become features where they lie, so what
    reaches the driver is bounded however large the corpus is. A fifth of the sample is kept from training and sets the
    temperature and ``least``, the lowest score at which predictions are right at the rate ``accepted_accuracy``.
    """
    sample = to_driver(sample_texts(labelled, labelled, "lang", sample_rows, each=False).select("text", "text_id", "lang").mapInArrow(
        _sample_features, "text_id long, lang string, buckets array<int>, counts array<int>"))
    names = np.array(sample["lang"].to_pylist(), object)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((0, (1 << BUCKET_BITS) + 1), np.float32), np.zeros(0), 1.0, 1.0)
    truth = np.searchsorted(languages, names)
    (buckets, ends), (counts, _) = end_to_end(sample["buckets"]), end_to_end(sample["counts"])
    features = [(buckets[a:b], counts[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]

    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    train = np.flatnonzero(np.arange(len(truth)) % 5 != 4)
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in random.permutation(train):
            bucket, count = features[i]
            if not len(bucket):
                continue
            share = count / count.sum()
            mean = share @ embedding[bucket]
            error = _softmax(mean @ weights + bias)
            error[truth[i]] -= 1
            embedding[bucket] -= rate * 10 * share[:, None] * (weights @ error)
            weights -= rate * 0.1 * np.outer(mean, error)
            bias -= rate * 0.01 * error
    table = np.zeros((len(languages), (1 << BUCKET_BITS) + 1), np.float32)
    table[:, :-1] = (embedding @ weights).T

    model = LanguageModel(languages, table, bias, 1.0, 0.0)
    kept = np.flatnonzero(np.arange(len(truth)) % 5 == 4)
    if len(kept):
        mean = lambda bucket, count: (table[:, bucket] * count).sum(axis=1) / max(count.sum(), 1)
        raw = np.array([mean(*features[i]) for i in kept]) + bias
        loss = {t: -np.log(_softmax(raw / t)[np.arange(len(kept)), truth[kept]] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 4, 0.5)}
        model.temperature = min(loss, key=loss.get)
        p = _softmax(raw / model.temperature)
        order = np.argsort(-p.max(axis=1))
        right = np.cumsum(p.argmax(axis=1)[order] == truth[kept][order]) / np.arange(1, len(kept) + 1)
        good = np.flatnonzero(right >= accepted_accuracy)
        model.least = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each text: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``accepted``.

    A NULL text, or one without a letter, is ``und`` with score 0; so is every text if nothing was learned. Of languages
    with the same score, the first in the alphabet is taken.
    ``accepted`` is false below the score that the calibration asks for.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, "und"], object)
        for batch in slices(batches, "text"):
            readable = batch.column("readable").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score = np.full(len(readable), len(model.languages)), np.zeros(len(readable))
            if readable.any():
                p = model.probabilities(batch.column("text"))
                best, score = np.where(readable, p.argmax(axis=1), best), np.where(readable, p.max(axis=1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(readable & (score >= model.least))], ["doc_id", "held_out", "lang_pred", "score", "accepted"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    return docs.select("doc_id", "text", "held_out", readable).mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")


def held_out_languages(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Predict the language of all texts, learning only from ``lang`` outside one fold (crc32 of the id as text)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)).alias("held_out")
    docs = docs.select("doc_id", "text", "lang", held_out)
    return predict(docs, fit(docs.where(~F.col("held_out"))))
