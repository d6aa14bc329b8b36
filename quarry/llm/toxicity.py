"""Toxicity: every passage whose words lean to toxic texts more than chance allows.

Each word weighs as much as its log odds between toxic and clean texts, under a Dirichlet prior, if they are certain. A word without a weight has that of its longest beginning with one, which covers inflected and compound
forms. All words pay a small toll, so a passage scores only where such words stand close together. One linear
scan finds all maximal passages. What a text scores by chance grows with its length and follows an extreme-value
distribution, which is fitted to clean texts and turns passages into one probability per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import sample_texts
from quarry.llm.tokens import NOT_ALPHANUMERIC, mix, slices, text_buffer, word_hashes, word_spans

PRIOR = 0.5  # texts added to every word's count in both kinds
CERTAINTY = 3.0  # standard errors that a word's log odds must reach to count; one of them is taken off
TOLL = 0.05  # taken off the weight of every word
CLEAR = 8.0  # beyond this, more evidence changes nothing, so that a few wrong labels don't bend the calibration
BEGINNINGS = (8, 7, 6, 5, 4)  # bytes of a word that count as a form of their own

_LOWER = np.array([ord(chr(i).lower()) if i < 128 else i for i in range(256)], np.uint64)


def maximal_passages(gains: np.ndarray, before: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages, left to right, as (first gain, last gain, score).

    ``gains`` are the positive scores in a text and ``before`` the running sum of all its scores ahead of each. A passage
    is extended to the left over every earlier one that starts lower and ends no higher. ``lower`` leads from
    each passage to the nearest earlier one that starts lower, so no passage is looked at twice.
    """
    first, last, low, high, lower = [], [], [], [], []
    for k, (gain, start) in enumerate(zip(gains.tolist(), before.tolist(), strict=True)):
        begin, end, j = k, start + gain, len(first) - 1
        while True:
            while j >= 0 and low[j] >= start:
                j = lower[j]
            if j < 0 or high[j] >= end:
                break
            begin, start, earlier = first[j], low[j], lower[j]
            for column in (first, last, low, high, lower):
                del column[j:]
            j = earlier
        for column, value in zip((first, last, low, high, lower), (begin, k, start, end, j), strict=True):
            column.append(value)
    return [(a, b, h - s) for a, b, s, h in zip(first, last, low, high, strict=True)]


def word_forms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of a text column and of its beginnings, one row per form (0: the word is no longer than that).

    The second array has the offsets of the texts' words.
    """
    data, offsets = text_buffer(column)
    words, ends = word_hashes(data, offsets, NOT_ALPHANUMERIC)
    first, end = word_spans(data, offsets, NOT_ALPHANUMERIC)
    forms = np.zeros((1 + len(BEGINNINGS), len(words)), np.uint64)
    forms[0] = words
    for k, size in enumerate(BEGINNINGS, 1):
        longer = np.flatnonzero(end - first > size)
        code = np.full(len(longer), size, np.uint64)
        for j in range(size):
            code = code * np.uint64(0x100000001B3) + _LOWER[data[first[longer] + j]]
        forms[k, longer] = mix(code)
    return forms, ends


@dataclass
class ToxicityModel:
    """Weighted words by ascending hash, and the calibration of passage scores."""

    words: np.ndarray
    weights: np.ndarray
    decay: float = 1.0  # of the chance of a passage with its score
    chance: float = 1.0  # passages to expect by chance per word, at score 0
    slope: float = 0.0
    base: float = -40.0

    def passages(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of words of each text, and its maximal passages as (first word, end, score)."""
        forms, offsets = word_forms(column)
        weight = np.zeros(forms.shape[1])
        for form in forms if len(self.words) else ():
            open_ = np.flatnonzero((weight == 0) & (form != 0))
            at = np.minimum(np.searchsorted(self.words, form[open_]), len(self.words) - 1)
            weight[open_] = np.where(self.words[at] == form[open_], self.weights[at], 0)
        score = weight - TOLL
        running = np.concatenate([[0], np.cumsum(score)])
        gains = np.flatnonzero(score > 0)
        cuts = np.searchsorted(gains, offsets)
        for i, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            own = gains[begin:end]
            found = maximal_passages(score[own], running[own]) if len(own) else []
            yield int(offsets[i + 1] - offsets[i]), [(int(own[a] - offsets[i]), int(own[b] - offsets[i] + 1), s) for a, b, s in found]

    def evidence(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, list]:
        """For each text: its number of words, the joint weight of its passages (0 without any), and the passages."""
        found = list(self.passages(column))
        joint = [np.logaddexp.reduce([0.0, *(self.decay * s for _, _, s in spans)]) for _, spans in found]
        return np.array([n for n, _ in found], np.float64), np.array(joint, np.float64), [spans for _, spans in found]

    def probability(self, n: np.ndarray, joint: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self.surprise(n, joint) + self.base)

    def surprise(self, n: np.ndarray, joint: np.ndarray) -> np.ndarray:
        """How far passages go beyond chance for a text of that length, as a log, up to CLEAR."""
        return np.minimum(joint - np.log1p(self.chance * n), CLEAR)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _decay(weights: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high passage scores get rarer in clean text: the positive root of sum(p * exp(rate * score)) = 1."""
    low, high = 0.0, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        grown = (share * np.exp(np.minimum(rate * (weights - TOLL), 700))).sum() + max(1 - share.sum(), 0) * np.exp(-rate * TOLL)
        low, high = (low, rate) if grown > 1 else (rate, high)
    return max(low, 0.05)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts (``text``, ``label``) hold each word and beginning."""
    for batch in slices(batches, "text"):
        forms, offsets = word_forms(batch.column("text"))
        text = np.tile(np.repeat(np.arange(batch.num_rows), np.diff(offsets)), len(forms))
        forms = forms.ravel()
        _, first = np.unique(mix(forms + text.astype(np.uint64)), return_index=True)
        first = first[forms[first] != 0]
        toxic = batch.column("label").to_numpy(zero_copy_only=False)[text[first]] == 1
        word, back = np.unique(forms[first], return_inverse=True)
        counts = [np.bincount(back[kind], minlength=len(word)) for kind in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, counts)], ["word", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from about ``sample_rows`` labelled documents of each kind, whole and of any length.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``label`` (1 toxic, 0 clean, NULL ignored). The sample is
    drawn from the labels by a hash of the id. Equal texts with the same label count once. Four fifths of the texts
    give the weights, the others the calibration. Without texts of both kinds all probabilities are 0.
    """
    chosen = sample_texts(docs, labels.where("label in (0, 1)"), "label", sample_rows)
    kept_back = F.pmod(F.xxhash64("text_id"), F.lit(5)) == 0

    counts = (chosen.where(~kept_back).select("text", "label").mapInArrow(_word_counts, "word long, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint())
    n_toxic, n_clean, distinct = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    odds = lambda kind, n: F.log((F.col(kind) + PRIOR) / (n + PRIOR * distinct - F.col(kind) - PRIOR))
    ratio = odds("toxic", n_toxic) - odds("clean", n_clean)
    error = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("clean") + PRIOR))
    weight = F.when(F.abs(ratio) >= CERTAINTY * error, ratio - F.signum(ratio) * error).otherwise(0.0)
    table = counts.select("word", "clean", weight.alias("weight")).where("weight <> 0").toPandas()  # at most the sample's words
    hashes = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    weights = table["weight"].to_numpy(np.float64)[order]
    share = (table["clean"].to_numpy(np.float64)[order] + PRIOR) / (n_clean + PRIOR * distinct)
    model = ToxicityModel(hashes[order], weights, decay=_decay(weights, share))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n, joint, _ = model.evidence(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("drawn"), pa.array(n), pa.array(joint)],
                                             ["label", "drawn", "n", "joint"])

    seen = chosen.where(kept_back).select("text", F.col("label").cast("int"), "drawn").mapInArrow(
        measure, "label int, drawn double, n double, joint double").toPandas()
    return _calibrated(model, *(seen[c].to_numpy(np.float64) for c in ("label", "drawn", "n", "joint")))


def _calibrated(model: ToxicityModel, label: np.ndarray, drawn: np.ndarray, n: np.ndarray, joint: np.ndarray) -> ToxicityModel:
    """Fit the chance of passages to clean texts, then the probability of label 1 by Newton steps.

    Every text counts for 1 / ``drawn`` texts, as ``drawn`` is the share of its label's rows in the sample.
    """
    clean = label == 0
    if not clean.any() or clean.all():
        return ToxicityModel(model.words, model.weights)
    model.chance = clean.sum() / max((n[clean] * np.exp(-joint[clean])).sum(), 1.0)
    x = np.column_stack([model.surprise(n, joint), np.ones(len(n))])
    by = np.zeros(2)
    for _ in range(30):
        p = _logistic(x @ by)
        slope = (x * ((p - label) / drawn)[:, None]).sum(axis=0) + 0.1 * by
        curve = (x * (np.maximum(p * (1 - p), 1e-6) / drawn)[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        by -= step / max(1.0, np.abs(step).max())
    model.slope, model.base = max(float(by[0]), 0.0), float(by[1])
    return model


def toxic_passages(docs: DataFrame, model: ToxicityModel, significance: float = 0.01) -> DataFrame:
    """``score`` (probability that the text is toxic) and ``passages`` of each document (``doc_id``, ``text``, ``held_out``).

    A passage is (first word, end, score), in words that are runs of letters and digits; those stay that chance
    gives a clean text of that length less often than ``significance``. A NULL text counts as empty; an empty text has
    the probability of texts without any sign.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches, "text"):
            n, joint, found = model.evidence(batch.column("text"))
            least = (np.log1p(model.chance * n) - np.log(significance)) / model.decay
            passages = [[{"begin": a, "end": b, "score": s} for a, b, s in spans if s >= low] for spans, low in zip(found, least, strict=True)]
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(model.probability(n, joint)),
                                              pa.array(passages, kind)], ["doc_id", "held_out", "score", "passages"])

    return docs.select("doc_id", "text", "held_out").mapInArrow(
        run, "doc_id long, held_out boolean, score double, passages array<struct<begin: int, end: int, score: double>>")


def held_out_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score all texts, learning only from labels outside one fold of ``folds`` (crc32 of the id as text).

    ``labels`` needs ``doc_id`` and ``toxic``. A document with a NULL id is scored and belongs to no fold.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    learned = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxic_passages(docs.select("doc_id", "text", held_out.alias("held_out")), fit(docs, learned))
