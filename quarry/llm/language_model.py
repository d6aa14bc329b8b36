"""Scoring texts with a word-pair language model whose counts lie in a log-frequency Bloom filter.

All words and pairs of the texts to learn from are counted; their rounded counts fill a filter that the
workers read, shard by shard, and probe where the texts are. The most frequent words have exact counts beside it. Scores by
single words alone are exact: rare words are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.count_filter import Layout, StoredShard, build, counted, entries
from quarry.llm.tokens import mix, slices, sums, text_buffer, word_hashes
from quarry.session import shared_dir

END = 0x51ED270B7A3E9C85  # the token after the last word of a text, and the context of the first
UNSEEN = 0.1  # added to every word's count
PRIOR_TOKENS = 100.0  # how many tokens after a word the single-word probabilities count for
PAIR_SHARE = 64  # one pair in so many, by hash, is counted beforehand to size the filter


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with the end token after them, and their offsets."""
    words, offsets = word_hashes(*text_buffer(column))
    return np.insert(words, offsets[1:], np.uint64(END)), offsets + np.arange(len(offsets))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before; the end token of one text stands before the next text."""
    return mix(mix(np.roll(tokens, 1)) + tokens)


@dataclass
class FrequentWords:
    """Exact counts of the frequent words, sorted by hash."""

    words: np.ndarray
    counts: np.ndarray

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """The count of each token, -1 for one that isn't held."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        distinct, back = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, self.counts[at], -1)[back]


@dataclass
class LanguageModel:
    """Counts of words and pairs: ``words`` has all exact word counts (``gram``, ``n``), ``shards`` the rounded ones."""

    frequent: Broadcast[FrequentWords]
    words: DataFrame
    layout: Layout
    shards: list[StoredShard]
    tokens: int
    distinct: int

    @property
    def total(self) -> float:
        return self.tokens + UNSEEN * (self.distinct + 1)


def _places(tokens: np.ndarray, pairs: np.ndarray, single: np.ndarray) -> np.ndarray:
    """What decides on the shard of each pair: a rare word has all its pairs beside its own count."""
    return np.where(single >= 0, pairs, tokens)


def fit(texts: DataFrame, held_words: int = 1 << 22, shard_bytes: int = 64 << 20) -> LanguageModel:
    """Count all words and pairs of ``texts``.

    A word that makes up 1 / ``held_words`` of the tokens or more is held with its exact count. Workers hold one shard of at
    most about ``shard_bytes`` at a time; each further one costs another pass over the texts to score.
    """
    context = texts.sparkSession.sparkContext
    shared_dir(texts.sparkSession)
    texts = texts.select("text")

    def count(hashes: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for grams, n in counted(hashes(token_hashes(b.column("text"))[0]) for b in slices(batches, "text")):
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])
        return texts.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))

    def some_pairs(tokens: np.ndarray) -> np.ndarray:
        pairs = pair_hashes(tokens)
        return pairs[pairs % np.uint64(PAIR_SHARE) == 0]

    words = count(lambda tokens: tokens).checkpoint()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, -(-tokens // held_words))
    table = words.where(F.col("n") >= least).toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    frequent = context.broadcast(FrequentWords(grams[order], table["n"].to_numpy()[order]))

    def things(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slices(batches, "text"):
            tokens, _ = token_hashes(batch.column("text"))
            pairs, single = pair_hashes(tokens), frequent.value.count(tokens)
            rare = tokens[single < 0]
            yield np.concatenate([_places(tokens, pairs, single), rare]), np.concatenate([pairs, rare])

    size = (words.where(F.col("n") < least).agg(entries(F.col("n"))).first()[0]
            + PAIR_SHARE * count(some_pairs).agg(entries(F.col("n"))).first()[0])
    layout, shards = build(texts, things, size, shard_bytes)
    return LanguageModel(frequent, words, layout, shards, tokens, distinct)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``, ``held_out``).

    ``base_score`` is the log10 probability by single words, (n + 0.1) / total, from exact counts. ``score`` is that by
    pairs, in which the single-word probability counts for PRIOR_TOKENS more tokens after each word. Its counts are
    rounded as the filter rounds them.
    """
    total, frequent, layout = model.total, model.frequent, model.layout
    # Equal rows share a key and a score, so the key needs no fixed order of rows.
    docs = docs.select(F.xxhash64("doc_id", "text", "held_out").alias("row"), "doc_id", "text", "held_out")

    def by_pairs(stored: StoredShard) -> DataFrame:
        """Scores by the pairs in one shard, and by the frequent words."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = stored.load()
            for batch in slices(batches, "text"):
                tokens, offsets = token_hashes(batch.column("text"))
                pairs, single = pair_hashes(tokens), frequent.value.count(tokens)
                held = single >= 0
                base = np.where(held, np.log10((np.maximum(single, 0) + UNSEEN) / total), 0)
                here = np.flatnonzero(layout.shard_of(_places(tokens, pairs, single)) == stored.number)
                n, rare = single[here].astype(float), ~held[here]
                n[rare] = shard.counts(tokens[here][rare])
                # Each token of a text, the end included, is the context of one other, so its count may divide here.
                part = np.zeros(len(tokens))
                part[here] = np.log10((shard.counts(pairs[here]) + PRIOR_TOKENS * (n + UNSEEN) / total) / (n + PRIOR_TOKENS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(np.diff(offsets)),
                     pa.array(sums(held.astype(np.int64), offsets)), pa.array(sums(base, offsets)), pa.array(sums(part, offsets))],
                    ["row", "doc_id", "held_out", "n_tokens", "held", "base", "score"])
        return docs.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, held long, base double, score double")

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, offsets = token_hashes(batch.column("text"))
            at = np.flatnonzero(frequent.value.count(tokens) < 0)
            own = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[at]
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(own)), pa.array(tokens[at].view(np.int64))], ["row", "gram"])

    n = F.coalesce("n", F.lit(0))
    rare = (docs.select("row", "text").mapInArrow(rare_words, "row long, gram long").groupBy("row", "gram").agg(F.count("*").alias("times"))
            .join(model.words, "gram", "left").groupBy("row")
            .agg(F.sum("times").alias("times"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"),
                 F.sum(F.col("times") * F.log10((n + UNSEEN) / total)).alias("more_base")))
    first, *others = [by_pairs(stored) for stored in model.shards]
    scored = first.join(rare, "row", "left")
    if others:
        parts = reduce(DataFrame.union, [other.groupBy("row").agg(F.min("score").alias("part")) for other in others])
        scored = scored.join(parts.groupBy("row").agg(F.sum("part").alias("part")), "row").withColumn("score", F.col("score") + F.col("part"))
    share = (F.col("n_tokens") - F.col("held")) / F.col("times")  # one part in as many as there are equal rows
    more = lambda name: F.coalesce(F.col(name) * share, F.lit(0.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("held") + F.round(more("known")).cast("long")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") + more("more_base")).alias("base_score"), "score")


def held_out_scores(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score all texts with a model learned from those outside one fold of ``folds``.

    ``docs`` needs ``doc_id`` and ``text``. The fold is crc32 of the id as text; a NULL id is learned from. A NULL
    text counts as empty, which is one end token. With nothing to learn from, all tokens are unseen.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)).alias("held_out"))
    return score(docs, fit(docs.where(~F.col("held_out"))))
