"""Phrase mining: the word pairs and triples that stand together most often for how common their parts are.

The search is best first. Counts of words and pairs bound the score of every triple that could grow from them: with
f the count, a triple (x, y, z) scores at most f(xy) / f(x) and at most f(yz) / f(z). Each round takes the best scores
down to a bound per language, counts just those triples that can reach it or can displace a pair that does, and
ends once every language has enough phrases at or above its bound. All phrases that tie at the end are then known.

Words are hashed to 64 bits together with their language. Texts are read again for the words of the winners only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bloom import BloomFilter, build_filter
from quarry.llm.tokens import mix, slices, span_hashes, text_buffer, word_hashes, word_spans
from quarry.operators.joins import broadcast_small
from quarry.session import shared_dir

ONE = 1_000_000  # the score of words that never stand apart
WIDER = 8
SLICE_BYTES = 8 << 20
SALTS = 64

#: Bytes that end a piece of text, and bytes between words (those, space and tab).
ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
BETWEEN_WORDS = ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))

# What a pair is good for in a triple: to be its first two words, its last two, or to be displaced by it.
FIRST, LAST, AT_STAKE = (np.uint64(k * 0x1000193) for k in (1, 2, 3))


class Words:
    """All words of a record batch (``lang``, ``text``) in order, with their runs of up to three within one piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_buffer(batch.column("text"))
        words, ends = word_hashes(self.data, offsets, BETWEEN_WORDS)
        self.counts = np.diff(ends)
        self.doc = np.repeat(np.arange(batch.num_rows), self.counts)
        names, bounds = text_buffer(batch.column("lang"))
        self.words = mix(words + mix(span_hashes(names, bounds[:-1], bounds[1:]))[self.doc]) if len(words) else words
        self.starts, self.ends = word_spans(self.data, offsets, BETWEEN_WORDS)
        self.piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[self.data]), self.starts) + self.doc

    def runs(self, size: int) -> np.ndarray:
        """Positions of the words from which ``size`` words follow each other within a piece."""
        n = max(len(self.words) - size + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[size - 1:])


def run_codes(*words: np.ndarray) -> np.ndarray:
    """One 64-bit code for each run of words, given as one array per place."""
    code = words[0]
    for word in words[1:]:
        code = mix(mix(code) + word)
    return code


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and word; a NULL word holds the number of all words."""
    for batch in slices(batches, "text", SLICE_BYTES):
        found = Words(batch)
        word, first, n = np.unique(found.words, return_index=True, return_counts=True)
        lang = batch.column("lang")
        whole = pa.table({"lang": lang, "n": found.counts}).group_by("lang").aggregate([("n", "sum")])
        yield pa.RecordBatch.from_arrays([lang.take(pa.array(found.doc[first])), _long(word), pa.array(n)], ["lang", "a", "n"])
        yield pa.RecordBatch.from_arrays([whole["lang"].combine_chunks(), pa.nulls(len(whole), pa.int64()),
                                          whole["n_sum"].combine_chunks()], ["lang", "a", "n"])


def _count_runs(size: int, wanted: Callable[[list[np.ndarray]], np.ndarray]) -> Callable:
    """Counts of the runs of ``size`` words that ``wanted`` picks, one column per word."""
    names = ["a", "b", "c"][:size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = Words(batch)
            at = found.runs(size)
            words = [found.words[at + j] for j in range(size)]
            picked = wanted(words)
            words = [w[picked] for w in words]
            _, first, n = np.unique(run_codes(*words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*[_long(w[first]) for w in words], pa.array(n)], [*names, "n"])
    return run


def _score(together: Column, left: Column, right: Column) -> Column:
    """floor(ONE * together ** 2 / (left * right)) in decimals of 38 digits."""
    wide = [c.cast("decimal(19,0)") for c in (together, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(ONE).cast("decimal(7,0)"), wide[1] * wide[2])


def _bounds(pairs: DataFrame, widths: DataFrame) -> DataFrame:
    """Per language, the highest score that ``width`` pairs reach, 0 if there are fewer pairs."""
    down = Window.partitionBy("lang").orderBy(F.desc("score"))  # one row per distinct score, at most ONE + 1
    scores = pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs")).withColumn("reached", F.sum("pairs").over(down))
    return (scores.join(broadcast_small(widths), "lang").groupBy("lang", "width")
            .agg(F.coalesce(F.max(F.when(F.col("reached") >= F.col("width"), F.col("score"))), F.lit(0)).alias("bound")).checkpoint())


def _frontier(pairs: DataFrame, bounds: DataFrame) -> BloomFilter:
    """A filter of what each pair is good for at its language's bound."""
    reaches = lambda of, use: F.when(F.floor(F.col("n") * ONE / F.col(of)) + 1 >= F.col("bound"), F.lit(int(use)))
    uses = F.array_compact(F.array(reaches("n_a", FIRST), reaches("n_b", LAST), F.when(F.col("score") >= F.col("bound"), F.lit(int(AT_STAKE)))))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, use = (batch.column(i).cast(pa.int64()).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3))
            yield pa.RecordBatch.from_arrays([_long(run_codes(a, b) + use)], ["code"])

    codes = pairs.join(broadcast_small(bounds), "lang").select("a", "b", F.explode(uses).alias("use")).mapInArrow(code, "code long").checkpoint()
    return build_filter(codes, "code", codes.count(), bits_per_item=12, probes=5)


def _triples(texts: DataFrame, pairs: DataFrame, frontier: BloomFilter, least: int) -> DataFrame:
    """Counts and scores of the triples on the frontier, with the counts of the pairs inside them."""
    sent = texts.sparkSession.sparkContext.broadcast(frontier)

    def wanted(words: list[np.ndarray]) -> np.ndarray:
        front, back = run_codes(*words[:2]), run_codes(*words[1:])
        grows = sent.value.contains(front + FIRST)
        grows[grows] = sent.value.contains(back[grows] + LAST)
        return grows | sent.value.contains(front + AT_STAKE) | sent.value.contains(back + AT_STAKE)

    counted = (texts.mapInArrow(_count_runs(3, wanted), "a long, b long, c long, n long")
               .groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    front = pairs.select("a", "b", "lang", "n_a", F.col("n").alias("n_ab"))
    back = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n_b").alias("n_c"), F.col("n").alias("n_bc"))
    early, late = _score(F.col("n"), F.col("n_a"), F.col("n_bc")), _score(F.col("n"), F.col("n_ab"), F.col("n_c"))
    at_first = early <= late
    return counted.join(front, ["a", "b"]).join(back, ["b", "c"]).select(
        "lang", "a", "b", "c", "n", F.when(at_first, F.col("n_a")).otherwise(F.col("n_ab")).alias("l"),
        F.when(at_first, F.col("n_bc")).otherwise(F.col("n_c")).alias("r"), F.least(early, late).alias("score"), "n_ab", "n_bc").checkpoint()


def _spelled(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The words of each of ``phrases`` (``a``, ``b``, ``c``; c is NULL in a pair), read from the texts."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, c = (batch.column(i).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3))
            yield pa.RecordBatch.from_arrays([_long(np.where(batch.column(2).is_null(), run_codes(a, b), run_codes(a, b, c)))], ["code"])

    codes = phrases.select("a", "b", "c").mapInArrow(code, "code long").checkpoint()
    sent = texts.sparkSession.sparkContext.broadcast(build_filter(codes, "code", codes.count()))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # never more than the phrases sought and the filter's few false hits
        for batch in slices(batches, "text", SLICE_BYTES):
            found, rows = Words(batch), []
            for size in (2, 3):
                at = found.runs(size)
                codes = run_codes(*[found.words[at + j] for j in range(size)])
                hit = np.flatnonzero(sent.value.contains(codes))
                _, first = np.unique(codes[hit], return_index=True)
                for i in hit[first]:
                    if int(codes[i]) not in seen:
                        seen.add(int(codes[i]))
                        places = range(at[i], at[i] + size)
                        words = [found.data[found.starts[p]:found.ends[p]].tobytes().lower().decode() for p in places]
                        rows.append([*(int(x) for x in found.words[places].view(np.int64)), *[None] * (3 - size), " ".join(words)])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string()], strict=True)], ["a", "b", "c", "phrase"])

    return texts.mapInArrow(spell, "a long, b long, c long, phrase string").dropDuplicates(["a", "b", "c"])


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 10, inside_percent: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of two or three words that occur ``least`` times or more.

    ``docs`` needs ``text`` and ``lang``; a NULL language is ``und``, a NULL text is empty. A-Z count as a-z. Words
    are cut at space and tab; no phrase goes across ``. , ; : ! ?`` or a line's end. With a the count of a phrase and l and
    r those of the parts on both sides of a cut, the score is floor(1,000,000 a * a / (l * r)) at the lowest-scoring
    cut, the first one of a tie. A phrase leaves if a longer one that holds it occurs ``inside_percent`` % as often or more.

    Columns: ``lang``, ``rank`` (by score, then a, both descending, then the phrase in byte order), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``. Languages without such a phrase have no row.
    """
    context = docs.sparkSession.sparkContext
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = (texts.mapInArrow(_count_words, "lang string, a long, n long").groupBy("lang", "a").agg(F.sum("n").alias("n"))
             .where(F.col("a").isNull() | (F.col("n") >= least)).checkpoint())
    usual = words.where("a is not null")
    frequent = context.broadcast(build_filter(usual, "a", usual.count(), bits_per_item=12, probes=5))

    def both_frequent(words: list[np.ndarray]) -> np.ndarray:
        held = frequent.value.contains(words[0])
        held[held] = frequent.value.contains(words[1][held])
        return held

    counted = (texts.mapInArrow(_count_runs(2, both_frequent), "a long, b long, n long")
               .groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    pairs = (counted.join(usual.select("a", "lang", F.col("n").alias("n_a")), "a")
             .join(usual.select(F.col("a").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("score", _score(F.col("n"), F.col("n_a"), F.col("n_b"))).checkpoint())

    widths = words.where("a is null").select("lang", F.lit(2 * top).cast("long").alias("width")).checkpoint()
    while True:
        bounds = _bounds(pairs, widths)
        triples = _triples(texts, pairs, _frontier(pairs, bounds), least)
        over = lambda pair: F.col("n") * 100 >= F.col(pair) * inside_percent
        displaced = triples.where(over("n_ab")).select("a", "b").union(triples.where(over("n_bc")).select("b", "c"))
        phrases = (pairs.join(displaced.distinct(), ["a", "b"], "left_anti")
                   .select("lang", "a", "b", F.lit(None).cast("long").alias("c"), "n", F.col("n_a").alias("l"), F.col("n_b").alias("r"), "score")
                   .union(triples.drop("n_ab", "n_bc")).join(broadcast_small(bounds), "lang").where("score >= bound").checkpoint())
        reached = bounds.join(phrases.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
        short = (F.col("bound") > 0) & (F.coalesce("found", F.lit(0)) < top)
        if reached.where(short).isEmpty():
            break
        widths = reached.select("lang", F.when(short, F.col("width") * WIDER).otherwise(F.col("width")).alias("width")).checkpoint()

    # Phrases that tie in score and count stand or fall together until their words are known.
    down = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    ties = (phrases.groupBy("lang", "score", "n").agg(F.count("*").alias("tied")).withColumn("reached", F.sum("tied").over(down))
            .where(F.col("reached") - F.col("tied") < top).select("lang", "score", "n").checkpoint())
    finalists = phrases.join(broadcast_small(ties), ["lang", "score", "n"]).checkpoint()
    spelled = _spelled(texts, finalists)
    same = [finalists[c].eqNullSafe(spelled[c]) for c in ("a", "b", "c")]
    named = finalists.join(spelled, same).select("lang", "phrase", F.col("n").alias("a"), "l", "r", "score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    named = named.withColumn("place", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*best))).where(F.col("place") <= top)
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    whole = words.where("a is null").select("lang", "n")
    return ranked.join(broadcast_small(whole), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
