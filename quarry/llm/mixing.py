"""Mixing sources to target weights by temperature, with DataFrame functions only.

Each source's share p of all tokens becomes a weight in proportion to p ** exponent. An exponent below 1
lifts small sources. It is found by bisection, so that the mix reaches a target entropy or no source is
repeated more often than allowed. The weights are realised in blocks of a token budget, each a
random permutation of documents from all sources.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_small
from quarry.session import shared_dir

BISECTIONS = 20
HASH_STEPS = 1 << 12


def _with_tokens(docs: DataFrame) -> DataFrame:
    """Source (NULL counts as one of its own), tokens (words, 1 at least) and a random place from 0 to 1 per row."""
    place = (F.xxhash64("doc_id", F.lit(11)).cast("decimal(20,0)").cast("double") / 2.0**64 + 0.5)
    return docs.select("*", F.coalesce("source", F.lit("")).alias("_source"),
                       F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long").alias("_tokens"),
                       F.least(F.greatest(place, F.lit(0.0)), F.lit(1 - 1e-12)).alias("_place"))


def _exponent(totals: DataFrame, max_repeats: float, min_entropy: float | None) -> float:
    """The exponent nearest 1 that meets the target entropy, or else the lowest that keeps to the repetition limit.

    With every document used at least once, the smallest source is repeated (largest / smallest) ** (1 - exponent)
    times. The entropy target is cut to what the limit allows.
    """
    largest, smallest, total = totals.agg(F.max("tokens"), F.min("tokens"), F.sum("tokens")).first()
    if not total or largest == smallest:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if (largest / smallest) ** (1 - middle) <= max_repeats else (middle, high)
    if min_entropy is None:
        return high
    floor, low, high = high, high, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        power = F.pow(F.col("tokens") / total, F.lit(middle))
        z, s = totals.agg(F.sum(power), F.sum(power * F.log(F.col("tokens") / total))).first()
        low, high = (middle, high) if math.log(z) - middle * s / z >= min_entropy else (low, middle)
    return max(floor, low)


def source_weights(docs: DataFrame, max_repeats: float = 4.0, min_entropy: float | None = None) -> DataFrame:
    """``source``, ``tokens``, ``weight`` (sums to 1) and ``repeats``: how often the source's tokens are used.

    The largest source is used once, so the mix leaves no document out.
    """
    shared_dir(docs.sparkSession)
    totals = _with_tokens(docs).groupBy(F.col("_source").alias("source")).agg(F.sum("_tokens").alias("tokens")).checkpoint()
    return _weighted(totals, max_repeats, min_entropy)


def _weighted(totals: DataFrame, max_repeats: float, min_entropy: float | None) -> DataFrame:
    exponent = _exponent(totals, max_repeats, min_entropy)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    z, least = totals.agg(F.sum(power), F.min(power / F.col("tokens"))).first()
    return totals.select("source", "tokens", (power / F.lit(z or 1.0)).alias("weight"),
                         (power / F.col("tokens") / F.lit(least or 1.0)).alias("repeats"))


def mix_sources(docs: DataFrame, max_repeats: float = 4.0, min_entropy: float | None = None, block_tokens: int = 1 << 20) -> DataFrame:
    """The documents with their place in the mix: one row per use, with all columns.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Added columns: ``mix_epoch`` (0 for the first use of a document),
    ``mix_block`` and ``mix_order``; reading a block by ascending ``mix_order`` gives its permutation. Every document is
    used at least once. A source to be used r times gives each document floor(r) times and once more those whose
    random place lies below a cut; the cut is set from the tokens below each of HASH_STEPS places, so that the source
    meets its token budget to within one step. A NULL source is a source of its own; an empty or NULL
    text counts as one token. Rows with the same or a NULL ``doc_id`` take the same place. Columns of an earlier mix are
    replaced. No row is moved: only sums per source are shuffled.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("mix_epoch", "mix_block", "mix_order")
    rows = _with_tokens(docs)
    step = F.floor(F.col("_place") * HASH_STEPS)
    steps = rows.groupBy("_source", step.alias("step")).agg(F.sum("_tokens").alias("tokens")).checkpoint()
    totals = steps.groupBy(F.col("_source").alias("source")).agg(F.sum("tokens").alias("tokens"))
    weights = _weighted(totals, max_repeats, min_entropy)
    budget = weights.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0
    blocks = max(1, round(budget / block_tokens))

    running = F.expr("sum(tokens) over (partition by _source order by step)")  # HASH_STEPS rows a source at most
    reached = steps.withColumn("running", running).join(weights.select(F.col("source").alias("_source"), "repeats", F.col("tokens").alias("total")), "_source")
    part = (F.col("repeats") - F.floor("repeats")) * F.col("total")
    cuts = reached.groupBy("_source").agg(
        F.first(F.floor("repeats")).alias("_full"),
        (F.coalesce(F.max(F.when(F.col("running") <= part, F.col("step") + 1)), F.lit(0)) / HASH_STEPS).alias("_cut"))
    uses = F.col("_full") + F.when(F.col("_place") < F.col("_cut"), 1).otherwise(0)
    order = F.xxhash64("doc_id", "mix_epoch", F.lit(23))
    return (rows.join(broadcast_small(cuts.checkpoint()), "_source").withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), (F.greatest(uses, F.lit(1)) - 1).cast("int"))))
            .select(*[docs[c] for c in docs.columns], "mix_epoch", F.pmod(order, F.lit(blocks)).alias("mix_block"),
                    F.xxhash64("doc_id", "mix_epoch", F.lit(29)).alias("mix_order")))
