"""N-gram Jaccard join: groups of documents that share most of their five-word shingles.

All n-grams have a global order, rare ones first. Documents that share any of their first n-grams in
that order meet in a group, where their whole sets are compared. The join is exact: every pair at or
above the threshold is linked, through a chain of verified links at least.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bloom import build_filter
from quarry.llm.components import connected_components
from quarry.llm.tokens import mix, shingle_sets, slices, sums
from quarry.session import shared_dir

CELL_BITS = 20
COUNT_BLOCKS = 64
BLOCK_GRAMS = 250_000  # n-grams of a group that one task compares with as many others


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document (id, set size, content signature), then this task's n-gram cell counts."""
    counts = np.zeros(1 << CELL_BITS, np.int64)
    names = ["doc_id", "n", "signature", "block", "counts"]
    for batch in slices(batches, "text"):
        grams, offsets = shingle_sets(batch.column("text"))
        counts += np.bincount((grams >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(counts))
        n = len(offsets) - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(_signatures(grams, offsets)),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
    if counts.any():
        blocks = np.split(counts.astype(np.uint32), COUNT_BLOCKS)
        gap = pa.nulls(COUNT_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays([gap, gap, gap, pa.array(range(COUNT_BLOCKS), pa.int32()),
                                          pa.array([b.tobytes() for b in blocks])], names)


def _signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return mix(sums(grams, offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint64 if len(counts) == 8 << CELL_BITS - 6 else np.uint32).astype(np.uint64)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()])],
                                         ["block", "counts"])


def _commonness(profiles: DataFrame) -> np.ndarray:
    """How far above chance each cell of the n-gram hash space is filled, 0 for an ordinary cell."""
    lanes = profiles.where("block is not null").select("block", "counts", (F.rand(7) * 16).cast("int").alias("lane"))
    summed = lanes.repartition("block", "lane").mapInArrow(_add_counts, "block int, counts binary")
    summed = summed.repartition("block").mapInArrow(_add_counts, "block int, counts binary")
    counts = np.zeros((COUNT_BLOCKS, (1 << CELL_BITS) // COUNT_BLOCKS))
    for row in summed.collect():
        counts[row.block] = np.frombuffer(row.counts, np.uint64)
    counts = counts.ravel()
    usual = np.median(counts)
    above = counts - usual - 5 * np.sqrt(usual) - 2
    return np.where(above > 0, 1 + np.log2(np.maximum(above, 1)), 0).clip(0, 127).astype(np.uint64)


def _ordered(grams: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> np.ndarray:
    """N-grams as their places in the global order (common ones last), ascending in each document."""
    places = common[grams >> np.uint64(64 - CELL_BITS)] << np.uint64(56) | grams >> np.uint64(8)
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        places[begin:end].sort()
    return places


def _prefixes(offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of each document's first n-grams, their number, and how many of them any partner must share.

    Without its last ceil(n * percent / 100) - k n-grams, a set of n still holds k that a partner has as well. Here k
    is 1 + n / 20. The partner may be smaller by ``percent``, and so may be the k that both are sure to hold.
    """
    n = np.diff(offsets)
    lengths = np.minimum(np.where(n > 0, n + (-n * percent) // 100 + 1 + n // 20, 0), n)
    positions = np.arange(lengths.sum()) + np.repeat(offsets[:-1] - np.cumsum(lengths) + lengths, lengths)
    return positions, lengths, 1 + n * percent // 2000


def _prefix_keys(common, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, offsets = shingle_sets(batch.column("text"))
            places, (at, lengths, _) = _ordered(grams, offsets, common.value), _prefixes(offsets, percent)
            yield pa.RecordBatch.from_arrays([pa.array(places[at].view(np.int64)),
                                              pa.array(np.repeat(_signatures(grams, offsets), lengths))], ["key", "signature"])
    return run


def _sharing_documents(common, percent: int, shared) -> Callable:
    """Documents with as many keys that others have too as a partner asks for: signature, size and those keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, offsets = shingle_sets(batch.column("text"))
            places, (at, lengths, needed) = _ordered(grams, offsets, common.value), _prefixes(offsets, percent)
            keys, own = places[at], np.repeat(np.arange(len(lengths)), lengths)
            hit = shared.value.contains(keys)
            hit &= (np.bincount(own[hit], minlength=len(lengths)) >= needed)[own]
            ends = np.searchsorted(own[hit], np.arange(len(lengths) + 1))
            rows = np.flatnonzero(np.diff(ends))
            lists = pa.ListArray.from_arrays(pa.array(np.append(ends[rows], ends[-1]), pa.int32()), pa.array(keys[hit].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(_signatures(grams, offsets)[rows]), pa.array(np.diff(offsets)[rows]), lists],
                                             ["signature", "n", "keys"])
    return run


def _fetch_sets(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """The whole n-gram sets of some documents, one row per different set: ``signature``, ``grams``."""
    signatures = signatures.distinct().checkpoint()
    wanted = texts.sparkSession.sparkContext.broadcast(build_filter(signatures, signatures.columns[0], signatures.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            grams, offsets = shingle_sets(batch.column("text"))
            found = _signatures(grams, offsets)
            out = []
            for i in np.flatnonzero(wanted.value.contains(found.view(np.uint64))):
                if (signature := int(found[i])) not in seen:
                    seen.add(signature)
                    out.append((signature, grams[offsets[i]:offsets[i + 1]].view(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*out, strict=True), (pa.int64(), pa.list_(pa.int64())), strict=True)], ["signature", "grams"])

    return texts.mapInArrow(run, "signature long, grams array<long>").dropDuplicates(["signature"])


def _linked(percent: int) -> Callable:
    """Links that connect all pairs of the given n-gram sets at or above the threshold.

    A set that a link has reached is compared only with those that none has reached yet, so close copies cost little.
    """
    def run(rows: pa.Table) -> pa.Table:
        signatures, sets = rows.column("signature").to_numpy(), rows.column("grams").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        grams = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        own = np.split(grams, np.cumsum(sizes)[:-1])
        held = np.zeros(len(grams), np.int32)
        left, reached, links = np.arange(len(sizes)), [], []
        while len(left):
            if not reached:
                reached.append(left[0])
                left, grams = left[1:], grams[sizes[left[0]]:]
                continue
            one = reached.pop()
            held[own[one]] = 1
            shared = np.add.reduceat(held[grams], np.cumsum(sizes[left]) - sizes[left])
            held[own[one]] = 0
            near = shared * 100 >= (sizes[one] + sizes[left] - shared) * percent
            if near.any():
                links += [(signatures[one], signatures[x]) for x in left[near]]
                reached += left[near].tolist()
                grams, left = grams[np.repeat(~near, sizes[left])], left[~near]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return run


def _links(texts: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links between different n-gram sets that connect all pairs at or above the threshold.

    Each key stands for one of its documents, that with the most common n-grams, and all documents with the key join that
    one's group. So any two with a common key meet in a group. As a link takes several common keys, k, a document leaves
    the groups that fewer than half of k keys lead to; with both partners doing so, one common key is left at least.
    A group with many n-grams is cut into blocks, and every two blocks meet in a task of their own: its memory is
    bounded, whatever the group's size.
    """
    keyed = candidates.select("signature", "n", (-F.size("keys") / F.col("n")).alias("rare"), F.explode("keys").alias("key"))
    groups = (keyed.groupBy("key").agg(F.min(F.struct("rare", "signature")).alias("p"), F.count("*").alias("members"))
              .where("members > 1").select("key", F.col("p.signature").alias("p")))
    fewest = Window.partitionBy("signature").orderBy("keys", "p")
    members = (keyed.join(groups, "key").groupBy("p", "signature", "n").agg(F.count("*").alias("keys"))
               .withColumn("so_far", F.sum("keys").over(fewest)).where(F.col("so_far") > F.floor(F.floor(F.col("n") * percent / 2000) / 2)).checkpoint())
    blocks = (members.groupBy("p").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("blocks"), F.count("*").alias("members"))
              .where("members > 1"))
    block = F.pmod(F.xxhash64("signature"), "blocks").alias("block")
    met = (members.join(blocks, "p").select("p", "signature", "blocks", block, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .where("blocks = 1 or block <> other")
           .select("p", "signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (met.join(_fetch_sets(texts, members.select("signature")), "signature")
            .groupBy("p", "low", "high").applyInArrow(_linked(percent), "a long, b long"))


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The result has one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set of distinct five-word shingles; a shorter text is one shingle,
    an empty or NULL text has none), ``component_id`` (smallest doc_id reachable by links) and ``copies``
    (rows with the same set). Rows without words link with nothing.
    """
    context = docs.sparkSession.sparkContext
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    profiles = texts.mapInArrow(_profiles, "doc_id long, n long, signature long, block int, counts binary").checkpoint()
    rows = profiles.where("block is null").select("doc_id", "n", "signature")
    common = context.broadcast(_commonness(profiles))

    keys = texts.mapInArrow(_prefix_keys(common, percent), "key long, signature long")
    shared = (keys.groupBy("key").agg(F.min("signature").alias("low"), F.max("signature").alias("high"))
              .where("low <> high").select("key").checkpoint())
    filtered = context.broadcast(build_filter(shared, "key", shared.count()))
    candidates = (texts.mapInArrow(_sharing_documents(common, percent, filtered),
                                   "signature long, n long, keys array<long>")
                  .dropDuplicates(["signature"]).checkpoint())
    roots = connected_components(_links(texts, candidates, percent))

    sets = rows.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    placed = sets.join(roots, F.col("signature") == F.col("node"), "left").withColumn("root", F.coalesce("root", "signature"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = placed.join(lowest, "root").select("signature", "component_id", "copies")
    linked = rows.where("n > 0").join(labels, "signature").select("doc_id", F.col("n").alias("n_shingles"), "component_id", "copies")
    return linked.union(rows.where("n = 0").select("doc_id", "n", "doc_id", F.lit(1).cast("long")))


def keep_one_per_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays."""
    dropped = near_copy_groups(docs, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
