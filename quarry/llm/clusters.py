"""Centroid clustering of embeddings in exact integers.

The nearest centroid is found by an equal-average equal-variance search. Centroids stand in order of their
component sum. From the place of a vector's own sum the search goes outward, one centroid on each side at a time.
Two inequalities spare most distances: with d components, a squared distance is at least (difference of the
sums)**2 / d, and at least that plus (difference of the deviations)**2, where a deviation is the length of a vector
after its mean is taken off. The first one ends a side for good, since sums only move further away.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
#: Scaled components are cut to this size, which keeps every sum and squared distance within 64 bits.
LIMIT = 1 << 20


def to_integers(column: pa.Array, components: int) -> np.ndarray:
    """floor(SCALE * x) of every component, one row per vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * flat), -LIMIT, LIMIT).astype(np.int64).reshape(-1, components)


def _deviations(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - vectors.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


class Centroids:
    """Centroids in order of their sum, ready for searches."""

    def __init__(self, points: np.ndarray):
        self.numbers = np.argsort(points.sum(axis=1), kind="stable")
        self.points = points[self.numbers]
        self.sums, self.deviations = self.points.sum(axis=1), _deviations(self.points)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one of a tie) and squared distance, for each vector."""
        sums, deviations = vectors.sum(axis=1), _deviations(vectors)
        place = np.minimum(np.searchsorted(self.sums, sums), len(self.sums) - 1)
        best = ((vectors - self.points[place]) ** 2).sum(axis=1)
        cluster = self.numbers[place]
        still = {-1: np.arange(len(vectors)), 1: np.arange(len(vectors))}
        for step in range(1, len(self.sums)):
            for side in still:
                rows = still[side]
                at = place[rows] + side * step
                inside = (at >= 0) & (at < len(self.sums))
                rows, at = rows[inside], at[inside]
                apart = (self.sums[at] - sums[rows]) ** 2
                near = apart <= best[rows] * vectors.shape[1]
                still[side] = rows = rows[near]
                at, apart = at[near], apart[near]
                least = apart / vectors.shape[1] + (self.deviations[at] - deviations[rows]) ** 2
                near = least <= best[rows] * (1 + 1e-9) + 1e-9 * deviations[rows] ** 2 + 1  # more than the rounding of doubles
                rows, at = rows[near], at[near]
                distance = ((vectors[rows] - self.points[at]) ** 2).sum(axis=1)
                better = (distance < best[rows]) | (distance == best[rows]) & (self.numbers[at] < cluster[rows])
                rows, at = rows[better], at[better]
                best[rows], cluster[rows] = distance[better], self.numbers[at]
        return cluster, best


def _totals(search: Centroids, components: int) -> Callable:
    """Per record batch and cluster: vectors (part -2), summed distance (part -1) and summed components (parts 0, 1, ...)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_integers(batch.column(0), components)
            if not len(vectors):
                continue
            cluster, distance = search.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            columns = np.column_stack([np.ones(len(vectors), np.int64), distance, vectors])[order]
            total = np.add.reduceat(columns, first, axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found, components + 2).astype(np.int32)),
                 pa.array(np.tile(np.arange(-2, components, dtype=np.int32), len(found))), pa.array(total.ravel())],
                ["cluster", "part", "total"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around centroids that start as some of them.

    Vectors with another number of components, or with one that is NULL, NaN or infinite, are left out. Every component
    x counts as floor(64 * x), cut to +-2**20. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; a NULL id comes last, and equal ids follow in order of their components. Fewer vectors than
    ``clusters`` make fewer centroids. Each round assigns all vectors and moves every centroid that has any to their
    mean, rounded down.

    The result has one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all; NULL beyond 64 bits) and ``centroid_sha256``. Only sums per
    cluster reach the driver, and nothing else is shuffled.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == components) & finite)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.select("embedding").orderBy(place.asc_nulls_last(), "embedding").limit(clusters).toArrow().column(0)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema)
    points = to_integers(first.combine_chunks(), components)

    def summed(points: np.ndarray) -> dict[tuple[int, int], int]:
        parts = kept.select("embedding").mapInArrow(_totals(Centroids(points), components), "cluster int, part int, total long")
        rows = parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        return {(row.cluster, row.part): int(row.total) for row in rows}

    for _ in range(rounds):
        totals = summed(points)
        points = np.array([[totals[c, i] // totals[c, -2] for i in range(components)] if (c, -2) in totals else point
                           for c, point in enumerate(points)], np.int64)
    totals, search = summed(points), Centroids(points)
    fits = lambda n: n if n < 1 << 63 else None
    inertia = [fits(totals.get((c, -1), 0)) for c in range(len(points))]
    whole = fits(sum(totals.get((c, -1), 0) for c in range(len(points))))
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = search.nearest(to_integers(batch.column("embedding"), components))
            number = pa.array(cluster.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()), number, pa.array(distance), pa.array(inertia, pa.int64()).take(number),
                 pa.array([whole] * len(cluster), pa.int64()), pa.array(digests, pa.string()).take(number)],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return kept.mapInArrow(assign, schema)
