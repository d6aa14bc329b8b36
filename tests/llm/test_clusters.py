"""Centroid clustering against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from quarry.llm.clusters import LIMIT, cluster_vectors


def expected(rows, clusters, rounds, size):
    kept = [(i, [max(-LIMIT, min(LIMIT, math.floor(64 * x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    place = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    points = [v for _, v in sorted(kept, key=place)[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, p), c) for c, p in enumerate(points))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for c in set(own):
            members = [v for (_, v), o in zip(kept, own, strict=True) if o == c]
            points[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = lambda rows: sum(d for _, _, d in rows)
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return [(i, c, d, total([r for r in found if r[1] == c]), total(found), digest[c]) for i, c, d in found]


@pytest.mark.parametrize("spread", [0.02, 1.0, 300.0])
def test_clusters_match_plain_arithmetic(spark, spread):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5 * spread, spread) for _ in range(8)]) for i in range(300)]
    rows += [(500 + i, [0.5] * 8) for i in range(40)] + [(7, rows[7][1]), (None, [1.0] * 8), (None, [-1.0] * 8)]
    rows += [(600, None), (601, []), (602, [1.0] * 7), (603, [1.0] * 7 + [None]), (604, [math.nan] * 8), (605, [math.inf] * 8), (606, [1e30] + [0.0] * 7)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = cluster_vectors(vectors, clusters=6, rounds=3, components=8)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(expected(rows, 6, 3, 8), key=repr)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert [(r.cluster, r.distance, r.inertia) for r in cluster_vectors(one).collect()] == [(0, 0, 0)]
    assert cluster_vectors(one.where("false")).count() == 0
