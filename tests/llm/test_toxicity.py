"""Toxicity scores on held-out texts, and the passage search against all passages. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from quarry.llm.toxicity import fit, held_out_toxicity, maximal_passages, toxic_passages

WORDS = [f"w{i}" for i in range(500)]


def slow_passages(scores: list[int]) -> list[tuple[int, int]]:
    """The best passage (the shortest of a tie), then the same on both sides of it."""
    spans = [(sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return slow_passages(scores[:-a]) + [(-a, b)] + [(x + b, y + b) for x, y in slow_passages(scores[b:])]


def test_passages_match_a_recursive_search():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-3.5, -1.25, -0.5, 1.125, 2.75, 4.0625]) + rng.randrange(64) / 1024 for _ in range(rng.randrange(25))]
        running = np.concatenate([[0], np.cumsum(scores)])
        gains = np.flatnonzero(np.array(scores) > 0)
        found = maximal_passages(np.array(scores)[gains], running[gains])
        assert [(gains[a], gains[b] + 1) for a, b, _ in found] == slow_passages(scores)
        assert all(s == sum(scores[gains[a]:gains[b] + 1]) for a, b, s in found)


def labelled(n: int) -> list[tuple]:
    rng = random.Random(6)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.choice([15, 80, 2000]))
        if toxic := i % 4 == 0:
            for at in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(["nasty", "Vile", "horrid"]))
        rows.append((i, " ".join(words), int(toxic) if rng.random() > 0.02 else int(not toxic), toxic))
    return rows


def test_toxic_texts_are_found_on_held_out_rows(spark):
    rows = labelled(3000)
    odd = [(9000, None), (9001, ""), (9002, "... !"), (None, "a vile nasty vile day"), (9004, "nasty " * 100_000), (9005, "w1 " * 100_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, *_ in rows] + [(*r, "x") for r in odd + odd[:2]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows] + [(9001, None), (None, 1), (3, None)], "doc_id long, toxic int")
    got = held_out_toxicity(docs, labels).collect()
    assert len(got) == len(rows) + len(odd) + 2 and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    held = {r.doc_id for r in got if r.held_out}
    toxic, clean = ([score[i] >= 0.5 for i, _, _, t in rows if i in held and t == kind] for kind in (True, False))
    assert np.mean(toxic) >= 0.95 and np.mean(clean) <= 0.02 and len(toxic) > 100
    assert max(score[9000], score[9001], score[9002], score[9005]) < 0.5 < min(score[None], score[9004])


def test_passages_cover_the_toxic_words(spark):
    rows = labelled(2000)
    docs = spark.createDataFrame([(i, t) for i, t, *_ in rows], "doc_id long, text string").selectExpr("*", "false as held_out")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows], "doc_id long, label int")
    text = " ".join(["w1"] * 300 + ["nasty", "w2", "vile"] + ["w3"] * 300 + ["horrid", "horrid"])
    probe = spark.createDataFrame([(1, text, False), (2, " ".join(["w5"] * 600), False)], docs.schema)
    found = {r.doc_id: [(p.begin, p.end) for p in r.passages] for r in toxic_passages(probe, fit(docs, labels)).collect()}
    assert found == {1: [(300, 303), (603, 605)], 2: []}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none, one = (spark.createDataFrame(rows, "doc_id long, toxic int") for rows in ([], [(1, 1)]))
    for labels, texts in itertools.product((none, one), (docs, docs.where("false"))):
        assert all(r.score < 1e-9 for r in held_out_toxicity(texts, labels).collect())
