"""Phrase mining against a brute-force count on small texts, made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm.phrases import mine_phrases

COMMON = ["en", "de", *(f"w{i}" for i in range(10))]  # two are also names of languages
RARE = ["New York", "new York City", "é à", "tab\tbed", "of the new York", "one two three four"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for i in range(400):
        words = [rng.choice(RARE) if rng.random() < 0.15 else rng.choice(COMMON) for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\n"]) for w in words)
        out.append((i, text, rng.choice(["en", "en", "de", None])))
    return out + [(1000, None, "en"), (1001, "", "fr"), (1002, " .,;\n", "fr"), (1003, "again and " * 9000, "long"), (1004, "only once", "fr")]


def expected(rows, top, least=10):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * phrases[q]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 25, 2000])  # 3 and 25 need several rounds or cut through ties
def test_phrases_match_a_full_count(spark, rows, top):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, score int").repartition(4)
    got = mine_phrases(docs, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, top)


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
