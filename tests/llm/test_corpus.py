"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import pickle
import random
import re
import time
import zlib
from collections import Counter

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from quarry.llm import (boilerplate, decontaminate, fingerprints, html_text, language_id, language_model, mixing,
                        near_copies, quality, warc)
from quarry.llm.count_filter import BLOCK_BITS
from quarry.session import fresh_dir
from quarry.sources.files import list_files

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(text: str, seed: int, n: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    base, shared = prose(1, 150), prose(2, 60)
    rows = [base] + [changed(base, i, i % 6) for i in range(90)] + [shared + " " + prose(100 + i, 40 + i) for i in range(80)]
    rows += [None, "", "  \n ", "one", "One", "one two", "one two three four five", "ONE two three\tfour five", "a b c d e f", prose(5, 30_000),
             "naïve café " * 20, "x" * 5000, "\x0b\x0c odd", base, base.upper()]
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(t, i, "keep", f"s{i % 3}" if i % 7 else None) for i, t in texts]
    return spark.createDataFrame(rows, "text string, doc_id long, signature string, source string").repartition(5)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text: str | None) -> frozenset:
    w = words_of(text)
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_copy_groups_match_all_pairs(docs, texts):
    sets, group = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_one_document_of_each_group_stays(docs):
    kept = near_copies.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = near_copies.near_copy_groups(docs)
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups.collect()}


def test_test_items_are_found_in_long_documents(spark, docs, texts):
    long = dict(texts)[max(i for i, t in texts if t and t.startswith(prose(5, 30)))]
    items = [(1, " ".join(long.split()[20_000:20_040])), (2, changed(" ".join(long.split()[500:560]), 3, 1)), (3, prose(77, 40)), (4, "one two"), (5, None), (7, "w7"), (8, " ".join(long.split()[9:12])), (None, "naïve café"),
             (6, " ".join(long.split()[100:120]) + " " + prose(78, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    runs = {i: (w := words_of(t), shingles(t), {tuple(w[a:a + n]) for n in range(1, 5) for a in range(len(w) - n + 1)}) for i, t in texts}
    want = {(i, k) for i, (_, own, short) in runs.items() for k, item in items
            if (s := shingles(item)) and (100 * len(s & own) >= 80 * len(s) if len(words_of(item)) > 4 else s <= short)}
    assert {k for _, k in want} >= {1, 4, 7, 8, None}
    for block in (1 << 20, 50):  # one block of items, then several
        got = decontaminate.contained_items(docs, benchmark, block_shingles=block)
        assert {(r.doc_id, r.item_id) for r in got.collect()} == want
        clean = decontaminate.drop_contaminated(docs, benchmark, block_shingles=block)
        assert {r.doc_id for r in clean.collect()} == {i for i, _ in texts} - {i for i, _ in want}


def test_base_scores_match_counts_by_hand(docs, texts):
    tokens = {i: [*words_of(t), None] for i, t in texts}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total = sum(counts.values())
    for row in language_model.held_out_scores(docs).collect():
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert row.score <= 0


def test_rare_words_are_counted_by_join(docs):
    short = language_model.fit(docs, held_words=64)  # only the most frequent words are held
    scored = docs.union(docs.where("doc_id % 2 = 0")).withColumn("held_out", F.lit(False))
    assert len(short.frequent.value.words) < short.words.count()
    want, got = ({(r.doc_id, r.n_known, round(r.base_score, 6)) for r in language_model.score(scored, model).collect()}
                 for model in (language_model.fit(docs), short))
    assert got == want


def rounded(n: int) -> float:
    """The middle of the range of counts, each half as large again as the one before, that ``n`` is in."""
    low = max(x for x in (math.ceil(1.5 ** i) for i in range(40)) if x <= n) if n else 0
    return n and (low + min(x for x in (math.ceil(1.5 ** i) for i in range(40)) if x > n) - 1) / 2


@pytest.mark.parametrize("shard_bytes", [128 << 20, 1 << 18])
def test_scores_use_every_word_and_pair(spark, shard_bytes, monkeypatch):
    monkeypatch.setattr(language_model, "PAIR_SHARE", 1)
    texts = [(i, prose(i, 3000) + f" only{i}" * (i % 3)) for i in range(120)] + [(1000, None), (1001, ""), (1002, "never seen")]
    tokens = {i: [None, *words_of(t), None] for i, t in texts}
    learned = [t for i, t in tokens.items() if i % 2]
    words, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in itertools.pairwise(t))
    total, prior = sum(words.values()) + 0.1 * (len(words) + 1), language_model.PRIOR_TOKENS
    want = {i: sum(math.log10((rounded(pairs[a, b]) + prior * (words[b] + 0.1) / total) / (words[a] + prior)) for a, b in itertools.pairwise(t))
            for i, t in tokens.items()}
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 2 == 0)
    model = language_model.fit(docs.where("doc_id % 2 = 1"), shard_bytes=shard_bytes)
    assert (len(model.shards) > 1) == (shard_bytes < 1 << 20)
    got = {r.doc_id: r.score for r in language_model.score(docs, model).collect()}
    assert got.keys() == want.keys()
    for i, value in got.items():  # the filter may take a pair for more frequent than it is, never for less
        assert want[i] - 1e-6 <= value <= want[i] + 0.01 * len(tokens[i])


def test_the_filter_of_counts_does_not_pass_through_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame([(prose(i, 3000),) for i in range(120)], "text string")
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(len(pickle.dumps(value))) or broadcast(self, value))
    model = language_model.fit(docs, shard_bytes=BLOCK_BITS // 8)
    assert len(model.shards) == model.layout.shards > 1
    assert sent and max(sent) < BLOCK_BITS // 8  # only the frequent words


def test_language_is_predicted_on_held_out_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "berg"], "cc": ["ção", "nh", "ê", "que"]}
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(3, 60))), lang)
            for i in range(600) for lang in [rng.choice(list(syllables))]]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "123 !?", "bb"), (1003, "ka" * 50_000, None)]
    got = {r.doc_id: r for r in language_id.held_out_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    held = [(got[i].lang_pred, lang) for i, _, lang in rows if got[i].held_out]
    assert sum(a == b for a, b in held) >= 0.97 * len(held) > 100
    assert [got[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_source_mix_meets_its_weights(spark):
    rows = [(i, "word " * 9 + "word", "big" if i % 3 else None if i % 2 else f"small{i % 4}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {r.source: r for r in mixing.source_weights(docs, max_repeats=2.5).collect()}
    assert sum(r.weight for r in weights.values()) == pytest.approx(1)
    assert max(r.repeats for r in weights.values()) <= 2.5 + 1e-6
    mixed = mixing.mix_sources(docs, max_repeats=2.5, block_tokens=10_000)
    uses = {r.source or "": r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, n in uses.items():
        assert n / sum(uses.values()) == pytest.approx(weights[source].weight, rel=0.08)
    assert mixed.select("doc_id").distinct().count() == len(rows)
    assert mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").count() == 0
    assert mixed.groupBy("mix_block").count().agg(F.max("count")).first()[0] < 1500
    even = mixing.source_weights(docs, max_repeats=100, min_entropy=0.8)
    assert -sum(r.weight * math.log(r.weight) for r in even.collect()) == pytest.approx(0.8, abs=0.3)


def test_warc_round_trip(spark):
    pages = [(5, "http://a.example/x", "<p>same</p>"), (3, "http://a.example/\ny", "<p>same</p>"), (9, None, "<p>same</p>"), (4, "u", None), (2, "u", ""),
             (7, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 3), (8, "u", "é\r\n" * 100_000)]
    folder = fresh_dir(spark, "warc")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, least_bytes=1)
    records = warc.read_archive(spark, [r.path for r in list_files(spark, folder).collect()])
    got = {int(r.record_id.split(":")[-1]): r for r in records.collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        copy = html == "<p>same</p>" and page_id != 3
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:3") if copy else ("response", None))
        assert row.payload_bytes == len(payload) and row.payload == (None if copy else payload)
    assert {r.record_id for r in records.where("record_type = 'revisit'").collect()} == {"urn:page:5", "urn:page:9"}
    assert records.where(F.col("refers_to").isin("urn:page:3", "none")).count() == 2


def test_quality_grades_separate_held_out_texts(spark):
    rng = random.Random(8)

    def text(grade: int) -> str:
        words = rng.choices(WORDS, k=rng.randrange(20, 80))
        if grade == 0:
            words[rng.randrange(len(words))] = rng.choice(["nasty", "vile"])
        return " ".join(w + "###" for w in words) if grade == 1 else " ".join(words)

    rows = [(i, text(i % 3), i % 3) for i in range(3000)] + [(5001, None, 2), (5002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit(docs, docs.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r.p_top for r in quality.grades(docs, model).collect()}
    right = [(got[i] >= 0.5) == (g == 2) for i, _, g in rows[:3000] if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right)
    kept = quality.keep_good(docs, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, p in got.items() if p >= 0.5} and kept.columns == docs.columns
    assert quality.grades(docs, quality.fit(docs, docs.where("false"))).count() == len(rows)


def slow_phrases(data: bytes) -> list[int]:
    known, ends, begin = set(), [], 0
    for end in range(1, len(data) + 1):
        if data[begin:end] not in known or end == len(data):
            known.add(data[begin:end])
            ends.append(end)
            begin = end
    return ends


def test_fingerprints_follow_the_next_document(docs, texts):
    for data in (b"a", b"aaaaaaaaaa", b"abababababbbbaab", prose(3, 200).encode()):
        assert fingerprints.phrase_ends(data) == slow_phrases(data)
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs, stretch_rows=20).collect()}
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        own, following = text or "", after or ""
        n = len(own) // 4
        assert (got[i].n_chars, got[i].edited_text) == (len(own), own[:len(own) - n] + following[:n])
    same = [got[i].fingerprint for i, t in texts if t == texts[0][1]]
    assert len(same) > 1 and len(set(same)) == 1
    assert got[1].near_edited > 0.5


def test_boilerplate_lines_leave_by_site(spark):
    rows = [(i, f"Menu\n body {i}\nrare {i // 9}\n\n Menu ", "a") for i in range(90)] + [(100 + i, f"Menu\nother {i}", "b" if i < 3 else None) for i in range(30)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "Menu", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(docs, ratio=0.2).collect()}
    assert got[7] == " body 7\nrare 0\n" and got[100] == "other 0" and got[105] == "other 5"
    assert (got[200], got[201], got[202]) == (None, "", "")


def test_copies_of_a_page_keep_their_text(spark):
    article = "first line\nsecond line\nthird line"
    rows = [(i, article, "a") for i in range(40)] + [(100 + i, f"Menu\nbody {i}", "a") for i in range(60)]
    rows += [(200 + i, f"{article}\nanswer {i}", "b") for i in range(40)] + [(300, article, "b")]  # quoted in full by others
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {got[i] for i in range(40)} == {article} and got[300] == article
    assert got[100] == "body 0" and got[200] == f"{article}\nanswer 0"  # a quote stays with its answer


def test_small_sites_lose_their_menu(spark):
    rows = [(100 * n + i, f"Menu\nbody {i}", f"site of {n}") for n in (2, 3, 4, 9, 50) for i in range(n)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.text == f"body {r.doc_id % 100}" for r in got)


def test_near_copies_keep_their_article(spark):
    lines = [f"line {k} of the article" for k in range(9)]
    rows = [(i, "\n".join(["Menu", *lines, f"edit {i}"]), "a") for i in range(5)] + [(10 + i, f"Menu\npage number {i}", "a") for i in range(95)]
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(set(lines) < set(got[i].split("\n")) for i in range(5)) and got[10] == "page number 0"


def test_words_are_counted_however_they_are_parted(spark):
    texts = ["\n".join(["word"] * 100), "  ".join(["word"] * 100), "\tone\r\n two ", "", None]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.source: r.tokens for r in mixing.source_weights(docs).collect()} == {"s0": 100, "s1": 100, "s2": 2, "s3": 1, "s4": 1}
    again = mixing.mix_sources(mixing.mix_sources(docs))
    assert again.columns == [*docs.columns, "mix_epoch", "mix_block", "mix_order"]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h2>Site</h2></header>
<div id="cookie-notice">We use cookies</div><nav><ul><li>Home<li>About</ul></nav>
<div class="content-%d"><h1>Tom &amp; Ann</h1><p>First <b>bo</b>ld&nbsp;text<p>Second 1 < 2 <script>var t="</div>";</script><div class="ad">Buy!</div>
<form>Name<input></form><p>Last&#33;</div><aside>More</aside><section class="comments"><p>I disagree with all of this, at great length, again and again and again</section>
<footer>&copy; x</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(i, f"http://a.example/{i}", PAGE % i) for i in range(5)] + [
        (10, "http://b.example", "<article><header><h1>Head</h1></header>Body<br>end <div class='comment'>no</div></article> <p>outside"),
        (11, None, None), (12, "x", ""), (13, "x", "plain   text"), (14, "http://a.example/other", "<article>Only this</article>")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(5)} == {"Tom & Ann First bold text Second 1 < 2 Last!"}
    assert got[10] == "Head Body end" and got[14] == "Only this"
    assert (got[11], got[12], got[13]) == ("", "", "plain text")


def test_text_beside_the_largest_container_stays(spark):
    story = "<div class='body'>" + "<p>A long story.</p>" * 20 + "</div>"
    whole, links = "<body><h1>Title</h1><p>What it is about, in a few more words.</p>%s</body>" % story, "<div><a href='/1'>One</a> | <a href='/2'>Two</a></div>"
    pages = [(i, "http://a.example", whole) for i in range(3)] + [(10 + i, "http://b.example", f"<body>{links}{story}</body>") for i in range(3)]
    pages += [(20, "http://b.example", whole)]  # its host's other pages have the article in the inner container
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    body = " ".join(["A long story."] * 20)
    assert {got[i] for i in (0, 1, 2, 20)} == {"Title What it is about, in a few more words. " + body}
    assert {got[i] for i in (10, 11, 12)} == {body}


def test_only_the_hidden_attribute_hides():
    page = """<article><div style="overflow:hidden">One</div><p>Two <a title='a hidden lake' href=/hidden-lake>three</a></p>
        <p hidden>no</p><p class="x"hidden>no</p><p aria-hidden="true">no</p><p data-class="menu">four</p></article>"""
    assert html_text.article_text(page, None) == "One Two three four"


def test_a_marking_word_on_a_wrapper_keeps_the_article():
    story = "<p>A story of some length that goes on.</p>" * 5
    for wrapper in ("class='site-content has-sidebar'", "class='container header-fixed'", "id='social-science-101'"):
        page = f"<body><div {wrapper}><div class='post-header'><h1>Title</h1></div>{story}<div class='sidebar'>Archive</div></div><div class='menu'>Home</div></body>"
        assert html_text.article_text(page, None) == "Title " + " ".join(["A story of some length that goes on."] * 5)


def test_odd_pages_take_little_time():
    begin = time.monotonic()
    for page in ("<div>" * 100_000 + "deep", "<a " * 100_000 + "deep", "<div class='x" * 50_000 + "deep", "<b>" * 50_000 + "</i>" * 50_000 + "deep",
                 "<!" * 100_000, "<p><span>" * 50_000 + "deep", "<div>" * 50_000 + "</p>" * 50_000 + "deep"):
        assert html_text.article_text(page, None).endswith("deep") or page.startswith("<!")
    assert time.monotonic() - begin < 20


def test_operators_take_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for out in (near_copies.near_copy_groups(none), near_copies.keep_one_per_group(none), decontaminate.contained_items(none, benchmark),
                decontaminate.drop_contaminated(none, benchmark), language_model.held_out_scores(none),
                language_id.held_out_languages(none.withColumn("lang", F.lit("a"))), mixing.mix_sources(none), boilerplate.drop_boilerplate(none),
                fingerprints.compare_with_next(none), html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
                quality.grades(none, quality.fit(none, none.withColumn("grade", F.lit(1))))):
        assert out.count() == 0


def test_pipeline_stages_keep_clean_documents(spark, sf01):
    import corpus_pipeline
    before = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    docs = before
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == before.columns
    toxic = docs.join(labels.where("toxic = 1"), "doc_id").count()
    clean = labels.where("toxic = 0 and quality = 1").join(before, "doc_id")
    assert toxic <= 0.1 * labels.where("toxic = 1").count()
    assert docs.join(clean.select("doc_id"), "doc_id").count() >= 0.85 * clean.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert mixed.select("doc_id").distinct().count() == docs.count()


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 300)
    # made-up texts: two runs of 100 words that move on by two words a document, so only close neighbours are near copies
    rows = [(100 * k + i, " ".join(f"{name}{w}" for w in range(2 * i, 2 * i + 100))) for k, name in enumerate("ab") for i in range(40)]
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(i, i // 100 * 100) for i, _ in rows]
