"""Basket mining against a brute-force enumeration of item sets."""

from __future__ import annotations

from itertools import combinations

import pytest

from quarry.operators.baskets import association_rules, frequent_itemsets, recommendations
from quarry.plans import carts
from tests.oracle import assert_same

# Made-up carts: products 5 and 6 mostly together, 7 often beside them, 8 and 9 rare.
SMALL_CARTS = {1: [5, 6], 2: [5, 6, 7], 3: [5, 6, 7, 8], 4: [7], 5: [6, 5], 6: [5, 7], 7: [9], 8: [5, 6, 9], 9: [6]}


def brute_force(baskets: dict, min_support: float, min_confidence: float):
    n = len(baskets)
    counts: dict[tuple, int] = {}
    for items in baskets.values():
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    frequent = {s: c for s, c in counts.items() if c >= min_support * n}
    rules = {}
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / frequent[x]
            if conf >= min_confidence:
                rules[(x, (y,))] = (conf, conf / (frequent[(y,)] / n), c / n)
    recs = {}
    for key, items in baskets.items():
        held = set(items)
        recs[key] = sorted({y[0] for (x, y) in rules if set(x) <= held} - held)
    return frequent, rules, recs


def _mine(spark, baskets: dict, min_support: float, min_confidence: float, as_text=str):
    df = spark.createDataFrame([(k, sorted(as_text(i) for i in set(v))) for k, v in baskets.items()],
                               "cart_id bigint, products array<string>")
    found = frequent_itemsets(df, "products", min_support)
    mined = association_rules(found, len(baskets), min_confidence)
    sets = {tuple(r["items"]): r["freq"] for r in found.collect()}
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"], r["support"])
             for r in mined.collect()}
    recs = {r["cart_id"]: list(r["prediction"]) for r in recommendations(mined, df, "cart_id", "products").collect()}
    return sets, rules, recs


def test_small_carts(spark):
    sets, rules, recs = _mine(spark, SMALL_CARTS, 0.5, 0.5)
    assert sets == {("5",): 6, ("6",): 6, ("5", "6"): 5}
    for rule in ((("5",), ("6",)), (("6",), ("5",))):  # confidence, lift and support
        assert rules[rule] == pytest.approx((5 / 6, 5 / 4, 5 / 9))
    assert recs[6] == ["6"] and recs[9] == ["5"] and recs[1] == [] and recs[7] == []


def test_empty_baskets_and_none_at_all(spark):
    sets, rules, recs = _mine(spark, {1: [], 2: [5], 3: []}, 0.3, 0.1)
    assert (sets, rules, recs) == ({("5",): 1}, {}, {1: [], 2: [], 3: []})
    assert frequent_itemsets(spark.createDataFrame([], "products array<string>"), "products", 0.5).count() == 0


@pytest.mark.parametrize("support,confidence", [(0.5, 0.5), (0.05, 0.3)])
def test_against_brute_force(spark, data_dir, support, confidence):
    baskets = {r["cart_id"]: list(r["products"]) for r in carts.cart_baskets(spark, data_dir).collect()}
    want_sets, want_rules, want_recs = brute_force(baskets, support, confidence)
    sets, rules, recs = _mine(spark, baskets, support, confidence)
    assert sets == want_sets
    assert set(rules) == set(want_rules)
    for k, v in rules.items():
        assert v == pytest.approx(want_rules[k])
    assert recs == want_recs


def test_baskets_match_duckdb(spark, data_dir):
    assert_same(carts.cart_baskets(spark, data_dir), data_dir, carts.CART_BASKETS_SQL)
    assert_same(carts.basket_items_explode(spark, data_dir), data_dir, carts.BASKET_ITEMS_EXPLODE_SQL)


def test_product_names_match_duckdb(spark, data_dir):
    assert_same(carts.product_name_clean(spark, data_dir), data_dir, carts.PRODUCT_NAME_CLEAN_SQL)


def test_text_tidying_like_python(spark):
    from quarry.functions import tidy_text
    samples = ["  spring", " Dewdrop  Sparkling Water 500ml\t", "   ", "a", "ÉCLAIR  au Café "]
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "s string")
    got = [r[0] for r in df.select(tidy_text("s", "  ", " ")).collect()]
    assert got == [s.replace("  ", " ").strip().capitalize() for s in samples] + [None]


def test_registered_jobs_use_defaults(spark, sf01):
    assert carts.frequent_product_sets(spark, sf01).count() >= 1
    recs = carts.basket_recommendations(spark, sf01)
    assert recs.count() == carts.cart_baskets(spark, sf01).count()
    assert recs.filter("prediction is null").count() == 0


@pytest.mark.parametrize("support,confidence", [(0.5, 0.5), (0.04, 0.3)])
def test_mining_matches_duckdb(spark, data_dir, support, confidence):
    sql = carts.basket_mining_sql(support, confidence)
    assert_same(carts.frequent_product_sets(spark, data_dir, support), data_dir, sql["frequent_product_sets"])
    assert_same(carts.product_association_rules(spark, data_dir, support, confidence), data_dir,
                sql["product_association_rules"])
    assert_same(carts.basket_recommendations(spark, data_dir, support, confidence), data_dir,
                sql["basket_recommendations"])
