"""Market-basket mining with DataFrame operations: frequent item sets, rules and recommendations.

Sets are counted level by level, and every count is summed inside the tasks before it is shuffled, so an item that most
baskets hold weighs no more than a rare one. No basket, set or rule passes through the driver.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_small
from quarry.session import shared_dir


def build_baskets(lines: DataFrame, catalog: DataFrame, basket_col: str, item_id_col: str,
                  item_name_col: str, out_col: str = "products") -> DataFrame:
    """One basket per key: the distinct item names on its lines, sorted by code point.

    Lines whose item is NULL, unknown to the catalog, or unnamed contribute nothing, so a key
    without any named item has no basket. The catalog join relies on Spark's size check to
    broadcast a small catalog; the set is built per key with partial aggregation.
    """
    named = catalog.filter(F.col(item_name_col).isNotNull()).select(item_id_col, item_name_col)
    joined = lines.select(basket_col, item_id_col).join(named, item_id_col)
    return joined.groupBy(basket_col).agg(F.array_sort(F.collect_set(item_name_col)).alias(out_col))


def frequent_itemsets(baskets: DataFrame, items_col: str, min_support: float) -> DataFrame:
    """Item sets (``items``, sorted) that at least ``min_support`` of the baskets hold, with their count ``freq``.

    Each level extends the sets found in a basket by one later item of it. Only extensions of frequent sets by frequent
    items are counted, as no other set can be frequent. Items must be unique within a basket (sets are).
    """
    shared_dir(baskets.sparkSession)
    kind = baskets.schema[items_col].dataType
    grown = baskets.select(F.array().cast(kind).alias("items"), F.array_sort(items_col).alias("rest")).persist(StorageLevel.MEMORY_AND_DISK)
    held, found, single = grown, [], None
    least = max(1, math.ceil(min_support * held.count()))
    while True:
        longer = held.select("items", "rest", F.posexplode("rest").alias("at", "item"))
        if single is not None:
            longer = longer.join(single, "item", "left_semi")
        longer = longer.select(F.array_append("items", F.col("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"))
        level = longer.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least).checkpoint()
        found.append(level)
        if level.isEmpty():
            break
        single = broadcast_small(level.select(F.col("items")[0].alias("item"))) if single is None else single
        held = longer.join(broadcast_small(level.select("items")), "items", "left_semi")
    grown.unpersist()
    out = found[0]
    for level in found[1:]:
        out = out.union(level)
    return out


def association_rules(itemsets: DataFrame, baskets: int, min_confidence: float) -> DataFrame:
    """Rules "baskets with ``antecedent`` also hold ``consequent``" (one item) that reach ``min_confidence``.

    ``itemsets`` must hold all frequent sets, as every part of a frequent set is one; ``baskets`` is the number of baskets.
    """
    whole = itemsets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item"))
    split = whole.select(F.array_remove("items", F.col("item")).alias("antecedent"), F.array("item").alias("consequent"), "freq")
    part = lambda name, freq: itemsets.select(F.col("items").alias(name), F.col("freq").alias(freq))
    rules = split.join(part("antecedent", "_left"), "antecedent").join(part("consequent", "_right"), "consequent")
    confidence = F.col("freq") / F.col("_left")
    return rules.where(confidence >= min_confidence).select(
        "antecedent", "consequent", confidence.alias("confidence"),
        (confidence / (F.col("_right") / F.lit(baskets))).alias("lift"), (F.col("freq") / F.lit(baskets)).alias("support"))


def recommendations(rules: DataFrame, baskets: DataFrame, key: str, items_col: str) -> DataFrame:
    """Per basket, the consequents of every rule whose antecedent it holds, minus what it holds.

    Rules are looked up by the first item of their antecedent, then checked against the whole basket. ``key`` is unique.
    """
    by_item = rules.select(F.col("antecedent")[0].alias("_item"), "antecedent", F.col("consequent")[0].alias("_new"))
    items = baskets.select(key, items_col, F.explode_outer(items_col).alias("_item"))
    applies = (F.size(F.array_except("antecedent", items_col)) == 0) & ~F.array_contains(items_col, F.col("_new"))
    hits = F.array_sort(F.collect_set(F.when(applies, F.col("_new"))))
    return (items.join(by_item, "_item", "left").groupBy(key)
            .agg(F.first(items_col).alias(items_col), hits.alias("prediction")))
