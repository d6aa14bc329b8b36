"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and ``root``, one row per node
    that is not its own root. Each round hooks nodes to the smallest neighbour, from above and from
    below; the number of rounds grows with the logarithm of a component's size. Only minima are
    aggregated, so no neighbour list is ever gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        hooked = edges.join(lowest, "a")
        edges = (hooked.select("b", "m").union(lowest.select("a", "m")).toDF("a", "b")
                 .where("a <> b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
