"""Line dedup: drop lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir

BROADCAST_LINES = 1_000_000  # 8 bytes each; more are joined by shuffle


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(docs: DataFrame, site: str = "source", ratio: float = 0.01, least_pages: int = 4) -> DataFrame:
    """The lines (as hashes) that stand on more than ``ratio`` of a site's pages: ``site``, ``line``.

    A few pages may share a line by chance, so it must stand on ``least_pages`` pages as well, or on most pages of a smaller
    site. Pages with the same lines are copies and count as one, and a page counts once for a line however often it repeats
    it. A site has at most (lines per page) / ``ratio`` such lines. NULL is a site of its own; blank lines and NULL texts
    never count.
    """
    site_key = F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site")
    blank = F.xxhash64(F.lit(""))
    texts = (docs.where("text is not null").select(site_key, _line_hashes(F.col("text")).alias("lines"))
             .withColumn("page", F.xxhash64("lines")).withColumn("lines", F.array_distinct("lines")).dropDuplicates(["site", "page"]))
    pages = texts.groupBy("site").agg(F.count("*").alias("pages"))
    lines = (texts.select("site", F.explode("lines").alias("line")).where(F.col("line") != blank)
             .groupBy("site", "line").agg(F.count("*").alias("holding")).where("holding > 1"))
    enough = F.least(F.lit(least_pages), F.floor(F.col("pages") / 2) + 1)
    return (lines.join(pages, "site").where((F.col("holding") > F.col("pages") * ratio) & (F.col("holding") >= enough))
            .select("site", "line"))


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = 0.01, least_pages: int = 4) -> DataFrame:
    """All documents with their boilerplate lines taken out of ``text``; every column and row stays.

    A text that would lose more than half of itself stays whole: its lines are repeated because others copy or quote
    it. Only a text that is nothing but one boilerplate line becomes empty. A NULL text stays NULL. Lines are compared
    without the spaces around them; those that stay are unchanged.
    """
    shared_dir(docs.sparkSession)
    found = boilerplate_lines(docs, site, ratio, least_pages).checkpoint()
    lines = found.groupBy(F.col("site").alias("_site")).agg(F.collect_list("line").alias("_lines"))
    if found.count() <= BROADCAST_LINES:
        lines = F.broadcast(lines)
    joined = docs.join(lines, F.coalesce(F.col(site).cast("string"), F.lit("")) == F.col("_site"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_lines", F.xxhash64(F.trim(line)))), "\n")
    own = F.array_remove(F.array_distinct(_line_hashes(F.col("text"))), F.xxhash64(F.lit("")))
    text = (F.when(~F.arrays_overlap(own, F.col("_lines")), F.col("text"))
            .when((F.size(own) == 1) | (F.length(kept) * 2 >= F.length("text")), kept).otherwise(F.col("text")).alias("text"))
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])
