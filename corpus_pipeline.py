"""From raw documents to a training mix, in stages that are each written and read again.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before kept. Documents with
NULL in any column pass through as each operator defines it; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.boilerplate import drop_boilerplate
from quarry.llm.decontaminate import drop_contaminated
from quarry.llm.mixing import mix_sources
from quarry.llm.near_copies import keep_one_per_group
from quarry.llm.quality import fit, grades_of, keep_good
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic and poor documents, as graded by a model of the labelled ones."""
    return keep_good(docs, fit(docs, grades_of(read_table(spark, data_dir, "labels"))))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many of its pages."""
    return drop_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights and give every use of a document its place in a block."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
