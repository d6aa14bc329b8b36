"""Corpus jobs over the landed tables, one function per job taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (boilerplate, clusters, decontaminate, fingerprints, html_text, language_id, language_model, mixing,
                        near_copies, phrases, quality, toxicity, warc)
from quarry.session import fresh_dir
from quarry.sources.files import list_files
from quarry.sources.tables import read_table


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of each document: linked at 0.8 or more of shared five-word shingles."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles they hold."""
    return decontaminate.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each text under a model learned from nine tenths of the documents."""
    return language_model.held_out_scores(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each text, learned from three quarters of the documents."""
    return language_id.held_out_languages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of a corpus mixed from its sources at tempered weights, one row per use of a document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix_epoch", "mix_block", "mix_order")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, with repeated payloads stored once."""
    folder = fresh_dir(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    files = [row.path for row in list_files(spark, folder).select("path").toLocalIterator()]
    page = lambda urn: F.substring_index(urn, ":", -1).try_cast("long")
    return warc.read_archive(spark, files).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"), "target_uri")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of each document, and the probability that it is of the best grade."""
    docs = read_table(spark, data_dir, "documents")
    return quality.grades(docs, quality.fit(docs, quality.grades_of(read_table(spark, data_dir, "labels"))))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each text, and its likeness to an edited copy and to the next document."""
    found = fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of its pages."""
    return boilerplate.drop_boilerplate(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each text is toxic, learned from four fifths of the labels, and its toxic passages."""
    found = toxicity.held_out_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding, with its distance to the centroid."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
