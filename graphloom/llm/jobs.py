"""Named jobs over the tables of a data folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.language_id import identify_languages, learn_models
from graphloom.llm.license_scan import scan_licenses
from graphloom.llm.quality_rules import apply_quality_rules
from graphloom.llm.repeated_text import remove_repeats
from graphloom.llm.sequence_packing import pack_sequences
from graphloom.llm.shingle_join import similar_groups
from graphloom.llm.source_divergence import compare_sources
from graphloom.llm.source_mix import mix_sources
from graphloom.llm.text_quality import classify_quality
from graphloom.llm.vector_dedup import link_vectors
from graphloom.llm.vector_search import search_top_k
from graphloom.llm.web_archive import archive_pages
from graphloom.sources.tables import read_table


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur twice."""
    return remove_repeats(read_table(spark, data_dir, "documents"), with_text=False).drop("spans")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"))


def archive_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC files and read back through their index."""
    return archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def link_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of 0.98 or more."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that the sources weigh 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them.

    ``held_out`` marks the last third, on which the accuracy can be measured.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    models = learn_models(docs.where("not held_out").select(F.col("doc_id").alias("key"), "text", "lang"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                   "nats", "rejected")


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_top_k(vectors, vectors.where("vec_id % 100 = 0"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document reads like those labelled as good."""
    trusted = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where("quality = 1")
    return classify_quality(read_table(spark, data_dir, "documents"), trusted)


def compare_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source differ from those of the others in its language."""
    return compare_sources(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))


def apply_document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, token measures and a verdict for each document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
