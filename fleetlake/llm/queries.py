"""Each operator applied to the whole table it is meant for, with its usual parameters.

Every function takes a session and the folder of the tables, one Parquet dataset
each: ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    carry, decontamination, main_text, mixing, near_duplicates, packing, personal_data, quality, repeated_text, vector_search,
    web_archives,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """Path of the tokenizer's vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from each document because a 400-byte string occurs more than once."""
    return repeated_text.repeat_report(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    return vector_search.nearest(table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(table(spark, root, "pages"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.packed(table(spark, root, "documents"), vocabulary(), ids=False)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives written from all pages say about each page."""
    return web_archives.archive_round_trip(table(spark, root, "pages"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and abuse scores of every document, and whether it is kept."""
    return quality.classified(table(spark, root, "documents"), table(spark, root, "labels")).select("doc_id", "quality", "abuse", "kept")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix of all documents takes from each."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.copies(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", taken)
