"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  The first
three remove documents, the fourth orders them and the last one packs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firnline.llm.cleaning import in_mixed_order, with_known_language, without_near_duplicates
from firnline.llm.exact_dedup import without_duplicates
from firnline.llm.packing import pack_in_order
from firnline.llm.tables import in_stored_order, read_table, stored


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labels know."""
    return with_known_language(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return without_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources in their target proportions."""
    return in_mixed_order(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences that follow the stored order."""
    return pack_in_order(in_stored_order(docs, "doc_id", "text"), "place")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
