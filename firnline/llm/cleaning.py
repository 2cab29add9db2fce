"""Filters for a corpus pipeline: documents in, the documents that stay out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.jaccard_join import near_duplicates
from firnline.llm.language_id import UNDETERMINED, fit_language_model, predicted_language
from firnline.llm.source_mix import mix_sources
from firnline.llm.tables import free_name, stored


def with_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Rows whose language the classifier, fitted on their own labels, can tell.

    Rows without text or without a letter go, and those where the best language
    has a probability under ``least``.  Without any label all rows stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = free_name(docs, "prediction")
    return docs.withColumn(found, predicted_language(model)).filter(
        f"{found}.lang_pred <> '{UNDETERMINED}' and {found}.score >= {least}").drop(found)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id.

    Rows that share a doc_id stay or go together; those without one stay.
    """
    groups = near_duplicates(docs)
    kept = stored(groups.filter("component_id = doc_id or doc_id is null")
                  .selectExpr("doc_id as kept_id").distinct(), "distinct_documents")
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All rows, in the order in which the mixture of sources takes them."""
    packed = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document"))
    return mix_sources(packed).orderBy("slot", "doc_id").select("document.*")
