"""Evaluate search methods, treating a hit as relevant if its reviewed category matches the search category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.enrichment import Enricher
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.joins import lookup_join, filter_by_batch_keys


def categorize_searches(searches: DataFrame, enrich: Enricher) -> DataFrame:
    """Classify each saved search into a ``search_category``, dropping those with no delay category."""
    enriched_searches = enrich(
        searches.select("search_id", F.col("query_text").alias("doc_text"))
    )
    categories = enriched_searches.select(
        "search_id", F.col("delay_category").alias("search_category")
    )
    return categories.filter(all_not_null("search_category"))


def evaluate_hits(
    categories: DataFrame, hits_by_method: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Count total, judged and relevant hits per search and method. A relevant hit is labeled with the search category.

    ``judged_precision`` and ``reciprocal_rank`` ignore unlabeled hits, and are null if no hit has
    a label.
    """
    hits = union_all(
        df.withColumn("method", F.lit(method)) for method, df in hits_by_method.items()
    )
    hits_with_labels = lookup_join(
        hits, filter_by_batch_keys(labels, hits, "doc_id"), "doc_id"
    )
    is_relevant = (F.col("reviewed_category") == F.col("search_category")).alias(
        "is_relevant"
    )
    ranked_judgments = F.sort_array(
        F.collect_list(
            F.when(is_relevant.isNotNull(), F.struct("hit_rank", is_relevant))
        )
    )
    first_relevant_rank = F.array_position(ranked_judgments["is_relevant"], True)
    return (
        categories.withColumn("method", F.explode(F.lit(list(hits_by_method))))
        .join(hits_with_labels, ["search_id", "method"], "left")
        .groupBy("search_id", "method", "search_category")
        .agg(
            F.count("doc_id").cast("int").alias("hits"),
            F.count(is_relevant).cast("int").alias("judged_hits"),
            F.count_if(is_relevant).cast("int").alias("relevant_hits"),
            F.avg(is_relevant.cast("int")).alias("judged_precision"),
            F.when(
                F.count(is_relevant) > 0,
                F.zeroifnull(F.try_divide(F.lit(1), first_relevant_rank)),
            ).alias("reciprocal_rank"),
        )
    )


def average_metrics_by_method(metrics: DataFrame) -> DataFrame:
    """Average each method's ``judged_precision`` and ``reciprocal_rank`` across searches, ignoring nulls."""
    return metrics.groupBy("method").agg(
        *(F.avg(name).alias(name) for name in ("judged_precision", "reciprocal_rank"))
    )
