"""Queries for port notice enrichment, embedding, search and clustering."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.concurrency import map_concurrently
from delaylake.ml.notice_classifier import get_unanimous_labels
from delaylake.operators import incidents, search, search_quality, vector_index
from delaylake.operators.embeddings import deduplicate_notices, select_packed_vectors
from delaylake.operators.offline_models import (
    TemplateLanguageModel,
    TrigramEmbeddingModel,
)
from delaylake.operators.text_models import EmbeddingModel, LanguageModel
from delaylake.plans import gold, models, silver, text_models
from delaylake.queries.dates import LAST_MONTH
from delaylake.schemas import EMBEDDED_NOTICE, ENRICHED_NOTICE, MODEL_OUTCOME
from delaylake.sources.datasets import (
    Dataset,
    LakeDataset,
    filter_by_load_time,
    open_dataset,
)
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import ScratchSpace, materialize, materialized

log = logging.getLogger(__name__)


def enrich_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched notices table with each notice's delay category, summary and extracted reason."""
    lake = Lake.scratch(spark)
    silver.rebuild_enriched_notices(open_dataset(spark, data_dir), lake)
    return lake.silver.notices.read().drop("loaded_at")


def embed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the notice embeddings using feature hashing."""
    lake = Lake.scratch(spark)
    silver.rebuild_embeddings(open_dataset(spark, data_dir), lake)
    return lake.silver.embeddings.read().select(*EMBEDDED_NOTICE)


def semantic_search(
    spark: SparkSession, data_dir: str, query_text: str = "berth congestion at night"
) -> DataFrame:
    """Return the 10 notices most similar to ``query_text``. Archives are embedded and enriched first."""
    dataset = open_dataset(spark, data_dir)
    if isinstance(dataset, LakeDataset):
        lake = dataset.lake
    else:
        lake = Lake.scratch(spark)
        silver.rebuild_all(dataset, lake, steps=())
    return silver.search_notices(lake, query_text)


def saved_searches_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 notices per saved search, ranked by hashed word vector similarity."""
    dataset = open_dataset(spark, data_dir)
    return search.search_by_text(
        dataset.table("saved_searches"), deduplicate_notices(dataset.notices())
    )


def saved_searches_rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 notices per saved search, ranked with TF-IDF weighting."""
    dataset = open_dataset(spark, data_dir)
    return search.search_by_tfidf(
        dataset.table("saved_searches"), deduplicate_notices(dataset.notices())
    )


def saved_searches_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest notices per saved search, using external model embeddings."""
    dataset = open_dataset(spark, data_dir)
    return search.find_nearest_documents(
        _get_search_vectors(dataset), gold.get_searchable_vectors(dataset)
    )


def search_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the relevance of the three exact search methods against human-labelled delay categories."""
    dataset = open_dataset(spark, data_dir)
    methods = {
        "text": saved_searches_by_text,
        "rare_words": saved_searches_rare_words,
        "vector": saved_searches_by_vector,
    }
    categories = search_quality.categorize_searches(
        dataset.table("saved_searches"), dataset.cue_term_enricher()
    )
    labels = get_unanimous_labels(dataset.table("notice_labels"))
    with ScratchSpace() as scratch:
        hits = map_concurrently(
            spark,
            lambda method: scratch.store(method(spark, data_dir)),
            methods.values(),
        )
        report = materialize(
            search_quality.evaluate_hits(
                categories, dict(zip(methods, hits, strict=True)), labels
            )
        )
    for method_metrics in search_quality.average_metrics_by_method(report).collect():
        log.info(
            "search by %s: mean judged precision %s, mean reciprocal rank %s",
            *method_metrics,
        )
    return report


def vector_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index and return the 10 approximate nearest notices per saved search."""
    dataset = open_dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    gold.publish_vector_index(dataset, lake)
    with materialized(_get_search_vectors(dataset)) as search_vectors:
        return gold.search_vector_index(lake, search_vectors)


def related_notices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notice's five approximate nearest neighbours, excluding itself, for use as precedents."""
    return vector_index.find_related_documents(
        open_dataset(spark, data_dir).notice_vectors()
    )


def port_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each notice to an incident group."""
    dataset = open_dataset(spark, data_dir)
    return incidents.group_incidents(
        deduplicate_notices(dataset.notices()), dataset.notice_vectors()
    )


def notice_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster notices into 12 topics and return each notice's cluster and distance to its centroid."""
    return models.discover_topics(
        open_dataset(spark, data_dir).notice_vectors(), Lake.scratch(spark)
    )


def new_notice_topics(
    spark: SparkSession, data_dir: str, new_from: datetime = LAST_MONTH
) -> DataFrame:
    """Assign new notices to the nearest topic fitted on earlier data. A large distance indicates novelty."""
    dataset = open_dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    first_load_times = (
        dataset.notices().groupBy("doc_id").agg(F.min("loaded_at").alias("loaded_at"))
    )
    vectors = materialize(dataset.notice_vectors().join(first_load_times, "doc_id"))
    models.discover_topics(filter_by_load_time(vectors, before=new_from), lake)
    return models.place_in_topics(filter_by_load_time(vectors, start=new_from), lake)


def enrich_with_language_model(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Return each notice with a language model's category, summary and reason, or the error on failure."""
    dataset = open_dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    enriched_df = text_models.enrich_with_model(
        dataset, lake, model or TemplateLanguageModel()
    )
    return enriched_df.select(*ENRICHED_NOTICE, *MODEL_OUTCOME)


def embed_with_language_model(
    spark: SparkSession, data_dir: str, model: EmbeddingModel | None = None
) -> DataFrame:
    """Embed all notices and saved searches, tagging each vector with the model version."""
    lake = Lake.scratch(spark)
    text_models.embed_with_model(
        open_dataset(spark, data_dir), lake, model or TrigramEmbeddingModel()
    )
    return lake.silver.model_vectors.read()


def saved_searches_by_model(
    spark: SparkSession, data_dir: str, model: EmbeddingModel | None = None
) -> DataFrame:
    """Return the 10 nearest notices per saved search, embedding both with the same model."""
    lake = Lake.scratch(spark)
    model = model or TrigramEmbeddingModel()
    text_models.embed_with_model(open_dataset(spark, data_dir), lake, model)
    return text_models.search_model_vectors(lake, model.version)


def _get_search_vectors(dataset: Dataset) -> DataFrame:
    return select_packed_vectors(
        dataset.table("saved_searches"), F.col("model_vector"), "search_id"
    )
