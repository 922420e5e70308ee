"""Notice enrichment, embedding and search with user-supplied models."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.embeddings import (
    Embedder,
    StoringEmbedder,
    deduplicate_notices,
    embed_notices,
    select_packed_vectors,
    text_key,
)
from delaylake.operators.enrichment import Enricher
from delaylake.operators.frames import all_not_null, union_all
from delaylake.operators.joins import lookup_join, filter_by_batch_keys
from delaylake.operators.search import (
    DEFAULT_TOP_K,
    find_nearest_documents,
    semantic_search,
    similarity_to_query,
)
from delaylake.operators.text_models import (
    ModelCallPolicy,
    EmbeddingModel,
    LanguageModel,
    build_model_embedder,
    enrich_texts,
)
from delaylake.operators.versions import VersionedCallable
from delaylake.plans.silver import rebuild_enriched_notices, read_compatible_embeddings
from delaylake.schemas import ENRICHMENT, NOTICE_HEADER
from delaylake.sources.datasets import Dataset
from delaylake.storage.lake import Lake
from delaylake.storage.scratch import materialized

NOTICE, SEARCH = "notice", "search"


def build_cached_enricher(
    lake: Lake, model: LanguageModel, policy: ModelCallPolicy = ModelCallPolicy()
) -> Enricher:
    """Build a batch and streaming enricher that calls ``model`` and caches its responses in the lake.

    Each distinct text is sent once, or skipped if a successful response is cached for this model version.
    Notices that fail enrichment get nulls and an ``error``, and are retried on the next call.
    """
    cache_table = lake.silver.model_answers
    version_columns = {"model_version": F.lit(model.version)}

    def enrich(notices: DataFrame) -> DataFrame:
        def read_cache() -> DataFrame:
            return filter_by_batch_keys(
                cache_table.read().filter(F.col("model_version") == model.version),
                keyed_df,
                "text_key",
            )

        keyed_df = notices.withColumn("text_key", text_key())
        for texts, num_tasks in _iter_pending_text_chunks(
            keyed_df, read_cache().filter(~all_not_null("error")), policy
        ):
            cache_table.upsert(
                enrich_texts(texts, model, policy, num_tasks).withColumns(
                    version_columns
                ),
                uuid.uuid4().hex,
            )
        return (
            lookup_join(keyed_df, read_cache(), "text_key")
            .withColumns(version_columns)
            .drop("text_key")
        )

    return VersionedCallable(model.version, enrich)


def build_cached_embedder(
    lake: Lake, model: EmbeddingModel, policy: ModelCallPolicy = ModelCallPolicy()
) -> Embedder:
    """Build a batch and streaming embedder that caches vectors, embedding each text once per model version."""
    cache_table = lake.silver.text_vectors
    embed = build_model_embedder(model, policy)

    def get_or_compute_vectors(keyed_df: DataFrame) -> DataFrame:
        def read_cache() -> DataFrame:
            return filter_by_batch_keys(
                cache_table.read().filter(F.col("model_version") == model.version),
                keyed_df,
                "text_key",
            )

        for texts, num_tasks in _iter_pending_text_chunks(
            keyed_df, read_cache(), policy
        ):
            cache_table.append(
                embed_notices(texts.repartition(num_tasks, "text_key"), embed),
                uuid.uuid4().hex,
            )
        return read_cache().drop("model_version")

    return StoringEmbedder(model.version, embed, get_or_compute_vectors)


def enrich_with_model(
    data: Dataset,
    lake: Lake,
    model: LanguageModel,
    policy: ModelCallPolicy = ModelCallPolicy(),
) -> DataFrame:
    """Rebuild the enriched notices with ``model`` and return them with the model version and any errors."""
    return rebuild_enriched_notices(
        data, lake, build_cached_enricher(lake, model, policy)
    )


def embed_with_model(
    data: Dataset,
    lake: Lake,
    model: EmbeddingModel,
    policy: ModelCallPolicy = ModelCallPolicy(),
) -> None:
    """Overwrite the embeddings of all current notices and saved searches, tagged with the model version.

    Both are published atomically, so readers never see a mix of model versions.
    """

    def with_item_columns(
        item_kind: str, df: DataFrame, id_col: str, text_col: str
    ) -> DataFrame:
        columns = {
            "item_kind": F.lit(item_kind),
            "item_id": F.col(id_col).cast("string"),
            "doc_text": F.col(text_col),
        }
        return df.withColumns(columns)

    notices = with_item_columns(
        NOTICE, deduplicate_notices(data.notices()), "doc_id", "doc_text"
    )
    searches = with_item_columns(
        SEARCH,
        data.table("saved_searches").drop("model_vector"),
        "search_id",
        "query_text",
    )
    with materialized(union_all([notices, searches])) as texts:
        lake.silver.model_vectors.replace(
            embed_notices(texts, build_cached_embedder(lake, model, policy))
        )


def score_notices(lake: Lake, query_text: str, embed: Embedder) -> DataFrame:
    """Return every stored notice with its enrichment or ``error``, embedding model version and query similarity."""
    similarity = similarity_to_query(lake.spark, query_text, embed).alias("similarity")
    # Wrap the join keys in structs for null-safe equality, so rows with a null text or id still match.
    text_join_key = F.struct("text_key").alias("text")
    notice_join_key = F.struct(*NOTICE_HEADER, "text_key", "loaded_at").alias("notice")
    scores = (
        read_compatible_embeddings(lake, embed)
        .select(text_join_key, "model_version", similarity)
        .groupBy("text", "model_version")
        .agg(F.max("similarity").alias("similarity"))
    )
    errors_by_notice = (
        lake.silver.failed_notices.read()
        .withColumn("text_key", text_key())
        .groupBy(notice_join_key)
    )
    return (
        lake.silver.notices.read()
        .withColumn("text_key", text_key())
        .select("*", text_join_key, notice_join_key)
        .transform(
            lookup_join, errors_by_notice.agg(F.max("error").alias("error")), "notice"
        )
        .transform(lookup_join, scores, "text")
        .select(*NOTICE_HEADER, *ENRICHMENT, "error", "model_version", "similarity")
    )


def search_model_vectors(
    lake: Lake, model_version: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` nearest notices for each saved search, using the stored vectors for ``model_version``."""

    def read_packed_vectors(item_kind: str, id_col: str, sql_type: str) -> DataFrame:
        item_id = F.col("item_id").cast(sql_type).alias(id_col)
        return select_packed_vectors(
            _read_model_vectors(lake, model_version, item_kind),
            F.col("embedding_vector"),
            item_id,
        )

    return find_nearest_documents(
        read_packed_vectors(SEARCH, "search_id", "bigint"),
        read_packed_vectors(NOTICE, "doc_id", "string"),
        k,
    )


def search_with_model(
    lake: Lake, model: EmbeddingModel, query_text: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` notices most similar to ``query_text`` among those embedded by this model version."""
    embeddings = _read_model_vectors(lake, model.version, NOTICE).withColumnRenamed(
        "item_id", "doc_id"
    )
    return semantic_search(
        embeddings,
        lake.silver.notices.read(),
        query_text,
        k,
        build_model_embedder(model),
    )


def _iter_pending_text_chunks(
    keyed_df: DataFrame, processed_df: DataFrame, policy: ModelCallPolicy
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``(chunk, num_tasks)`` for the distinct texts not in ``processed_df``, one chunk per write."""
    distinct_texts = (
        keyed_df.filter(all_not_null("text_key"))
        .select("text_key", "doc_text")
        .distinct()
    )
    with materialized(
        distinct_texts.join(processed_df, "text_key", "left_anti").sortWithinPartitions(
            "text_key"
        )
    ) as texts:
        num_texts = texts.count()
        num_chunks = math.ceil(num_texts / policy.texts_per_write)
        for chunk_index in range(num_chunks):
            # Keys are uniformly distributed hashes, so key ranges give balanced chunks and allow data skipping.
            low, high = (
                f"{2**32 * i // num_chunks:08x}" if i < num_chunks else "g"
                for i in (chunk_index, chunk_index + 1)
            )
            yield texts.filter(F.col("text_key").between(low, high)), policy.tasks(
                keyed_df.sparkSession, num_texts / num_chunks
            )


def _read_model_vectors(lake: Lake, model_version: str, item_kind: str) -> DataFrame:
    predicate = (F.col("model_version") == model_version) & (
        F.col("item_kind") == item_kind
    )
    return lake.silver.model_vectors.read().filter(predicate)
