"""Tests for exact and approximate search against a brute-force baseline."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from delaylake import schemas
from delaylake.ml.topics import assign_topics
from delaylake.operators import search, vector_index
from delaylake.operators.embeddings import (
    deduplicate_notices,
    embed_notices,
    get_valid_vectors,
)
from delaylake.operators.incidents import group_incidents
from delaylake.plans.gold import get_searchable_vectors
from delaylake.plans.models import discover_topics
from delaylake.queries import notices
from delaylake.sources.datasets import Archive
from delaylake.storage.scratch import materialize
from tests.awkward import write_awkward_archive
from tests.support import (
    assert_same_rows,
    ts,
    create_df,
    collect_sorted_rows,
    get_shuffle_write_bytes,
    run_reference_sql,
    write_archive,
)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return Archive(spark, write_awkward_archive(tmp_path_factory.mktemp("awkward")))


def collect_unit_vectors(df) -> dict:
    def normalize(vector: bytes | list[float]) -> np.ndarray:
        values = (
            np.frombuffer(vector, "<f4").astype(float)
            if isinstance(vector, bytes)
            else np.array(vector)
        )
        return values / np.linalg.norm(values)

    return {key: normalize(vector) for key, vector in collect_sorted_rows(df)}


def recall(hits_df, queries: dict, corpus: dict, k: int) -> float:
    """Validate ranks and similarities, then return recall@k relative to exact search."""
    hits_by_query = defaultdict(list)
    for query_id, doc_id, rank, similarity in collect_sorted_rows(hits_df):
        assert query_id != doc_id
        assert similarity == pytest.approx(queries[query_id] @ corpus[doc_id], abs=1e-9)
        hits_by_query[query_id].append((-round(similarity, 6), doc_id, rank))
    matched_count = expected_count = 0
    doc_ids = np.array(list(corpus), object)
    matrix = np.array(list(corpus.values()))
    for query_id, vector in queries.items():
        assert [rank for *_, rank in sorted(hits_by_query[query_id])] == list(
            range(1, min(k, len(hits_by_query[query_id])) + 1)
        )
        assert len({doc_id for _, doc_id, _ in hits_by_query[query_id]}) == len(
            hits_by_query[query_id]
        )
        exact_scores = np.sort((matrix @ vector)[doc_ids != query_id])[::-1][:k]
        matched_count += sum(
            -neg_score >= exact_scores[-1] - 1e-6
            for neg_score, *_ in hits_by_query[query_id]
        )
        expected_count += len(exact_scores)
    return matched_count / expected_count


@pytest.mark.parametrize("query_text", ["'; DROP TABLE x -- a QUEUE and fog", "?!"])
def test_semantic_search_matches_brute_force_ranking(spark, awkward, query_text):
    embeddings_df = materialize(embed_notices(awkward.notices()))
    enriched_df = awkward.enriched_notices()
    query_vector = (
        embed_notices(create_df(spark, {"doc_text": "string"}, [(query_text,)]))
        .first()
        .embedding_vector
    )

    def cosine_similarity(vector):
        norm_product = np.linalg.norm(vector or [0]) * np.linalg.norm(query_vector)
        return (
            round(np.dot(vector, query_vector) / norm_product, 6)
            if norm_product
            else None
        )

    categories = collect_sorted_rows(enriched_df, "doc_id", "delay_category")
    scored_rows = [
        (cosine_similarity(vector), doc_id, port, issued_at, category)
        for doc_id, port, issued_at, vector in collect_sorted_rows(
            embeddings_df, *schemas.EMBEDDED_NOTICE
        )
        for enriched_doc_id, category in categories
        if doc_id is not None and doc_id == enriched_doc_id
    ]
    scored_rows.sort(
        key=lambda row: [
            (value is None, value) for value in (row[0] and -row[0], *row[1:])
        ]
    )
    hits = search.semantic_search(embeddings_df, enriched_df, query_text).collect()
    assert [
        (hit.similarity and round(hit.similarity, 6), *hit[:3], hit.delay_category)
        for hit in hits
    ] == scored_rows[:10]


def test_semantic_search_finds_congestion_in_the_sample(spark, data_root):
    hits = notices.semantic_search(spark, str(data_root / "sf0.01")).collect()
    assert len(hits) == 10
    assert "congestion" in {hit.delay_category for hit in hits}


def test_search_matches_reference_when_queries_are_too_large_to_broadcast(awkward):
    searches_df = get_valid_vectors(awkward.table("saved_searches"), "search_id")
    hits_df = search.find_nearest_documents(
        searches_df, get_searchable_vectors(awkward), tile_rows=4
    )
    assert_same_rows(
        hits_df, run_reference_sql("saved_searches_by_vector", awkward.path)
    )


def test_incident_groups_match_reference_when_skewed_port_is_tiled(awkward):
    vectors_df = get_valid_vectors(awkward.table("notice_vectors"), "doc_id")
    groups_df = group_incidents(
        deduplicate_notices(awkward.notices()), vectors_df, tile_rows=1
    )
    assert_same_rows(groups_df, run_reference_sql("port_incident_groups", awkward.path))


def test_stored_index_meets_recall_target(spark, data_root):
    sample = Archive(spark, str(data_root / "sf0.01"))
    queries = collect_unit_vectors(
        get_valid_vectors(sample.table("saved_searches"), "search_id")
    )
    hits_df = notices.vector_search_indexed(spark, sample.path)
    assert (
        recall(
            hits_df, queries, collect_unit_vectors(get_searchable_vectors(sample)), 10
        )
        >= 0.9
    )


def test_related_notices_meet_recall_target(spark, data_root):
    corpus = collect_unit_vectors(
        run_reference_sql("usable_notice_vectors", data_root / "sf0.01")
    )
    assert (
        recall(
            notices.related_notices_approx(spark, str(data_root / "sf0.01")),
            corpus,
            corpus,
            5,
        )
        >= 0.85
    )


def test_recall_holds_for_unclustered_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1_540, 32)) @ rng.normal(size=(32, 768))).astype(
        np.float32
    )
    documents = [(f"N{i}", vector) for i, vector in enumerate(vectors[40:])]
    archive = Archive(
        spark,
        write_archive(
            tmp_path,
            notice_vectors=documents,
            port_notices=[{"doc_id": doc_id} for doc_id, _ in documents],
            saved_searches=[(i, None, vector) for i, vector in enumerate(vectors[:40])],
        ),
    )
    corpus = collect_unit_vectors(archive.notice_vectors())
    queries = collect_unit_vectors(
        get_valid_vectors(archive.table("saved_searches"), "search_id")
    )
    assert (
        recall(notices.vector_search_indexed(spark, archive.path), queries, corpus, 10)
        >= 0.9
    )
    assert (
        recall(notices.related_notices_approx(spark, archive.path), corpus, corpus, 5)
        >= 0.85
    )


def test_related_notices_have_full_recall_with_many_duplicate_vectors(spark, awkward):
    corpus = collect_unit_vectors(
        run_reference_sql("usable_notice_vectors", awkward.path)
    )
    assert (
        recall(notices.related_notices_approx(spark, awkward.path), corpus, corpus, 5)
        == 1
    )


def test_multilevel_index_keeps_leaves_small_and_recall_high(spark, data_root):
    sample = Archive(spark, str(data_root / "sf0.1"))
    vectors_df = materialize(get_searchable_vectors(sample).distinct())
    searches_df = get_valid_vectors(sample.table("saved_searches"), "search_id")
    index_df = materialize(
        vector_index.build_index(vectors_df, max_branches=8, tile_vectors=200)
    )

    assert collect_sorted_rows(index_df.select("level").distinct()) == [
        (None,),
        (0,),
        (1,),
    ]
    leaf_sizes = [
        size
        for _, size in collect_sorted_rows(
            index_df.filter("level IS NULL").groupBy("cell").count()
        )
    ]
    assert sum(leaf_sizes) == vectors_df.count()
    assert max(leaf_sizes) < sum(leaf_sizes) / 10
    hits_df = vector_index.search_index(
        index_df,
        searches_df,
        "search_id",
        10,
        vector_index.calibrate_search_width(index_df, 10),
    )
    assert (
        recall(
            hits_df,
            collect_unit_vectors(searches_df),
            collect_unit_vectors(vectors_df),
            10,
        )
        >= 0.9
    )


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory):
    """Return 600 unclustered vectors and their two-level index."""
    values = np.random.default_rng(0).normal(size=(600, 768)).astype(np.float32)
    rows = [(f"N{i}", vector) for i, vector in enumerate(values)]
    archive = Archive(
        spark, write_archive(tmp_path_factory.mktemp("scattered"), notice_vectors=rows)
    )
    vectors_df = materialize(archive.notice_vectors())
    return vectors_df, materialize(vector_index.build_index(vectors_df, max_branches=8))


def test_index_search_does_not_shuffle_queries_per_leaf(spark, scattered):
    vectors_df, index_df = scattered
    block_count = index_df.filter("level = 0").count()
    searches_df = vectors_df.withColumnRenamed("doc_id", "search_id")
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    hits_df = vector_index.search_index(
        index_df, searches_df, "search_id", 5, vector_index.SearchWidth(2, 8, 64)
    )
    # Shuffle budget: one copy of the queries per block, one of the documents, and less than one for overhead.
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < (block_count + 2) * 600 * 768 * 4
    )
    assert_same_rows(hits_df, search.find_nearest_documents(searches_df, vectors_df, 5))


def test_index_hits_are_unchanged_with_non_broadcast_tree_and_oversized_leaves(
    scattered, monkeypatch
):
    vectors_df, index_df = scattered
    searches_df = vectors_df.withColumnRenamed("doc_id", "search_id")
    search_width = vector_index.SearchWidth(2, 2, 7)
    hits_df = vector_index.search_index(
        index_df, searches_df, "search_id", 5, search_width
    )

    monkeypatch.setattr(vector_index, "MAX_BROADCAST_CENTRES", 6)
    assert_same_rows(vector_index.build_index(vectors_df, max_branches=8), index_df)
    assert_same_rows(
        vector_index.search_index(
            index_df, searches_df, "search_id", 5, search_width, max_block_rows=20
        ),
        hits_df,
    )


def test_topic_clusters_are_compact_and_assignment_uses_nearest_centroid(
    spark, lake, data_root
):
    sample = Archive(spark, str(data_root / "sf0.01"))
    vectors_df = get_valid_vectors(sample.table("notice_vectors"), "doc_id")
    corpus = collect_unit_vectors(vectors_df)
    doc_ids, clusters, distances = map(
        np.array,
        zip(*collect_sorted_rows(discover_topics(vectors_df, lake)), strict=True),
    )
    assert list(doc_ids) == list(corpus)
    assert set(clusters) <= set(range(12))

    points = np.array(list(corpus.values()))
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0)
        for cluster in sorted(set(clusters))
    }
    centroid_distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()]
    )
    assigned_centroids = np.array([centroids[cluster] for cluster in clusters])
    np.testing.assert_allclose(
        distances, ((points - assigned_centroids) ** 2).sum(axis=1), atol=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-9) >= 0.95
    assert distances.sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()

    assignments = collect_sorted_rows(
        assign_topics(vectors_df, lake.gold.topic_centres.read())
    )
    np.testing.assert_allclose(
        [distance for *_, distance in assignments],
        centroid_distances.min(axis=0),
        atol=1e-9,
    )


@pytest.mark.parametrize("new_from", [ts("2025-03-10"), ts("2025-01-01")])
def test_new_notices_are_assigned_to_existing_topics(spark, awkward, new_from):
    corpus = collect_unit_vectors(
        run_reference_sql("usable_notice_vectors", awkward.path)
    )
    first_loaded_at = dict(
        reversed(collect_sorted_rows(awkward.notices(), "doc_id", "loaded_at"))
    )
    new_doc_ids = {
        doc_id
        for doc_id in corpus
        if doc_id in first_loaded_at and first_loaded_at[doc_id] >= new_from
    }
    training_vectors = [
        corpus[doc_id]
        for doc_id in corpus.keys() & first_loaded_at.keys() - new_doc_ids
    ]

    def get_min_squared_distance(doc_id: str) -> float | None:
        # The archive has fewer distinct vectors than topics, so every training vector is a centroid.
        return min(
            (((corpus[doc_id] - centroid) ** 2).sum() for centroid in training_vectors),
            default=None,
        )

    assignments = collect_sorted_rows(
        notices.new_notice_topics(spark, awkward.path, new_from),
        "doc_id",
        "squared_distance",
    )
    assert dict(assignments) == pytest.approx(
        {doc_id: get_min_squared_distance(doc_id) for doc_id in new_doc_ids}, abs=1e-6
    )
