"""Exact similarity search over port notices, for a single free-text query or a batch of saved searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylake.functions.text import hashed_word_vector, tokenize_words
from delaylake.functions.vectors import round_similarity, cosine_similarity_to
from delaylake.operators.embeddings import Embedder, select_packed_vectors
from delaylake.operators.joins import lookup_join
from delaylake.operators.similarity import (
    TILE_ROWS,
    top_k_selector,
    build_exact_matcher,
    rank_hits,
)
from delaylake.storage.scratch import materialize

DEFAULT_TOP_K = 10
_HIT_COLUMNS = ("search_id", "hit_rank", "doc_id", "similarity")


def similarity_to_query(
    spark: SparkSession, query_text: str, embed: Embedder = hashed_word_vector
) -> Column:
    """Return the cosine similarity between ``embedding_vector`` and the query, which is embedded once."""
    query_embedding = spark.range(1, numPartitions=1).select(embed(F.lit(query_text)))
    return cosine_similarity_to(F.col("embedding_vector"), query_embedding.first()[0])


def semantic_search(
    embeddings: DataFrame,
    enriched_notices: DataFrame,
    query_text: str,
    k: int = DEFAULT_TOP_K,
    embed: Embedder = hashed_word_vector,
) -> DataFrame:
    """Return the ``k`` notices most similar to ``query_text``, best first, with summary and category.

    Vectors without an enriched notice are excluded, and notices with a null vector sort last.
    The top ``k`` results can only come from the top ``k`` vectors, so those are selected first,
    which avoids a join explosion on a heavily duplicated ``doc_id``.
    """
    similarity = similarity_to_query(embeddings.sparkSession, query_text, embed)
    sort_order = [
        round_similarity(F.col("similarity")).desc_nulls_last(),
        *(F.asc_nulls_last(name) for name in ("doc_id", "port_code", "issued_at")),
    ]
    top_matches = (
        embeddings.select(
            "doc_id", "port_code", "issued_at", similarity.alias("similarity")
        )
        # The optimizer would push a semi-join below the scoring projection, shuffling the vectors.
        .transform(
            lookup_join, enriched_notices.select("doc_id").distinct(), "doc_id", "inner"
        )
        .orderBy(*sort_order)
        .limit(k)
    )
    return (
        top_matches.join(
            enriched_notices.select("doc_id", "notice_summary", "delay_category"),
            "doc_id",
        )
        .select(
            "doc_id",
            "port_code",
            "issued_at",
            "notice_summary",
            "delay_category",
            "similarity",
        )
        .orderBy(*sort_order, F.asc_nulls_last("delay_category"), "notice_summary")
        .limit(k)
    )


def embed_searches(
    searches: DataFrame, embed: Embedder = hashed_word_vector
) -> DataFrame:
    """Embed each saved search as a packed ``vector``, dropping searches without a valid embedding."""
    return select_packed_vectors(searches, embed(F.col("query_text")), "search_id")


def find_nearest_documents(
    searches: DataFrame,
    corpus: DataFrame,
    k: int = DEFAULT_TOP_K,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the exact ``k`` nearest documents for each search, in one pass over the corpus.

    The corpus may contain duplicate documents. Deduplication runs on the hits, a much smaller dataset.
    """
    matcher = build_exact_matcher(searches, top_k_selector(k, "doc_id"), tile_rows)
    hits = matcher(corpus).dropDuplicates(["search_id", "doc_id"])
    return rank_hits(hits, "search_id", "doc_id", k).select(*_HIT_COLUMNS)


def search_by_text(
    searches: DataFrame,
    notices: DataFrame,
    k: int = DEFAULT_TOP_K,
    embed: Embedder = hashed_word_vector,
) -> DataFrame:
    """Return up to ``k`` current ``notices`` per search, keeping only hits with positive embedding similarity."""
    corpus = select_packed_vectors(notices, embed(F.col("doc_text")), "doc_id")
    hits = find_nearest_documents(embed_searches(searches, embed), corpus, k)
    return hits.filter(round_similarity(F.col("similarity")) > 0)


def search_by_tfidf(
    searches: DataFrame, notices: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return up to ``k`` current ``notices`` per search, ranked by TF-IDF cosine similarity.

    Searches are joined to notices by word, so only pairs that share a word are scored.
    """
    idf = F.log((notices.count() + 1) / (F.count("*") + 1))
    idf_by_word = materialize(
        notices.select(
            F.explode(F.array_distinct(tokenize_words(F.col("doc_text")))).alias("word")
        )
        .groupBy("word")
        .agg(idf.alias("rarity"))
        .filter(F.col("rarity") > 0)
    )

    def compute_tfidf_weights(
        df: DataFrame, id_col: str, text_col: str, weight_col: str
    ) -> DataFrame:
        tokens = df.select(
            id_col, F.explode(tokenize_words(F.col(text_col))).alias("word")
        )
        term_counts = lookup_join(
            tokens.groupBy(id_col, "word").count(), idf_by_word, "word", "inner"
        )
        weight = F.col("count") * F.col("rarity")
        # Each window partition contains only the distinct words of one text.
        l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))
        return term_counts.select(id_col, "word", (weight / l2_norm).alias(weight_col))

    query_weights = materialize(
        compute_tfidf_weights(searches, "search_id", "query_text", "query_weight")
    )
    hits = (
        lookup_join(
            compute_tfidf_weights(notices, "doc_id", "doc_text", "doc_weight"),
            query_weights,
            "word",
            "inner",
        )
        .groupBy("doc_id", "search_id")
        .agg(F.sum(F.col("doc_weight") * F.col("query_weight")).alias("similarity"))
    )
    return rank_hits(hits, "search_id", "doc_id", k).select(*_HIT_COLUMNS)
