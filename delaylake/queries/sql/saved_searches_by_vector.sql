-- uses: usable_notice_vectors
WITH searches AS MATERIALIZED (
    SELECT search_id, CAST(model_vector AS DOUBLE[]) AS wanted
    FROM saved_searches
    WHERE len(model_vector) = 768 AND len([x FOR x IN model_vector IF isfinite(x)]) = 768
      AND len([x FOR x IN model_vector IF x <> 0]) > 0
), pairs AS (
    SELECT search_id, doc_id, list_cosine_similarity(wanted, direction) AS similarity
    FROM searches, usable_notice_vectors
    WHERE doc_id IN (SELECT doc_id FROM port_notices)
)
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY round(similarity, 6) DESC, doc_id) AS INTEGER)
           AS hit_rank,
       doc_id, similarity
FROM pairs
QUALIFY hit_rank <= 10
