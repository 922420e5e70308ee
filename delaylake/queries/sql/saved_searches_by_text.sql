-- uses: current_notices, text_vectors
WITH pairs AS (
    SELECT search_id, doc_id, list_cosine_similarity(q.direction, d.direction) AS similarity
    FROM saved_searches JOIN text_vectors q ON query_text = q.body,
         current_notices JOIN text_vectors d ON doc_text = d.body
)
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY round(similarity, 6) DESC, doc_id) AS INTEGER)
           AS hit_rank,
       doc_id, similarity
FROM pairs
WHERE round(similarity, 6) > 0
QUALIFY hit_rank <= 10
