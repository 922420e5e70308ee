-- uses: text_vectors
SELECT search_id, doc_id, port_code, issued_at,
       list_cosine_similarity(q.direction, d.direction) AS similarity
FROM saved_searches JOIN text_vectors q ON query_text = q.body,
     port_notices JOIN text_vectors d ON doc_text = d.body
WHERE round(similarity, 6) >= 0.4
