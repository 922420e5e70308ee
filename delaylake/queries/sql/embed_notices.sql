-- uses: text_vectors
SELECT doc_id, port_code, issued_at, floats AS embedding_vector
FROM port_notices LEFT JOIN text_vectors ON doc_text = body
