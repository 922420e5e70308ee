-- uses: current_notices, text_vectors
SELECT n.doc_id, n.port_code, n.issued_at, floats AS embedding_vector,
       CASE WHEN earlier.doc_id IS NULL THEN 'inserted'
            WHEN earlier.doc_text IS DISTINCT FROM n.doc_text THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM current_notices n
LEFT JOIN text_vectors ON n.doc_text = body
LEFT JOIN (
    SELECT * FROM port_notices
    WHERE loaded_at < TIMESTAMP '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC, doc_text DESC NULLS LAST) = 1
) earlier ON n.doc_id = earlier.doc_id
