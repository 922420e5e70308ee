SELECT * FROM port_notices
WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doc_id
    ORDER BY loaded_at DESC, doc_text DESC NULLS LAST, port_code DESC NULLS LAST, issued_at DESC NULLS LAST
) = 1
