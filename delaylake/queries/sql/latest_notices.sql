-- uses: categorised_notices
SELECT * FROM categorised_notices
QUALIFY row_number() OVER (
    PARTITION BY port_code
    ORDER BY issued_at DESC NULLS LAST, loaded_at DESC, doc_id DESC NULLS LAST, doc_text DESC NULLS LAST
) = 1
