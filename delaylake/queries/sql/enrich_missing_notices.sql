-- uses: categorised_notices
SELECT doc_id, port_code, issued_at, delay_category, extracted_delay_reason,
       loaded_at >= TIMESTAMP '2025-05-01' AS topped_up
FROM categorised_notices
WHERE doc_id IS NOT NULL
QUALIFY topped_up = (min(loaded_at) OVER (PARTITION BY doc_id) >= TIMESTAMP '2025-05-01')
