-- uses: categorised_notices
SELECT DISTINCT voyage_id, doc_id, port_code, delay_category
FROM categorised_notices JOIN vessel_schedules ON port_code = destination_port
WHERE voyage_id IS NOT NULL AND doc_id IS NOT NULL AND delay_category IS NOT NULL
  AND estimated_arrival BETWEEN issued_at AND issued_at + INTERVAL 72 HOUR
