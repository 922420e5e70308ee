-- uses: current_notices, usable_notice_vectors
WITH RECURSIVE located AS (
    SELECT * FROM current_notices JOIN usable_notice_vectors USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM located a JOIN located b
      ON a.port_code = b.port_code
     AND a.issued_at BETWEEN b.issued_at - INTERVAL 48 HOUR AND b.issued_at + INTERVAL 48 HOUR
    WHERE round(list_cosine_similarity(a.direction, b.direction), 6) >= 0.9
), connected(doc_id, member) AS (
    SELECT doc_id, doc_id FROM current_notices
    UNION
    SELECT doc_id, other FROM connected JOIN links ON member = one
)
SELECT doc_id, port_code, issued_at, min(member) AS incident_id, count(*) AS incident_notices
FROM current_notices JOIN connected USING (doc_id)
GROUP BY ALL
