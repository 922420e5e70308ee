WITH sentences AS (
    SELECT doc_text, unnest(pieces) AS sentence, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT DISTINCT doc_text, string_split(regexp_replace(
            regexp_replace(doc_text, '^[\s\v]+|[\s\v]+$', '', 'g'),
            '([.!?])[\s\v]+', '\1' || chr(1), 'g'), chr(1)) AS pieces
        FROM port_notices
    )
), hits AS (
    SELECT doc_text, category, sentence, place, count(*) AS in_sentence,
           sum(count(*)) OVER (PARTITION BY doc_text, category) AS in_text,
           list_position(['weather', 'congestion', 'inspection', 'mechanical', 'customs', 'strike'],
                         category) AS category_no
    FROM (SELECT *, unnest(regexp_extract_all(lower(sentence), {{word}})) AS term
          FROM sentences)
    JOIN delay_terms USING (term)
    GROUP BY doc_text, category, sentence, place
), best AS (
    SELECT doc_text, category AS delay_category, sentence AS extracted_delay_reason
    FROM hits
    WHERE category_no > 0
    QUALIFY row_number() OVER (
        PARTITION BY doc_text ORDER BY in_text DESC, category_no, in_sentence DESC, place) = 1
)
SELECT doc_id, port_code, issued_at, doc_text, delay_category, extracted_delay_reason, loaded_at
FROM port_notices LEFT JOIN best USING (doc_text)
