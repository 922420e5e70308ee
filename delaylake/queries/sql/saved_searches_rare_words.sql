-- uses: current_notices
WITH doc_words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(doc_text), {{word}})) AS word
    FROM current_notices
), query_words AS (
    SELECT search_id, unnest(regexp_extract_all(lower(query_text), {{word}})) AS word
    FROM saved_searches
), rarities AS (
    SELECT word, ln(((SELECT count(*) FROM current_notices) + 1) / (count(DISTINCT doc_id) + 1)) AS rarity
    FROM doc_words GROUP BY word
), d AS (
    SELECT doc_id, word, sum(rarity) / sqrt(sum(sum(rarity) ** 2) OVER (PARTITION BY doc_id)) AS weight
    FROM doc_words JOIN rarities USING (word) WHERE rarity > 0 GROUP BY doc_id, word
), q AS (
    SELECT search_id, word, sum(rarity) / sqrt(sum(sum(rarity) ** 2) OVER (PARTITION BY search_id)) AS weight
    FROM query_words JOIN rarities USING (word) WHERE rarity > 0 GROUP BY search_id, word
), pairs AS (
    SELECT search_id, doc_id, sum(q.weight * d.weight) AS similarity FROM q JOIN d USING (word) GROUP BY ALL
)
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY round(similarity, 6) DESC, doc_id) AS INTEGER)
           AS hit_rank,
       doc_id, similarity
FROM pairs
QUALIFY hit_rank <= 10
