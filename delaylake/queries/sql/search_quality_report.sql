-- uses: saved_searches_by_text, saved_searches_rare_words, saved_searches_by_vector
WITH causes AS (
    SELECT unnest(names) AS category, generate_subscripts(names, 1) AS category_no
    FROM (SELECT ['weather', 'congestion', 'inspection', 'mechanical', 'customs', 'strike'] AS names)
), searched AS (
    SELECT search_id, category AS search_category
    FROM (SELECT search_id, unnest(regexp_extract_all(lower(query_text), {{word}})) AS term FROM saved_searches)
    JOIN delay_terms USING (term)
    JOIN causes USING (category)
    GROUP BY search_id, category, category_no
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, category_no) = 1
), verdicts AS (
    SELECT doc_id, min(category) AS verdict
    FROM notice_labels JOIN causes ON reviewed_category = category
    GROUP BY doc_id
    HAVING count(DISTINCT category) = 1
), found AS (
    SELECT *, count(verdict) OVER (PARTITION BY method, search_id ORDER BY hit_rank) AS place
    FROM (
        SELECT 'text' AS method, * FROM saved_searches_by_text
        UNION ALL BY NAME SELECT 'rare_words' AS method, * FROM saved_searches_rare_words
        UNION ALL BY NAME SELECT 'vector' AS method, * FROM saved_searches_by_vector
    ) LEFT JOIN verdicts USING (doc_id)
)
SELECT search_id, method, search_category, count(doc_id)::INTEGER AS hits, count(verdict)::INTEGER AS judged_hits,
       (count(*) FILTER (verdict = search_category))::INTEGER AS relevant_hits,
       relevant_hits / nullif(judged_hits, 0) AS judged_precision,
       CASE WHEN judged_hits > 0 THEN coalesce(1 / min(place) FILTER (verdict = search_category), 0) END
           AS reciprocal_rank
FROM (FROM searched, (VALUES ('text'), ('rare_words'), ('vector')) AS methods(method))
LEFT JOIN found USING (search_id, method)
GROUP BY search_id, method, search_category
