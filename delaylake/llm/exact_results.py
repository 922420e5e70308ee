"""DuckDB reference queries that compute exact results for some corpus jobs from the same tables.

The queries are deliberately naive and share no code with the Spark jobs, so they can validate them independently.
"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), item_windows AS (
    SELECT item_id::VARCHAR AS item_id, words[start : start + 9] AS passage
    FROM items, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start)
    WHERE len(words) > 0
), doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS start,
        unnest([words[start : start + width - 1] FOR start IN range(1, len(words) + 1)]) AS passage
    FROM docs, (SELECT DISTINCT len(passage) AS width FROM item_windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(passage))) AS word
    FROM doc_windows JOIN item_windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start : start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 3, least(len(words), 1) + 1))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

QUALITY_FIGURES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), passages AS (
    SELECT row_no, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[start : start + 7], ' ') FOR start IN range(1, len(words) - 6)]) AS passage
    FROM docs
), repeats AS (
    SELECT row_no, count(DISTINCT word) AS covered
    FROM (FROM passages QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
        unnest(range(start, start + 8)) AS covered(word)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (row_no)
"""
