-- uses: folded_documents
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words FROM folded_documents)
),
members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, dst FROM reach JOIN links ON reached = src
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
