-- uses: folded_documents
WITH lines AS (
    SELECT
        doc_id,
        generate_subscripts(split(folded, chr(10)), 1) AS number,
        unnest(split(coalesce(text, ''), chr(10))) AS line,
        regexp_replace(unnest(split(folded, chr(10))), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM documents JOIN folded_documents USING (doc_id)
),
verdicts AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM lines
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM verdicts
GROUP BY doc_id
