WITH lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (
        SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS number
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
    )
), common AS (
    SELECT key, max(doc_id) AS owner
    FROM lines
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, number, line, coalesce(owner = doc_id, true) AS stays
    FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
