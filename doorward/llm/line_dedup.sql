-- A line of 40 code points or more that five documents have stays only in the last of them.
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts
),
normalized AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS form
    FROM lines
),
common AS (
    SELECT form, max(doc_id) AS keeper
    FROM normalized
    WHERE length(form) >= 40
    GROUP BY form
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), '')
    ) AS kept_sha256
FROM normalized LEFT JOIN common USING (form)
GROUP BY doc_id
