-- Of the pages with an equal payload of 1,000 bytes or more, the last is the response and the others revisit it.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
records AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS response
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN page_id < response THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id < response THEN response END AS refers_to
FROM records
