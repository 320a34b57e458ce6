-- The record that each page becomes: repeats of a payload of 100 bytes or more revisit the smallest id.
WITH payloads AS (
    SELECT
        page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        nullif(min(page_id) FILTER (strlen(html) >= 100) OVER (PARTITION BY html), page_id) AS refers_to
    FROM pages
)
SELECT *, if(refers_to IS NULL, 'response', 'revisit') AS record_type FROM payloads
