-- What was accepted of each delivery.
WITH receipts AS (
    SELECT DISTINCT
        *,
        (CASE WHEN json_valid(body) THEN json_extract(body, '$.result')::VARCHAR = 'true' END) IS TRUE AS ok
    FROM upload_receipts
),
chunks AS (
    SELECT
        run_id, fqdn, window_start, window_end, chunk,
        count(*) AS attempts, bool_or(ok) AS accepted, max(records) FILTER (ok) AS delivered
    FROM receipts
    GROUP BY ALL
)
SELECT
    run_id, fqdn, window_start, window_end, sum(attempts)::BIGINT AS attempts, count(*) AS chunks,
    count(*) FILTER (accepted) AS accepted_chunks, coalesce(sum(delivered), 0)::BIGINT AS records_delivered,
    bool_and(accepted) AS succeeded
FROM chunks
GROUP BY ALL
