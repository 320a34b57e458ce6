-- Each tenant's date before and after the past deliveries are merged in.
-- uses: delivery_run_status
WITH listed AS (
    SELECT lower(url) AS fqdn, min(coalesce(last_sync, DATE '2017-01-01')) AS since
    FROM tenants
    WHERE url IS NOT NULL
    GROUP BY ALL
),
delivered AS (
    SELECT fqdn, max(window_end) FILTER (succeeded) AS reached FROM delivery_run_status GROUP BY fqdn
)
SELECT
    fqdn, coalesce(since, DATE '2017-01-01') AS previous_sync,
    greatest(previous_sync, reached) AS last_sync, last_sync <> previous_sync AS advanced
FROM listed FULL JOIN delivered USING (fqdn)
