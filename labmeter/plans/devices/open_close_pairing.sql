-- Opens paired with the close that directly follows them.
WITH merged AS (
    SELECT
        fqdn, handset_id, username, event_time, event_type = 'HS_OPEN' AS is_open,
        max(duration_in_millis) AS millis
    FROM device_events
    WHERE event_type IN ('HS_OPEN', 'HS_CLOSE') AND status <> 'Error'
        AND event_time IS NOT NULL AND username IS NOT NULL AND handset_id IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fqdn, handset_id, username ORDER BY event_time, is_open) AS n
    FROM merged
),
opens AS (SELECT fqdn, handset_id, username, n + 1 AS n, event_time AS opened_at FROM numbered WHERE is_open),
closes AS (SELECT * RENAME (event_time AS closed_at) FROM numbered WHERE NOT is_open)
SELECT
    fqdn, handset_id, username, opened_at, closed_at,
    CASE
        WHEN closed_at IS NULL THEN 'open_only'
        WHEN opened_at IS NULL THEN 'close_only'
        ELSE 'paired'
    END AS outcome,
    millis AS logged_millis,
    epoch_us(closed_at) - epoch_us(opened_at) - millis * 1000 AS drift_micros
FROM opens FULL JOIN closes USING (fqdn, handset_id, username, n)
