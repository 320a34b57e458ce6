-- Runs of at least three failed attempts to open a device.
WITH attempts AS (
    SELECT fqdn, handset_id, event_time, bool_and(status = 'Error') AS failed, list(lower(username)) AS names
    FROM device_events
    WHERE event_type = 'HS_OPEN' AND event_time IS NOT NULL AND handset_id IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER w AS successes, lead(event_time) OVER w AS next_attempt
    FROM attempts
    WINDOW w AS (PARTITION BY fqdn, handset_id ORDER BY event_time)
)
SELECT
    fqdn, handset_id, min(event_time) AS first_failure, max(event_time) AS last_failure, count(*) AS failures,
    len(list_distinct(flatten(list(names)))) AS users, last(next_attempt ORDER BY event_time) AS recovered_at
FROM numbered
WHERE failed
GROUP BY fqdn, handset_id, successes
HAVING failures >= 3
