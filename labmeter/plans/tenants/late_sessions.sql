-- Sessions by the midnights between their close and their first arrival.
WITH arrivals AS (
    SELECT
        fqdn, duration_in_millis,
        greatest(min(received_at)::DATE - (event_time + INTERVAL 500 MILLISECONDS)::DATE, 0) AS delay
    FROM device_events
    WHERE event_type = 'HS_CLOSE' AND event_time IS NOT NULL AND status <> 'Error' AND duration_in_millis > 0
    GROUP BY fqdn, username, handset_id, event_time, duration_in_millis
)
SELECT fqdn, delay::INTEGER AS days_late, count(*) AS sessions, sum(duration_in_millis) / 3600000 AS hours
FROM arrivals
GROUP BY ALL
