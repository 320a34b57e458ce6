-- Each tenant's activity in the 24 hours before three instants.
WITH days AS (SELECT unnest(['2024-02-01', '2024-02-02', '2024-04-01 18:00:00'])::TIMESTAMP AS now),
events AS (SELECT * FROM days JOIN device_events ON now - INTERVAL 1 DAY <= event_time AND event_time < now),
logged AS (SELECT now, fqdn, count(*) AS events, count(*) FILTER (status = 'Error') AS errors FROM events GROUP BY ALL),
closes AS (
    SELECT DISTINCT now, fqdn, username, handset_id, event_time, duration_in_millis
    FROM events WHERE event_type = 'HS_CLOSE' AND status <> 'Error' AND duration_in_millis > 0
)
SELECT
    epoch_ms(now - INTERVAL 1 DAY) AS start_millis, epoch_ms(now) AS end_millis, fqdn, events, errors,
    count(event_time) AS sessions, coalesce(sum(duration_in_millis), 0)::BIGINT AS session_millis,
    count(DISTINCT lower(username)) AS users, count(DISTINCT handset_id) AS devices
FROM logged LEFT JOIN closes USING (now, fqdn)
GROUP BY ALL
