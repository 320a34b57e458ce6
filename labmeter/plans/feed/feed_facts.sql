-- Sessions and unused reserved time over all history.
-- uses: sessions, reserved_and_used
SELECT
    fqdn,
    if(ends_with(lower(username), '@internal.example'), 'Internal', 'Customer') AS feed_type,
    date_trunc('second', s.event_time + INTERVAL 500 MILLISECONDS) AS event_time,
    date_trunc('second', s.event_time + INTERVAL 500 MILLISECONDS) AS clock_time,
    duration_in_millis / 3600000 AS duration_hours,
    handset_id,
    lower(username) AS username
FROM sessions s
UNION ALL
SELECT
    fqdn, 'Unused', date_trunc('second', end_time + INTERVAL 500 MILLISECONDS), end_time,
    (reserved_micros - 1000 * used_millis) / 3600000000 AS hours, handset_id, username
FROM reserved_and_used
WHERE hours > 0
