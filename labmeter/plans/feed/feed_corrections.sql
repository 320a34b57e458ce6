-- The facts of the whole logs that were not sent, and those sent that no longer hold.
WITH closes AS (
    SELECT *, date_trunc('second', event_time + INTERVAL 500 MILLISECONDS) AS rounded
    FROM device_events WHERE event_type = 'HS_CLOSE' AND status <> 'Error'
),
slots AS (
    SELECT *, date_trunc('second', end_time + INTERVAL 500 MILLISECONDS) AS rounded, rounded::DATE + 1 AS midnight
    FROM reservation_events
    WHERE status = 'Success' AND (event_type <> 'RESERVATION_DELETE' OR event_time >= start_time)
),
views AS (SELECT unnest([true, false]) AS whole),
facts AS (
    SELECT
        fqdn, 'Session' AS kind, rounded AS event_time, handset_id, lower(username) AS username,
        duration_in_millis * 1000 AS duration_micros, whole
    FROM closes, views WHERE whole OR received_at < rounded::DATE + 1
    UNION
    SELECT fqdn, 'Unused', rounded, handset_id, username, epoch_us(end_time) - epoch_us(start_time) - 1000 * (
        SELECT coalesce(sum(duration_in_millis), 0)::BIGINT FROM closes c
        WHERE c.fqdn = s.fqdn AND c.handset_id = s.handset_id AND c.event_time BETWEEN s.start_time AND s.end_time
            AND (whole OR c.received_at < s.midnight)
    ), whole
    FROM slots s, views
    WHERE id = (
        SELECT max(id) FROM reservation_events r
        WHERE r.fqdn = s.fqdn AND r.reservation_id IS NOT DISTINCT FROM s.reservation_id
            AND (whole OR r.event_time IS NULL OR r.event_time < s.midnight)
    )
)
SELECT * EXCLUDE (whole), if(bool_or(whole), 'add', 'withdraw') AS action
FROM facts
WHERE duration_micros > 0 AND event_time >= DATE '2017-01-01' AND event_time < DATE '2024-04-01'
GROUP BY ALL HAVING count(*) = 1
