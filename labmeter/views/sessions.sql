-- Each session once, with the time at which it opened.
SELECT DISTINCT
    fqdn, username, handset_id, event_time, duration_in_millis,
    event_time - to_microseconds(duration_in_millis * 1000) AS opened_at
FROM device_events
WHERE event_type = 'HS_CLOSE' AND event_time IS NOT NULL AND status <> 'Error' AND duration_in_millis > 0
