-- The distinct customer closes that the monthly reports count.
SELECT DISTINCT
    fqdn, username, handset_id, event_time, event_data, cradle_id, duration_in_millis // 1000 AS seconds
FROM device_events e
WHERE event_type = 'HS_CLOSE' AND event_time BETWEEN DATE '2017-01-01' AND DATE '2024-04-01'
    AND EXISTS (FROM devices d WHERE d.fqdn = e.fqdn AND d.name = e.handset_id)
    AND EXISTS (
        FROM lab_users u
        WHERE u.fqdn = e.fqdn AND u.name = e.username
            AND NOT (ends_with(lower(email), '@internal.example') OR ends_with(email, '@legacy.example'))
    )
