-- The times at which a user opened a device.
SELECT fqdn, lower(username) AS username, event_time
FROM device_events
WHERE event_type = 'HS_OPEN' AND event_time IS NOT NULL AND username IS NOT NULL AND status <> 'Error'
