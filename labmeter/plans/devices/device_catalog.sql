-- One row per listed device.
-- uses: labelled_devices
SELECT
    d.fqdn, d.handset_id AS device_id, manufacturer, model, location, os_and_version,
    string_split(os_and_version, '.')[1] AS os_major_version, role_list AS device_roles,
    max(event_time) AS last_seen,
    first(cradle_id ORDER BY event_time DESC, cradle_id DESC) FILTER (cradle_id IS NOT NULL) AS last_cradle,
    count(DISTINCT cradle_id) AS cradles
FROM labelled_devices d
LEFT JOIN device_events e ON e.fqdn = d.fqdn AND e.handset_id = d.handset_id AND e.event_time IS NOT NULL
GROUP BY ALL
