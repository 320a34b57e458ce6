-- Every customer close, once per group of the user.
-- uses: labelled_users, labelled_devices, user_labels
WITH closes AS (
    SELECT
        fqdn, event_time, username, event_data, handset_id, manufacturer, model, distributor,
        first_name, last_name, company_name, cradle_id, duration_in_millis,
        d.wrapped_roles AS device_roles, u.wrapped_roles AS user_roles, email, location, os, os_version
    FROM device_events
    JOIN labelled_users u USING (fqdn, username)
    JOIN labelled_devices d USING (fqdn, handset_id)
    WHERE event_type = 'HS_CLOSE' AND status <> 'Error' AND NOT ends_with(lower(email), '@internal.example')
        AND event_time >= DATE '2017-01-01' AND event_time < DATE '2024-04-01'
    QUALIFY getvariable('report_limit') IS NULL OR getvariable('report_limit') >= row_number() OVER (
        PARTITION BY fqdn
        ORDER BY event_time DESC, handset_id, username, duration_in_millis, cradle_id, event_data
    )
),
lines AS (
    SELECT DISTINCT n.*, g.label AS user_groups
    FROM closes n LEFT JOIN user_labels g ON g.fqdn = n.fqdn AND g.username = n.username AND g.kind = 'group'
)
SELECT
    fqdn, event_time, cradle_id, duration_in_millis,
    coalesce(duration_in_millis, 0) / 60000 AS duration_in_minutes,
    coalesce(duration_in_millis, 0) / 3600000 AS duration_in_hours,
    replace(COLUMNS(* EXCLUDE (fqdn, event_time, cradle_id, duration_in_millis)), ',', '')
FROM lines
