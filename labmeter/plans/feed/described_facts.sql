-- The facts with their device and user, once per organization and group.
-- uses: feed_facts, labelled_devices, labelled_users, user_labels
SELECT
    f.fqdn, f.feed_type, f.event_time, timezone('UTC', f.clock_time) AS clock_time, f.duration_hours,
    if(f.feed_type = 'Unused', 'N/A', d.location) AS location,
    f.handset_id AS device_id, d.manufacturer, d.model, d.os, d.os_version, d.os_and_version,
    string_split(d.os_and_version, '.')[1] AS os_major_version,
    d.role_list AS device_roles, o.company_name AS organization, g.label AS group_name,
    f.username, u.role_list AS user_roles
FROM feed_facts f
LEFT JOIN labelled_devices d ON d.fqdn = f.fqdn AND d.handset_id = f.handset_id
LEFT JOIN labelled_users u ON u.fqdn = f.fqdn AND u.username = f.username
LEFT JOIN user_labels g ON g.fqdn = f.fqdn AND g.username = f.username AND g.kind = 'group'
LEFT JOIN lab_users o ON o.fqdn = f.fqdn AND lower(o.name) = f.username
