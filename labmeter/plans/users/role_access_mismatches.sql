-- Users who worked on a device with roles, none of which they hold.
-- uses: sessions, labelled_devices, device_role_links, user_labels
SELECT
    s.fqdn, s.username, s.handset_id, count(*) AS sessions, sum(duration_in_millis)::BIGINT AS total_millis,
    max(event_time) AS last_session, d.role_list AS device_roles
FROM sessions s
JOIN labelled_devices d ON d.fqdn = s.fqdn AND d.handset_id = s.handset_id
JOIN lab_users u ON u.fqdn = s.fqdn AND u.name = s.username
WHERE EXISTS (FROM device_role_links r WHERE r.fqdn = s.fqdn AND r.handset_id = s.handset_id)
    AND NOT EXISTS (
        FROM device_role_links r JOIN user_labels l USING (fqdn, label_id)
        WHERE r.fqdn = s.fqdn AND r.handset_id = s.handset_id AND l.username = s.username
    )
GROUP BY ALL
