-- The devices with their roles as lists.
-- uses: device_role_links
WITH lists AS (
    SELECT
        fqdn, handset_id AS name,
        string_agg(label, ',' ORDER BY label) AS role_list,
        ';' || string_agg(label, ';' ORDER BY label) || ';' AS wrapped_roles
    FROM device_role_links
    GROUP BY ALL
)
SELECT * RENAME (name AS handset_id), os || ' ' || os_version AS os_and_version
FROM devices LEFT JOIN lists USING (fqdn, name)
