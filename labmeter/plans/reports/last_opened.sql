-- When each customer last opened a device, once per group.
-- uses: user_labels
WITH lines AS (
    SELECT
        u.fqdn, u.name AS username, g.label AS user_groups, first_name, last_name, company_name, email,
        (
            SELECT max(event_time) FROM device_events e
            WHERE e.fqdn = u.fqdn AND e.username = u.name AND event_type = 'HS_OPEN' AND status <> 'Error'
                AND event_time >= DATE '2017-01-01' AND event_time < DATE '2024-04-01'
        ) AS last_opened
    FROM lab_users u LEFT JOIN user_labels g ON g.fqdn = u.fqdn AND g.username = u.name AND g.kind = 'group'
    WHERE NOT ends_with(lower(email), '@internal.example')
)
SELECT fqdn, last_opened, user_groups, replace(COLUMNS(* EXCLUDE (fqdn, last_opened, user_groups)), ',', '')
FROM lines l
QUALIFY getvariable('report_limit') IS NULL OR getvariable('report_limit') >= row_number() OVER (
    PARTITION BY l.fqdn ORDER BY l.last_opened, l.username, l.user_groups
)
