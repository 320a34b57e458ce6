-- The users with their roles and groups as lists.
-- uses: user_labels
WITH lists AS (
    SELECT
        fqdn, username AS name,
        string_agg(label, ',' ORDER BY label) FILTER (kind = 'role') AS role_list,
        ';' || string_agg(label, ';' ORDER BY label) FILTER (kind = 'role') || ';' AS wrapped_roles,
        string_agg(label, ';' ORDER BY label) FILTER (kind = 'group') AS group_list
    FROM user_labels
    GROUP BY ALL
)
SELECT * RENAME (name AS username) FROM lab_users LEFT JOIN lists USING (fqdn, name)
