-- One row per user.
-- uses: labelled_users
SELECT
    u.fqdn, username, email,
    ends_with(lower(email), '@internal.example') OR ends_with(email, '@legacy.example') AS is_staff,
    unit_cost, coalesce(unit_cost >= 1, false) AS metered, role_list, wrapped_roles, group_list
FROM labelled_users u LEFT JOIN accounts a ON a.fqdn = u.fqdn AND a.id = u.account_id
