-- Adoption, trend and unused time of each active tenant.
-- uses: feed_export, active_entries
WITH facts AS (
    SELECT DISTINCT
        fqdn, feed_type, event_time, duration_hours, device_id, username,
        feed_type = 'Customer' AS customer,
        event_time >= DATE '2024-03-02' AS recent, event_time >= DATE '2024-02-01' AND NOT recent AS previous
    FROM feed_export
),
hosts AS (
    SELECT DISTINCT fqdn, (
        SELECT count(*) FROM lab_users u
        WHERE u.fqdn = e.fqdn AND NOT ends_with(lower(name), '@internal.example')
    ) AS listed_users
    FROM active_entries e
    WHERE fqdn IS NOT NULL
)
SELECT
    fqdn, listed_users, count(DISTINCT username) FILTER (customer AND recent) AS active_users,
    coalesce(sum(duration_hours) FILTER (customer AND recent), 0) AS recent_hours,
    coalesce(sum(duration_hours) FILTER (customer AND previous), 0) AS previous_hours,
    coalesce(sum(duration_hours) FILTER (feed_type = 'Unused' AND recent), 0) AS unused_hours,
    active_users / nullif(listed_users, 0) AS adoption, recent_hours / nullif(previous_hours, 0) AS trend,
    max(event_time) FILTER (customer) AS last_session
FROM hosts LEFT JOIN facts USING (fqdn)
GROUP BY fqdn, listed_users
