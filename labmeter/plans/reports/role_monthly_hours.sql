-- Customer sessions and hours per tenant, role and month.
-- uses: monthly_closes, user_labels
WITH roles AS (
    SELECT DISTINCT fqdn, username, label AS role
    FROM user_labels
    WHERE kind = 'role' AND label NOT IN (
        -- The system roles.
        'Automation', 'Advanced_Automation', 'Handset_Administrator', 'QTP',
        'Reservation_Administrator', 'User_Administrator'
    )
)
SELECT
    fqdn, role, year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
    count(*) AS count, round(sum(seconds) / 3600)::BIGINT AS sum_in_hours
FROM monthly_closes JOIN roles USING (fqdn, username)
GROUP BY ALL
