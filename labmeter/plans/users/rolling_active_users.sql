-- Distinct users of the last 1, 7 and 30 days.
-- uses: logins
WITH calendar AS (
    SELECT fqdn, unnest(range(DATE '2023-10-01', DATE '2024-04-01', INTERVAL 1 DAY))::DATE AS activity_date
    FROM (SELECT DISTINCT fqdn FROM logins)
),
days AS (SELECT DISTINCT fqdn, username, event_time::DATE AS day FROM logins)
SELECT
    c.fqdn, activity_date,
    count(DISTINCT username) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT username) FILTER (day > activity_date - 7) AS active_7d,
    count(DISTINCT username) AS active_30d,
    active_1d / nullif(active_30d, 0) AS stickiness
FROM calendar c LEFT JOIN days d ON d.fqdn = c.fqdn AND day BETWEEN activity_date - 29 AND activity_date
GROUP BY c.fqdn, activity_date
