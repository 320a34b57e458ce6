-- Users of each starting month who were active in later months.
-- uses: logins
WITH firsts AS (
    SELECT fqdn, username, date_trunc('month', min(event_time))::DATE AS cohort_month FROM logins GROUP BY ALL
),
sizes AS (SELECT fqdn, cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT
    fqdn, cohort_month, date_diff('month', cohort_month, event_time::DATE)::INTEGER AS months_since,
    count(DISTINCT username) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM logins JOIN firsts USING (fqdn, username) JOIN sizes USING (fqdn, cohort_month)
GROUP BY fqdn, cohort_month, months_since, cohort_size
