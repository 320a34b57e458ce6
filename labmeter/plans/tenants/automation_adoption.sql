-- Automated tests per tenant and month, beside the hours on devices.
-- uses: current_stats_lines, sessions
WITH tests AS (
    SELECT
        fqdn, date_trunc('month', stats_date)::DATE AS month, sum(executions) AS runs, sum(passed) AS good,
        sum(failed) AS bad, sum(duration_millis) AS test_millis
    FROM current_stats_lines
    GROUP BY ALL
),
device_time AS (
    SELECT fqdn, date_trunc('month', event_time)::DATE AS month, sum(duration_in_millis) AS session_millis
    FROM sessions
    GROUP BY ALL
)
SELECT
    fqdn, month, try_cast(coalesce(runs, 0) AS BIGINT) AS executions,
    try_cast(coalesce(good, 0) AS BIGINT) AS passed, try_cast(coalesce(bad, 0) AS BIGINT) AS failed,
    good / nullif(runs, 0) AS pass_rate,
    coalesce(test_millis, 0) / 3600000 AS automation_hours,
    coalesce(session_millis, 0) / 3600000 AS session_hours
FROM tests FULL JOIN device_time USING (fqdn, month)
