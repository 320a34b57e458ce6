-- How many closes pass the rules of each report.
WITH closes AS (
    SELECT
        e.fqdn, date_trunc('month', event_time)::DATE AS month,
        (status <> 'Error' AND duration_in_millis > 0) IS TRUE AS feed,
        (d.name IS NOT NULL AND NOT ends_with(lower(email), '@internal.example')) IS TRUE AS customer,
        (customer AND status <> 'Error') IS TRUE AS detail,
        (customer AND NOT ends_with(email, '@legacy.example')) IS TRUE AS monthly
    FROM device_events e
    LEFT JOIN lab_users u ON u.fqdn = e.fqdn AND u.name = e.username
    LEFT JOIN devices d ON d.fqdn = e.fqdn AND d.name = e.handset_id
    WHERE event_type = 'HS_CLOSE' AND event_time IS NOT NULL
)
SELECT
    fqdn, month, count(*) AS closes,
    count(*) FILTER (feed) AS in_feed,
    count(*) FILTER (detail) AS in_detail,
    count(*) FILTER (monthly) AS in_monthly,
    count(*) FILTER (feed AND detail AND monthly) AS in_all,
    count(*) FILTER (NOT (feed OR detail OR monthly)) AS in_none
FROM closes
GROUP BY ALL
