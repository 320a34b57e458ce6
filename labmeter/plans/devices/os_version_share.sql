-- Monthly share of device hours per major OS version.
-- uses: sessions
WITH totals AS (
    SELECT
        date_trunc('month', event_time)::DATE AS month,
        string_split(os || ' ' || os_version, '.')[1] AS os_major_version,
        sum(duration_in_millis)::BIGINT AS millis, count(DISTINCT s.fqdn) AS tenants
    FROM sessions s JOIN devices d ON d.fqdn = s.fqdn AND d.name = s.handset_id
    WHERE os IS NOT NULL AND os_version IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT
        month, os_major_version, millis / 3600000 AS hours, tenants,
        millis / sum(millis) OVER (PARTITION BY month) AS share,
        row_number() OVER (PARTITION BY month ORDER BY millis DESC, os_major_version)::INTEGER AS position
    FROM totals
)
SELECT s.*, p.share AS previous_share
FROM shares s
LEFT JOIN shares p ON p.os_major_version = s.os_major_version AND p.month + INTERVAL 1 MONTH = s.month
