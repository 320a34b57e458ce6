-- Runs of days that no successful delivery covered, found by testing every day.
-- uses: delivery_run_status, sessions
WITH owed AS (
    SELECT fqdn, unnest(range(min(window_start), DATE '2024-04-01', INTERVAL 1 DAY))::DATE AS day
    FROM upload_receipts
    GROUP BY fqdn
),
missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY fqdn ORDER BY day)::INTEGER AS run
    FROM owed o
    WHERE NOT EXISTS (
        FROM delivery_run_status d
        WHERE d.fqdn = o.fqdn AND succeeded AND window_start <= o.day AND o.day < window_end
    )
),
runs AS (
    SELECT fqdn, min(day) AS gap_start, max(day) + 1 AS gap_end, count(*)::INTEGER AS days
    FROM missed
    GROUP BY fqdn, run
)
SELECT *, (
    SELECT count(*) FROM sessions s
    WHERE s.fqdn = r.fqdn
        AND (s.event_time + INTERVAL 500 MILLISECONDS)::DATE BETWEEN r.gap_start AND r.gap_end - 1
) AS sessions_lost
FROM runs r
