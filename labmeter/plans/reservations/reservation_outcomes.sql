-- Reservations per tenant, month and outcome.
-- uses: last_successes, sessions
WITH judged AS (
    SELECT *, CASE
        WHEN event_type = 'RESERVATION_DELETE' AND event_time < start_time THEN 'cancelled'
        WHEN end_time > DATE '2024-04-01' THEN 'upcoming'
        WHEN EXISTS (
            FROM sessions s
            WHERE s.fqdn = r.fqdn AND s.handset_id = r.handset_id AND s.username = r.reserved_to
                AND s.opened_at < r.end_time AND r.start_time < s.event_time
        ) THEN 'used'
        ELSE 'no_show'
    END AS outcome
    FROM last_successes r
    WHERE start_time < end_time
)
SELECT
    fqdn, date_trunc('month', start_time)::DATE AS month, outcome, count(*) AS reservations,
    sum(epoch_us(end_time) - epoch_us(start_time))::DOUBLE / 3600000000 AS reserved_hours,
    count(*) FILTER (lower(username) <> lower(reserved_to)) AS delegated
FROM judged
GROUP BY ALL
