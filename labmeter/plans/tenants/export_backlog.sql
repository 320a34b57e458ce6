-- The sessions that each active tenant has yet to send.
-- uses: active_entries, sessions
WITH hosts AS (SELECT fqdn, min(since) AS since FROM active_entries WHERE fqdn IS NOT NULL GROUP BY fqdn),
timed AS (SELECT *, date_trunc('second', event_time + INTERVAL 500 MILLISECONDS) AS rounded FROM sessions)
SELECT
    h.fqdn, since, greatest(DATE '2024-04-01' - since, 0)::INTEGER AS days_behind,
    count(rounded) AS pending_sessions,
    coalesce(sum(duration_in_millis), 0)::BIGINT AS pending_millis, min(rounded) AS oldest_pending
FROM hosts h LEFT JOIN timed t ON t.fqdn = h.fqdn AND rounded >= since AND rounded < DATE '2024-04-01'
GROUP BY ALL
