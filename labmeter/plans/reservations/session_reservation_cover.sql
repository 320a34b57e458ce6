-- Sessions by the kind of booking in which they began.
-- uses: bookings, sessions
WITH covered AS (
    SELECT *, (
        SELECT CASE WHEN bool_or(b.reserved_to = s.username) THEN 'own' WHEN count(*) > 0 THEN 'other' END
        FROM bookings b
        WHERE b.fqdn = s.fqdn AND b.handset_id = s.handset_id
            AND b.start_time <= s.opened_at AND s.opened_at < b.end_time
    ) AS booking
    FROM sessions s
)
SELECT
    fqdn, date_trunc('month', event_time)::DATE AS month, coalesce(booking, 'none') AS cover,
    count(*) AS sessions, sum(duration_in_millis)::BIGINT AS total_millis
FROM covered
GROUP BY ALL
