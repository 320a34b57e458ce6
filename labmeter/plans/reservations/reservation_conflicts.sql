-- Double bookings, from every colliding pair.
-- uses: bookings
WITH collisions AS (
    SELECT
        a.fqdn, a.reservation_id, a.handset_id, a.start_time, a.end_time,
        epoch_us(greatest(a.start_time, b.start_time)) AS s, epoch_us(least(a.end_time, b.end_time)) AS e
    FROM bookings a
    JOIN bookings b
        ON a.fqdn = b.fqdn AND a.handset_id = b.handset_id AND a.reservation_id <> b.reservation_id
        AND a.start_time < b.end_time AND b.start_time < a.end_time
),
merged AS (
    SELECT *, max(e) OVER (
        PARTITION BY fqdn, reservation_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM collisions
)
SELECT
    fqdn, reservation_id, handset_id, start_time, end_time, count(*) AS conflicts,
    sum(greatest(e - greatest(s, reach), 0))::BIGINT AS contested_micros
FROM merged
GROUP BY ALL
