-- The union of the sessions that overlap each booking, clipped to its slot.
-- uses: bookings, sessions
WITH clipped AS (
    SELECT
        b.fqdn, b.reservation_id, s.username = b.reserved_to AS own,
        epoch_us(greatest(b.start_time, s.opened_at)) AS lo, epoch_us(least(b.end_time, s.event_time)) AS hi
    FROM bookings b
    JOIN sessions s ON s.fqdn = b.fqdn AND s.handset_id = b.handset_id
        AND s.opened_at < b.end_time AND b.start_time < s.event_time
),
fresh AS (
    SELECT
        fqdn, reservation_id,
        greatest(hi - greatest(lo, max(hi) OVER earlier), 0) AS by_anyone,
        if(own, greatest(hi - greatest(lo, max(if(own, hi, NULL)) OVER earlier), 0), 0) AS by_holder
    FROM clipped
    WINDOW earlier AS (
        PARTITION BY fqdn, reservation_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
totals AS (
    SELECT
        fqdn, reservation_id, epoch_us(end_time) - epoch_us(start_time) AS reserved_micros,
        coalesce(sum(by_anyone), 0)::BIGINT AS occupied_micros,
        coalesce(sum(by_holder), 0)::BIGINT AS own_micros
    FROM bookings LEFT JOIN fresh USING (fqdn, reservation_id)
    GROUP BY ALL
)
SELECT *, reserved_micros - occupied_micros AS idle_micros FROM totals
