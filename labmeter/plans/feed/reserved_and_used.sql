-- Each live reservation with the full durations of the closes on its device during its slot.
WITH last_rows AS (
    SELECT * FROM reservation_events QUALIFY id = max(id) OVER (PARTITION BY fqdn, reservation_id)
),
closes AS (SELECT * FROM device_events WHERE event_type = 'HS_CLOSE' AND status <> 'Error')
SELECT
    r.fqdn, r.reservation_id, r.handset_id, r.username, r.end_time,
    epoch_us(r.end_time) - epoch_us(r.start_time) AS reserved_micros,
    coalesce(sum(c.duration_in_millis), 0)::BIGINT AS used_millis
FROM last_rows r
LEFT JOIN closes c
    ON c.fqdn = r.fqdn AND c.handset_id = r.handset_id AND c.event_time BETWEEN r.start_time AND r.end_time
WHERE r.status = 'Success' AND (r.event_type <> 'RESERVATION_DELETE' OR r.event_time >= r.start_time)
GROUP BY ALL
