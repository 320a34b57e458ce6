-- Each reservation of a metered customer once, with the tokens charged and used.
WITH ended AS (
    SELECT * FROM reservation_events
    WHERE status = 'Success' AND reservation_id IS NOT NULL
        AND end_time >= DATE '2017-01-01' AND end_time < DATE '2024-04-01'
    QUALIFY id = max(id) OVER (PARTITION BY fqdn, reservation_id)
),
slots AS (
    SELECT
        r.fqdn, reservation_id, reserved_to AS username, r.username AS initiated_by, handset_id,
        start_time, end_time, epoch_us(start_time) AS s, epoch_us(end_time) AS e
    FROM ended r
    JOIN lab_users u ON u.fqdn = r.fqdn AND u.name = r.reserved_to
    JOIN accounts a ON a.fqdn = u.fqdn AND a.id = u.account_id
    WHERE unit_cost >= 1 AND NOT ends_with(lower(email), '@internal.example')
),
closes AS (
    SELECT
        fqdn, username, handset_id, epoch_us(event_time) AS closed,
        closed - 1000 * coalesce(duration_in_millis, 0) AS opened
    FROM device_events
    WHERE event_type = 'HS_CLOSE' AND status = 'Success'
),
paired AS (
    SELECT *, closed >= s AND closed < e AS within, closed >= e AS later
    FROM slots LEFT JOIN closes USING (fqdn, username, handset_id)
),
measured AS (
    SELECT
        fqdn, reservation_id,
        make_timestamp(min(closed) FILTER (within)) AS first_close,
        make_timestamp(min(closed) FILTER (later)) AS next_close,
        coalesce(sum(closed - opened) FILTER (within), 0)::BIGINT AS inside_micros,
        greatest(first(s - opened ORDER BY closed, opened) FILTER (within), 0) AS head_micros,
        greatest(first(e - greatest(opened, s) ORDER BY closed, opened) FILTER (later AND s < e), 0)
            AS tail_micros
    FROM paired
    GROUP BY ALL
)
SELECT
    * EXCLUDE (s, e),
    ceil((e - s) / 60000000)::BIGINT AS tokens_charged,
    ceil((inside_micros - head_micros + tail_micros) / 60000000)::BIGINT AS tokens_used
FROM slots JOIN measured USING (fqdn, reservation_id)
