-- Used, billed, unpaid and overbilled time per user and device.
-- uses: sessions, billable_segments, bookings
WITH spans AS (
    SELECT fqdn, lower(username) AS username, handset_id, opened_at AS since, event_time AS until, 'used' AS kind
    FROM sessions
    UNION SELECT fqdn, lower(username), handsets, start_time, end_time, 'billed' FROM billable_segments
    UNION SELECT fqdn, lower(reserved_to), handset_id, start_time, end_time, 'booked' FROM bookings
),
pieces AS (
    SELECT *, lead(epoch_us(cut)) OVER (PARTITION BY fqdn, username, handset_id ORDER BY cut) - epoch_us(cut) AS micros
    FROM (SELECT DISTINCT fqdn, username, handset_id, unnest([since, until]) AS cut FROM spans)
),
covered AS (
    SELECT
        fqdn, username, handset_id, cut, micros,
        bool_or(kind = 'used') AS used, bool_or(kind = 'billed') AS billed, bool_or(kind = 'booked') AS booked
    FROM pieces JOIN spans USING (fqdn, username, handset_id)
    WHERE since <= cut AND cut < until
    GROUP BY ALL
)
SELECT
    fqdn, username, handset_id,
    sum(if(used, micros, 0))::BIGINT AS used_micros,
    sum(if(billed, micros, 0))::BIGINT AS billed_micros,
    sum(if(used AND NOT billed AND NOT booked, micros, 0))::BIGINT AS unpaid_micros,
    sum(if(billed AND NOT used, micros, 0))::BIGINT AS overbilled_micros
FROM covered
WHERE used OR billed
GROUP BY ALL
