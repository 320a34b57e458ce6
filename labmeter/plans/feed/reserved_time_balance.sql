-- Reserved against used hours of every live reservation of the period.
-- uses: reserved_and_used
SELECT
    fqdn, reservation_id, handset_id, end_time,
    reserved_micros / 3600000000 AS reserved_hours, used_millis / 3600000 AS used_hours
FROM reserved_and_used
WHERE reserved_micros >= 0
    AND (end_time + INTERVAL 500 MILLISECONDS)::DATE BETWEEN DATE '2017-01-01' AND DATE '2024-03-31'
