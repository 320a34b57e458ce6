-- The reservations that stand.
-- uses: last_successes
SELECT *
FROM last_successes
WHERE start_time < end_time AND (event_type = 'RESERVATION_DELETE' AND event_time < start_time) IS NOT TRUE
