-- The successive versions of each reservation.
WITH changes AS (
    SELECT *, (event_type = 'RESERVATION_DELETE') IS TRUE AS deleted
    FROM reservation_events
    WHERE status = 'Success' AND reservation_id IS NOT NULL
),
openings AS (
    SELECT *, (reserved_to, handset_id, start_time, end_time, deleted) AS state
    FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY fqdn, reservation_id ORDER BY id)
)
SELECT
    fqdn, reservation_id, (row_number() OVER w)::INTEGER AS version,
    reserved_to, handset_id, start_time, end_time, deleted,
    username AS changed_by, event_time AS valid_from, lead(event_time) OVER w AS valid_to,
    lead(id) OVER w IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY fqdn, reservation_id ORDER BY id)
