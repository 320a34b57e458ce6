-- The last row of each reservation that took effect.
SELECT *
FROM reservation_events
WHERE status = 'Success' AND reservation_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY fqdn, reservation_id)
