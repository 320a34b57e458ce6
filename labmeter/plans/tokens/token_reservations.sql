-- One charge per reservation and time at which it was added.
-- uses: reservation_charges
SELECT DISTINCT
    c.fqdn, c.reservation_id AS charging_or_reservation_id, c.username, c.initiated_by, c.handset_id,
    c.start_time, c.end_time, tokens_charged, tokens_used,
    'Reservation' AS entry_type,
    a.event_time AS initiation_time,
    EXISTS (
        FROM reservation_events m
        WHERE m.fqdn = c.fqdn AND m.reservation_id = c.reservation_id AND m.status = 'Success'
            AND m.event_type IN ('RESERVATION_UPDATE', 'RESERVATION_DELETE')
    ) AS modified
FROM reservation_charges c
LEFT JOIN reservation_events a
    ON a.fqdn = c.fqdn AND a.reservation_id = c.reservation_id
    AND a.status = 'Success' AND a.event_type = 'RESERVATION_ADD'
