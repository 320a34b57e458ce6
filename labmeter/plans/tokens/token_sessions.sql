-- One charge per billed customer session.
-- uses: billable_segments
WITH charges AS (
    SELECT
        fqdn, username, handsets AS handset_id, charging_id AS charging_or_reservation_id,
        min(start_time) AS start_time, max(end_time) AS end_time, sum(num_of_tokens)::BIGINT AS tokens_charged
    FROM billable_segments
    WHERE end_time >= DATE '2017-01-01' AND end_time < DATE '2024-04-01'
    GROUP BY ALL
)
SELECT
    c.*, 'Session' AS entry_type, tokens_charged AS tokens_used, username AS initiated_by,
    start_time AS initiation_time, false AS modified
FROM charges c
JOIN lab_users u ON u.fqdn = c.fqdn AND u.name = c.username
JOIN devices d ON d.fqdn = c.fqdn AND d.name = c.handset_id
WHERE NOT ends_with(lower(email), '@internal.example')
