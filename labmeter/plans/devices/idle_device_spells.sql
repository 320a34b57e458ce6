-- Stretches of 14 days or more in which a listed device had no session.
-- uses: sessions
WITH marks AS (
    SELECT s.fqdn, handset_id AS device_id, opened_at, event_time AS closed_at
    FROM sessions s JOIN devices d ON d.fqdn = s.fqdn AND d.name = s.handset_id
    WHERE opened_at < DATE '2024-04-01'
    UNION ALL
    SELECT fqdn, name, TIMESTAMP '2024-04-01', TIMESTAMP '2024-04-01' FROM devices
),
spells AS (
    SELECT
        fqdn, device_id,
        greatest(TIMESTAMP '2023-10-01', max(closed_at) OVER (
            PARTITION BY fqdn, device_id ORDER BY opened_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS idle_from,
        opened_at AS idle_until
    FROM marks
)
SELECT
    *,
    (epoch_us(idle_until) - epoch_us(idle_from)) / 86400000000 AS idle_days,
    idle_until = DATE '2024-04-01' AS ongoing
FROM spells
WHERE idle_until >= idle_from + INTERVAL 14 DAYS
