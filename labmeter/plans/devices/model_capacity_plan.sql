-- Devices of each model that a tenant has, has had busy at once, and needs.
-- uses: sessions
WITH edges AS (
    SELECT fqdn, handset_id, unnest([opened_at, event_time]) AS moment, unnest([1, -1]) AS step FROM sessions
),
device_states AS (
    SELECT fqdn, handset_id, moment, (sum(sum(step)) OVER w > 0)::INTEGER AS busy
    FROM edges
    GROUP BY fqdn, handset_id, moment
    WINDOW w AS (PARTITION BY fqdn, handset_id ORDER BY moment)
),
switches AS (
    SELECT s.fqdn, model, moment, busy - lag(busy, 1, 0) OVER w AS step
    FROM device_states s JOIN devices d ON d.fqdn = s.fqdn AND d.name = s.handset_id
    WINDOW w AS (PARTITION BY s.fqdn, handset_id ORDER BY moment)
),
spans AS (
    SELECT fqdn, model, sum(sum(step)) OVER w AS busy, epoch_us(lead(moment) OVER w - moment) AS micros
    FROM switches
    GROUP BY fqdn, model, moment
    WINDOW w AS (PARTITION BY fqdn, model ORDER BY moment)
),
fleets AS (SELECT fqdn, model, count(*) AS devices FROM devices GROUP BY ALL),
trials AS (
    SELECT
        f.fqdn, f.model, devices, n, coalesce(max(busy), 0)::BIGINT AS peak_busy,
        coalesce(sum(micros) FILTER (busy > n), 0) * 20 <= coalesce(sum(micros), 0) AS enough
    FROM (SELECT *, unnest(range(devices + 1)) AS n FROM fleets) f
    LEFT JOIN spans s ON s.fqdn = f.fqdn AND s.model IS NOT DISTINCT FROM f.model AND busy > 0
    GROUP BY ALL
)
SELECT fqdn, model, devices, peak_busy, min(n) AS needed, devices - min(n) AS surplus
FROM trials
WHERE enough
GROUP BY fqdn, model, devices, peak_busy
