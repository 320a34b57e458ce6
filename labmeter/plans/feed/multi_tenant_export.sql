-- The feed of each exportable registry entry, in its own zone and from its own date.
-- uses: described_facts, active_entries
SELECT * EXCLUDE (entry)
FROM (
    SELECT DISTINCT
        e AS entry, f.fqdn, f.feed_type, f.event_time,
        strftime(timezone(e.tz, f.clock_time), '%H') AS hour_of_day,
        dayname(timezone(e.tz, f.clock_time)) AS day,
        f.* EXCLUDE (fqdn, feed_type, event_time, clock_time)
    FROM described_facts f
    JOIN active_entries e ON e.fqdn = f.fqdn AND e.exportable AND f.event_time >= e.since
    WHERE f.event_time < DATE '2024-04-01'
)
