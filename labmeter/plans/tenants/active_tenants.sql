-- The active registry entries, numbered in order.
-- uses: active_entries
SELECT row_number() OVER (ORDER BY fqdn, ip, tz, last_sync) AS position, fqdn, ip, tz, last_sync
FROM active_entries
