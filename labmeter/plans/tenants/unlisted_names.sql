-- Names in sessions that no directory holds.
-- uses: sessions
WITH logged AS (
    SELECT fqdn, unnest(['user', 'device']) AS kind, unnest([username, handset_id]) AS name, event_time
    FROM sessions
),
listed AS (
    SELECT fqdn, 'user' AS kind, name FROM lab_users UNION ALL SELECT fqdn, 'device', name FROM devices
),
unlisted AS (
    SELECT fqdn, kind, name, count(*) AS sessions, max(event_time) AS last_session
    FROM logged ANTI JOIN listed USING (fqdn, kind, name)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT min(l.name) FROM listed l
    WHERE l.fqdn = u.fqdn AND l.kind = u.kind AND lower(trim(l.name, ' ')) = lower(trim(u.name, ' '))
) AS resembles
FROM unlisted u
