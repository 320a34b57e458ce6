-- The whole feed for the report period.
-- uses: described_facts
SELECT DISTINCT
    fqdn, feed_type, event_time,
    strftime(timezone('US/Eastern', clock_time), '%H') AS hour_of_day,
    dayname(timezone('US/Eastern', clock_time)) AS day,
    * EXCLUDE (fqdn, feed_type, event_time, clock_time)
FROM described_facts
WHERE event_time >= DATE '2017-01-01' AND event_time < DATE '2024-04-01'
