-- Customer sessions and hours per tenant and month.
-- uses: monthly_closes
SELECT
    fqdn, year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
    count(*) AS count, round(sum(seconds) / 3600)::BIGINT AS sum_in_hours
FROM monthly_closes
GROUP BY ALL
