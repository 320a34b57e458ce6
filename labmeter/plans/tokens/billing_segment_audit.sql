-- Billed segments that look wrong, per tenant and month.
-- uses: billable_segments
WITH priced AS (
    SELECT
        fqdn, charging_id, start_time, end_time, num_of_tokens,
        ceil((epoch_us(end_time) - epoch_us(start_time)) / 60000000)::BIGINT AS due,
        charging_id IS NULL OR due IS NULL AS incomplete
    FROM billable_segments
),
chained AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY fqdn, charging_id ORDER BY start_time, end_time, num_of_tokens NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM (SELECT *, count(*) AS copies FROM priced WHERE NOT incomplete GROUP BY ALL)
    UNION ALL
    SELECT *, 1, NULL FROM priced WHERE incomplete
)
SELECT
    fqdn, date_trunc('month', end_time)::DATE AS month,
    sum(copies)::BIGINT AS segments,
    count(*) FILTER (incomplete) AS incomplete,
    sum(copies - 1)::BIGINT AS repeated,
    count(*) FILTER (start_time < reach) AS overlapping,
    count(*) FILTER (start_time > reach) AS after_gap,
    count(*) FILTER (due IS NOT NULL AND due IS DISTINCT FROM num_of_tokens) AS mispriced,
    coalesce(sum(num_of_tokens * copies), 0)::BIGINT AS tokens_charged,
    coalesce(sum(due), 0)::BIGINT AS tokens_due
FROM chained
GROUP BY ALL
