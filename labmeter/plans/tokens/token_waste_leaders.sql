-- Each tenant's ten users who waste the most tokens.
-- uses: reservation_charges
WITH totals AS (
    SELECT
        fqdn, username, count(*) AS reservations, count(*) FILTER (tokens_used = 0) AS idle_reservations,
        sum(tokens_charged)::BIGINT AS tokens_charged, sum(tokens_used)::BIGINT AS tokens_used,
        sum(tokens_charged - tokens_used)::BIGINT AS tokens_wasted
    FROM reservation_charges
    WHERE tokens_charged IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY fqdn ORDER BY tokens_wasted DESC, username)::INTEGER AS position,
    tokens_wasted / sum(tokens_wasted) OVER (PARTITION BY fqdn) AS waste_share
FROM totals
WHERE tokens_wasted > 0
QUALIFY position <= 10
