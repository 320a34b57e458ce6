-- Each account's tokens bought and spent per month, and its running balance.
-- uses: token_sessions, reservation_charges
WITH orders AS (
    SELECT DISTINCT fqdn, username, event_time, token_order_id, num_of_tokens
    FROM billing_admin
    WHERE event_type = 'ORDER_CREATE' AND status = 'Success'
        AND event_time >= DATE '2017-01-01' AND event_time < DATE '2024-04-01'
),
movements AS (
    SELECT fqdn, username, event_time, num_of_tokens AS plus, 0 AS minus FROM orders
    UNION ALL
    SELECT fqdn, username, end_time, 0, tokens_charged FROM token_sessions
    UNION ALL
    SELECT fqdn, username, end_time, 0, tokens_charged FROM reservation_charges
),
monthly AS (
    SELECT
        m.fqdn, account_id, date_trunc('month', event_time)::DATE AS month,
        coalesce(sum(plus), 0)::BIGINT AS bought, coalesce(sum(minus), 0)::BIGINT AS spent
    FROM movements m JOIN lab_users u ON u.fqdn = m.fqdn AND u.name = m.username
    WHERE NOT ends_with(lower(email), '@internal.example')
    GROUP BY ALL
)
SELECT *, sum(bought - spent) OVER (PARTITION BY fqdn, account_id ORDER BY month)::BIGINT AS balance
FROM monthly
