-- Every charge and credit as the ledger shows it, numbered from each tenant's newest.
-- uses: token_sessions, token_reservations, labelled_users, labelled_devices
WITH entries AS (
    FROM token_sessions
    UNION BY NAME
    FROM token_reservations
    UNION BY NAME
    SELECT
        fqdn, 'Credit' AS entry_type, username, token_order_id AS charging_or_reservation_id,
        event_time AS initiation_time, event_time AS start_time, event_time AS end_time,
        -num_of_tokens AS tokens_charged, 0 AS tokens_used
    FROM billing_admin
    WHERE event_type = 'ORDER_CREATE' AND status = 'Success'
        AND event_time >= DATE '2017-01-01' AND event_time < DATE '2024-04-01'
),
detailed AS (
    SELECT
        entries.*, first_name, last_name, company_name, email,
        manufacturer, model, distributor, location, os, os_version, d.wrapped_roles AS device_roles,
        if(entry_type = 'Credit', NULL, u.wrapped_roles) AS user_roles,
        if(entry_type = 'Credit', NULL, u.group_list) AS user_groups,
        row_number() OVER (
            PARTITION BY fqdn
            ORDER BY start_time DESC NULLS FIRST, handset_id, entry_type, end_time, tokens_charged,
                tokens_used, username, initiated_by, charging_or_reservation_id, initiation_time
        ) AS position
    FROM entries
    JOIN labelled_users u USING (fqdn, username)
    LEFT JOIN labelled_devices d USING (fqdn, handset_id)
    WHERE NOT ends_with(lower(email), '@internal.example')
)
SELECT
    position, fqdn, charging_or_reservation_id, initiation_time, start_time, end_time,
    tokens_charged, tokens_used,
    coalesce(tokens_charged, 0) - coalesce(tokens_used, 0) AS tokens_wasted,
    if(modified, 'Yes', '') AS modified,
    replace(
        COLUMNS(* EXCLUDE (
            position, fqdn, charging_or_reservation_id, initiation_time, start_time, end_time,
            tokens_charged, tokens_used, modified
        )),
        ',', ''
    )
FROM detailed
