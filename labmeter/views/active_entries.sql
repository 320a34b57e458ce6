-- The distinct entries of valid production tenants that belong to a customer.
SELECT DISTINCT
    lower(url) AS fqdn, mcm_ip_address AS ip, tz, last_sync,
    coalesce(last_sync, DATE '2017-01-01') AS since,
    coalesce(tz IN (SELECT name FROM pg_timezone_names()), false) AND url IS NOT NULL AS exportable
FROM tenants
WHERE validity = 'Y' AND env_stat = 'production' AND sfname <> 'Lab Operator'
