-- The successful billing segments that are charged to a user.
SELECT *
FROM billing_usage
WHERE status = 'Success' AND billing_trigger_type IN ('INTERACTIVE', 'ALLOCATION_CONTINUE', 'SCRIPT')
