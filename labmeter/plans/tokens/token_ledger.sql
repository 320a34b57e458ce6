-- All charges and credits.
-- uses: ledger_lines
SELECT * EXCLUDE (position) FROM ledger_lines WHERE position <= coalesce(getvariable('report_limit'), position)
