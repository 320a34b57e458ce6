-- The ledger lines of all token orders.
-- uses: ledger_lines
SELECT * EXCLUDE (position) FROM ledger_lines WHERE entry_type = 'Credit'
