-- The stream ends with the ledger that one registration gives.
-- uses: ledger_register
SELECT * EXCLUDE (inserted) FROM ledger_register
