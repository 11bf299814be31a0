-- The ledger after one run.
-- uses: run_attempts
SELECT * EXCLUDE (inserted) FROM ledger_register ANTI JOIN run_attempts USING (request_id)
UNION ALL
SELECT request_id, attempt, last_retry_status, last_response, create_ts, TIMESTAMPTZ '2024-02-01 00:00:00+00'
FROM run_attempts
