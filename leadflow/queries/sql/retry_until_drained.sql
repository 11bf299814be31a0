-- The last version of each row.
-- uses: ledger_history
SELECT request_id, latest.retry_count, latest.last_retry_status, latest.last_response, create_ts,
       valid_from AS updated_ts, version_no - 1 AS attempts_made
FROM ledger_history AS latest JOIN ledger_register USING (request_id)
WHERE valid_to IS NULL
