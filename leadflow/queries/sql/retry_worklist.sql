-- The eligible requests that have a payload, oldest first.
-- uses: ledger_register
SELECT request_id,
       row_number() OVER (ORDER BY create_ts, request_id) AS send_position,
       retry_count + 1 AS attempt,
       last_retry_status, create_ts, lead_sequence, lead_source, lead_name, lead_val
FROM ledger_register JOIN latest_payloads USING (request_id)
WHERE retry_count < 4 AND last_retry_status != 'Success'
