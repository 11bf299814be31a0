-- The eligible requests that have no payload.
-- uses: valid_envelopes
SELECT * EXCLUDE (last_response)
FROM retry_ledger ANTI JOIN valid_envelopes USING (request_id)
WHERE retry_count < 4 AND last_retry_status != 'Success'
