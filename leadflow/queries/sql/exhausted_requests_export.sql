-- The requests that used all attempts without success.
-- uses: latest_payloads
SELECT request_id, retry_count, last_retry_status, last_response, updated_ts,
       copies IS NOT NULL AS has_payload, lead_sequence, lead_source, lead_name, lead_val
FROM retry_ledger LEFT JOIN latest_payloads USING (request_id)
WHERE retry_count >= 4 AND last_retry_status IS DISTINCT FROM 'Success'
