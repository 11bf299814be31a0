-- Where each ledger row belongs.
-- uses: valid_envelopes
SELECT *,
       CASE WHEN (last_retry_status = 'Success' OR retry_count >= 4)
                 AND request_id NOT IN (SELECT request_id FROM valid_envelopes)
            THEN 'archive' ELSE 'ledger' END AS stored_in
FROM retry_ledger
