-- The ledger and the queued requests that it lacks.
-- uses: latest_payloads
SELECT *, false AS inserted FROM retry_ledger
UNION ALL
SELECT request_id, 0, '', '', TIMESTAMPTZ '2024-02-01 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00', true
FROM latest_payloads ANTI JOIN retry_ledger USING (request_id)
