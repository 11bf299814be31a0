-- The ledger with each row moved on by the recorded outcome of its next attempt.
-- uses: retry_outcomes
WITH moved AS (
    SELECT request_id, attempt, outcome.last_retry_status, outcome.last_response, create_ts,
           TIMESTAMPTZ '2024-02-01 00:00:00+00', true
    FROM retry_ledger JOIN retry_outcomes AS outcome USING (request_id)
    WHERE attempt - 1 = retry_count
)
SELECT *, false AS applied FROM retry_ledger ANTI JOIN moved USING (request_id)
UNION ALL
FROM moved
