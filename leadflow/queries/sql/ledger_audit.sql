-- Each ledger row's findings.
-- uses: retry_outcomes
WITH counted AS (
    SELECT *, (SELECT coalesce(max(attempt), 0) FROM retry_responses AS response
               WHERE response.request_id = ledger.request_id AND responded_at <= updated_ts) AS recorded_attempts
    FROM retry_ledger AS ledger
), checked AS (
    SELECT ledger.request_id,
           unnest([
               CASE WHEN retry_count IS NULL OR ledger.last_retry_status IS NULL OR ledger.last_response IS NULL
                    THEN 'null_field' END,
               CASE WHEN ledger.last_retry_status NOT IN ('', 'Success', 'Empty', 'Failure') THEN 'unknown_status' END,
               CASE WHEN retry_count < 0 OR retry_count > 4 THEN 'count_out_of_range' END,
               CASE WHEN retry_count != recorded_attempts THEN 'count_mismatch' END,
               CASE WHEN ledger.last_retry_status != outcome.last_retry_status
                      OR ledger.last_response != outcome.last_response THEN 'outcome_mismatch' END
           ]) AS finding,
           retry_count,
           recorded_attempts
    FROM counted AS ledger
    LEFT JOIN retry_outcomes AS outcome ON outcome.request_id = ledger.request_id AND attempt = retry_count
)
SELECT * FROM checked WHERE finding IS NOT NULL
