-- The attempts of one run with their outcomes; one without a recorded answer has timed out.
-- uses: retry_worklist, retry_outcomes
SELECT request_id, attempt, create_ts,
       coalesce(status_code, 408) AS status_code,
       api_status,
       coalesce(outcome.last_retry_status, 'Failure') AS last_retry_status,
       coalesce(last_response, '408: Request timeout') AS last_response
FROM retry_worklist LEFT JOIN retry_outcomes AS outcome USING (request_id, attempt)
