-- The log of one run.
-- uses: run_attempts
SELECT request_id, attempt, status_code,
       coalesce(api_status, 'N/A') AS api_status, left(last_response, 100) AS response_start
FROM run_attempts
