-- The outcomes and recovered requests per attempt number.
-- uses: retry_outcomes
SELECT *,
       successes / attempts AS success_rate,
       (SELECT count(DISTINCT request_id) FROM retry_outcomes AS outcome
        WHERE outcome.attempt <= counts.attempt AND last_retry_status = 'Success') AS recovered,
       (SELECT count(DISTINCT request_id) FILTER (outcome.attempt <= counts.attempt AND last_retry_status = 'Success')
               / count(DISTINCT request_id) FROM retry_outcomes AS outcome) AS recovered_share
FROM (
    SELECT attempt,
           count(*) AS attempts,
           count(*) FILTER (last_retry_status = 'Success') AS successes,
           count(*) FILTER (last_retry_status = 'Empty') AS empties,
           count(*) FILTER (last_retry_status = 'Failure') AS failures
    FROM retry_outcomes
    GROUP BY ALL
) AS counts
