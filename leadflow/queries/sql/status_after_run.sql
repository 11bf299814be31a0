-- The requests per status after one run.
-- uses: retry_cycle
SELECT last_retry_status,
       count(*) AS requests,
       sum(coalesce(retry_count, 0))::BIGINT AS attempts,
       count(*) FILTER (retry_count < 4 AND last_retry_status != 'Success') AS still_eligible
FROM retry_cycle
GROUP BY ALL
