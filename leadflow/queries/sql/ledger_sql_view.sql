-- The ledger before a run, after it, and without the finished requests that have left the queue.
-- uses: retry_cycle
SELECT 'before_run' AS stage, * FROM retry_ledger
UNION ALL
SELECT 'after_run', * FROM retry_cycle
UNION ALL
SELECT 'after_retention', * FROM retry_cycle
WHERE (last_retry_status = 'Success' OR retry_count >= 4) IS NOT TRUE
   OR request_id IN (SELECT request_id FROM valid_envelopes)
