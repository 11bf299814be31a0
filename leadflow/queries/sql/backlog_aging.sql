-- The open requests by state, attempts and age.
-- uses: ledger_register
SELECT state, retry_count,
       floor((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(since)) / 86400e6)::INTEGER AS age_days,
       count(*) AS requests,
       min(since) AS open_since
FROM (
    SELECT CASE WHEN inserted THEN 'unregistered' WHEN copies > 0 THEN 'waiting' ELSE 'orphaned' END AS state,
           retry_count,
           least(CASE WHEN NOT inserted THEN create_ts END, first_queued_at) AS since
    FROM ledger_register LEFT JOIN latest_payloads USING (request_id)
    WHERE retry_count < 4 AND last_retry_status != 'Success'
)
GROUP BY ALL
