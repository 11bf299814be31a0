-- The due requests that have more attempts left than daily runs before their newest record is as old
-- as the oldest on the queue is now.
-- uses: retry_worklist
SELECT request_id,
       newest + to_microseconds(epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(oldest)) AS leaves_at,
       5 - attempt::BIGINT AS attempts_left,
       greatest(ceil((epoch_us(leaves_at) - epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00')) / 86400e6), 0)::BIGINT
           AS runs_left
FROM retry_worklist
JOIN (
    SELECT request_id, max(record_ts) AS newest, (SELECT min(record_ts) FROM dead_letters) AS oldest
    FROM valid_envelopes JOIN dead_letters USING (record_partition, record_offset)
    GROUP BY ALL
) USING (request_id)
WHERE runs_left < attempts_left
