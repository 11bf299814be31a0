-- The queue's records per hour.
-- uses: envelope_quarantine
SELECT date_trunc('hour', record.record_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS records,
       count(reason) AS invalid_records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM dead_letters AS record LEFT JOIN envelope_quarantine USING (record_partition, record_offset)
GROUP BY ALL
