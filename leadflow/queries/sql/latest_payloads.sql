-- Each request id's last valid record.
-- uses: valid_envelopes
SELECT request_id, record_partition, record_offset, has_id, lead_sequence, lead_source, lead_name, lead_val,
       count(*) OVER (PARTITION BY request_id) AS copies,
       min(record_ts) OVER (PARTITION BY request_id) AS first_queued_at
FROM valid_envelopes JOIN dead_letters USING (record_partition, record_offset)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY record_partition DESC, record_offset DESC) = 1
