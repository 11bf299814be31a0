-- The stream ends with the latest payloads of the whole queue.
-- uses: latest_payloads
SELECT request_id, record_partition, record_offset, record_ts, has_id, lead_sequence, lead_source, lead_name, lead_val
FROM latest_payloads JOIN dead_letters USING (record_partition, record_offset)
