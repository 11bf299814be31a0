-- The other records, each with its first fault.
-- uses: valid_envelopes
SELECT record_partition, record_offset, record_ts,
       CASE WHEN regexp_full_match(coalesce(hex(record_value), ''), '(20|09|0D|0A)*') THEN 'empty'
            WHEN envelope IS NULL THEN 'malformed'
            WHEN json_type(envelope) != 'OBJECT' THEN 'not_object'
            WHEN request_id IS NULL THEN 'no_request_id'
            WHEN coalesce(json_type(lead_data), 'NULL') = 'NULL' THEN 'no_lead'
            ELSE 'lead_not_object' END AS reason,
       request_id,
       octet_length(record_value)::INTEGER AS value_bytes
FROM parsed_records ANTI JOIN valid_envelopes USING (record_partition, record_offset)
