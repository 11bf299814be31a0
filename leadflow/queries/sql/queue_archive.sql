-- Size and digest of every queue record.
SELECT record_partition, record_offset, topic, record_ts,
       octet_length(record_value)::INTEGER AS value_bytes, sha256(record_value) AS value_sha256
FROM dead_letters
