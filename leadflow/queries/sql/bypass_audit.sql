-- Flagged submissions per address, and those whose lead was not queued before.
-- uses: submitted_leads, valid_envelopes
SELECT coalesce(remote_addr, '') AS remote_addr,
       count(*) AS bypasses,
       count(*) FILTER (queued_at IS NULL OR queued_at > received_at) AS unbacked,
       min(received_at) AS first_at,
       max(received_at) AS last_at
FROM submitted_leads
LEFT JOIN (
    SELECT lead_source, lead_sequence, min(record_ts) AS queued_at
    FROM valid_envelopes JOIN dead_letters USING (record_partition, record_offset)
    GROUP BY ALL
) USING (lead_source, lead_sequence)
WHERE is_retry
GROUP BY ALL
