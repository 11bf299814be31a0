-- The ten newest ledger rows.
SELECT *, row_number() OVER (ORDER BY create_ts DESC, request_id)::INTEGER AS recency
FROM retry_ledger
QUALIFY recency <= 10
