-- Submissions at most a day after the previous one of their lead.
-- uses: submitted_leads
SELECT seq, lead_source, lead_sequence, received_at, lag(seq) OVER same_lead AS previous_seq
FROM submitted_leads
WHERE NOT is_retry AND lead_source IS NOT NULL AND lead_sequence IS NOT NULL
WINDOW same_lead AS (PARTITION BY lead_source, lead_sequence ORDER BY received_at, seq)
QUALIFY received_at <= lag(received_at) OVER same_lead + INTERVAL 24 HOUR
