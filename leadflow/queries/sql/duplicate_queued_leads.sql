-- The requests of leads that have several.
-- uses: latest_payloads
SELECT request_id, lead_source, lead_sequence,
       count(*) OVER (PARTITION BY lead_source, lead_sequence) AS request_ids,
       first_value(request_id) OVER same_lead AS first_request_id,
       [lead_name, lead_val] IS NOT DISTINCT FROM first_value([lead_name, lead_val]) OVER same_lead AS same_payload
FROM latest_payloads
WHERE lead_source IS NOT NULL AND lead_sequence IS NOT NULL
WINDOW same_lead AS (PARTITION BY lead_source, lead_sequence ORDER BY first_queued_at, request_id)
QUALIFY request_ids > 1
