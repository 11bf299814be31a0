-- Both request logs without their repeats.
SELECT 'lead' AS endpoint, seq, received_at, (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
       remote_addr, query_string, len(headers)::INTEGER AS header_count, body
FROM lead_submissions
UNION
SELECT 'auth', seq, received_at, (received_at AT TIME ZONE 'UTC')::DATE, NULL, NULL, NULL, body
FROM auth_requests
