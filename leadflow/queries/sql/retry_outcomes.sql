-- Status and note of each attempt's last call.
WITH calls AS (
    SELECT request_id, attempt, responded_at, error_kind,
           status_code AS code,
           coalesce(body, '') AS answer,
           error_kind IS NULL AND status_code IS NOT NULL AS stands,
           CASE WHEN stands THEN try_cast(body AS JSON) END AS document
    FROM retry_responses
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY call_id DESC) = 1
)
SELECT request_id, attempt, responded_at,
       CASE WHEN stands THEN code WHEN error_kind = 'timeout' THEN 408 ELSE 500 END AS status_code,
       document ->> '$.status' AS api_status,
       CASE WHEN status_code != 200 THEN 'Failure' WHEN api_status = 'empty' THEN 'Empty' ELSE 'Success' END
           AS last_retry_status,
       left(status_code || ': ' || CASE
           WHEN error_kind = 'timeout' THEN 'Request timeout'
           WHEN NOT stands THEN 'Request failed: ' || answer
           WHEN json_exists(document, '$.message') THEN coalesce(document ->> '$.message', 'null')
           WHEN json_type(document) = 'VARCHAR' THEN document ->> '$'
           ELSE answer END, 1000) AS last_response
FROM calls
