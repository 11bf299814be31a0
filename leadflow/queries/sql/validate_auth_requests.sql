-- Each token request's status and, if it is valid, its client key and token.
WITH documents AS (
    SELECT DISTINCT seq, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS document
    FROM auth_requests
), members AS (
    SELECT seq,
           arg_max(member.value, member.id) FILTER (lower(member.key) = 'ip') AS ip_value,
           arg_max(member.value, member.id) FILTER (lower(member.key) = 'timestamp') AS time_value
    FROM documents, json_each(document) AS member
    GROUP BY seq
), checked AS (
    SELECT seq,
           regexp_replace(ip_value ->> '$', '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS address,
           time_value ->> '$' AS stamp,
           CASE WHEN document IS NULL
                  OR json_type(ip_value) IN ('OBJECT', 'ARRAY')
                  OR json_type(time_value) IN ('OBJECT', 'ARRAY') THEN 400
                WHEN address != '' AND stamp != '' THEN 200
                ELSE 417 END AS http_status
    FROM documents LEFT JOIN members USING (seq)
)
SELECT seq,
       http_status,
       CASE http_status WHEN 400 THEN 'Invalid JSON' WHEN 417 THEN 'IP and timestamp required' END AS message,
       CASE http_status WHEN 200 THEN address END AS ip,
       CASE http_status WHEN 200 THEN stamp END AS client_timestamp,
       'fbsl-' || ip || '-token' AS client_key,
       to_base64(unhex(sha256(ip || '-' || client_timestamp))) AS minted_token
FROM checked
