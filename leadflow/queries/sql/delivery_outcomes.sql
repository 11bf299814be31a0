-- What each downstream result comes to.
WITH kinds AS (
    SELECT DISTINCT seq, status_code AS code, coalesce(body, '') AS body,
           coalesce(error_kind, CASE WHEN status_code IS NULL THEN 'transport' END) AS kind
    FROM delivery_results
)
SELECT seq,
       CASE WHEN kind = 'timeout' THEN 500 WHEN kind = 'transport' OR kind IS NULL THEN coalesce(code, 500) END
           AS status_code,
       CASE kind WHEN 'timeout' THEN 'Timeout Exception on calling lead API'
                 WHEN 'transport' THEN 'HttpRequest Exception on calling lead API'
                 ELSE body END AS response,
       status_code IS NOT DISTINCT FROM 100 AS delivered,
       CASE WHEN delivered THEN ''
            ELSE coalesce('Status code: ' || status_code || ', Response: ', '') || response END AS detail
FROM kinds
