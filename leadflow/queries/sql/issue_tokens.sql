-- The answer to each token request.
-- uses: token_leases
SELECT DISTINCT seq,
       request.ip,
       CASE WHEN http_status != 200 THEN 'refused' WHEN seq = opened_by THEN 'issued' ELSE 'reused' END AS outcome,
       token,
       http_status,
       coalesce('{"token":"' || token || '"}', '{"message":"' || message || '"}') AS response_body
FROM validate_auth_requests AS request
JOIN auth_requests USING (seq)
LEFT JOIN token_leases AS lease ON lease.ip = request.ip AND issued_at <= received_at AND received_at < expires_at
