-- The leases under each compared lifetime: the next opener is the first request from the last expiry on.
-- uses: validate_auth_requests
WITH RECURSIVE requests AS (
    SELECT DISTINCT unnest([30, 90, 360, 1440, 4320]) AS lifetime_minutes, ip, received_at, seq, minted_token
    FROM validate_auth_requests JOIN auth_requests USING (seq)
    WHERE http_status = 200
), openings AS (
    SELECT lifetime_minutes, ip, min(received_at) AS issued_at FROM requests GROUP BY ALL
    UNION ALL
    SELECT lifetime_minutes, ip, min(received_at)
    FROM openings JOIN requests USING (lifetime_minutes, ip)
    WHERE received_at >= issued_at + to_minutes(lifetime_minutes)
    GROUP BY ALL
)
SELECT openings.*,
       issued_at + to_minutes(openings.lifetime_minutes) AS expires_at,
       arg_min(minted_token, (received_at, seq)) AS token,
       arg_min(seq, (received_at, seq)) AS opened_by,
       count(*) AS requests
FROM openings JOIN requests USING (lifetime_minutes, ip)
WHERE received_at >= issued_at AND received_at < issued_at + to_minutes(lifetime_minutes)
GROUP BY ALL
