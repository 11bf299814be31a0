-- The leases that are live at the end of the recording.
-- uses: token_leases
SELECT ip, 'fbsl-' || ip || '-token' AS client_key, token, issued_at, expires_at
FROM token_leases
WHERE issued_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND expires_at > TIMESTAMPTZ '2024-02-01 00:00:00+00'
